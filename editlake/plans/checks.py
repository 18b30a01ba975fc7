"""Checks on the routing rules and on freshly fetched changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.functions import variant as V
from editlake.operators.changes import (DEFAULT_SERVER_NAME, DEFAULT_WIKI, bot_column, edit_columns,
                                        loadable_changes, routed_edits)
from editlake.operators.dedupe import dedupe_latest
from editlake.plans.reports import RISK_COLUMNS, scored_deletions
from editlake.sources.feed import explode_pages


def route_rule_impact(raw: DataFrame) -> DataFrame:
    """Per editor, loadable changes that a present bot flag would move to the bot table.

    A change moves when it is human under the truthy rule but bot under the
    present rule; ``flag_values`` are the distinct JSON texts of those changes'
    bot values.  Nothing can move the other way.
    """
    parsed = loadable_changes(raw)
    moved = parsed.filter(~bot_column("truthy") & bot_column("present"))
    return (moved.select(V.as_string(F.col("_k_user")).alias("user"),
                         F.to_json(F.col("_k_bot")).alias("flag"))
            .groupBy("user")
            .agg(F.count(F.lit(1)).alias("moved"),
                 F.array_sort(F.collect_set("flag")).alias("flag_values"))
            .orderBy("user"))


def feed_vandalism_alerts(raw: DataFrame, wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME,
                          bot_flag: str = "truthy", min_score: int = 2) -> DataFrame:
    """Risky large deletions among new human changes, before they reach the tables.

    The human-routed changes are reduced to the latest row per event, then
    scored like the vandalism report; every qualifying change is returned.
    """
    human = dedupe_latest(routed_edits(raw, "human", wiki, server_name, bot_flag))
    scored = scored_deletions(human, min_score)
    return scored.select("window_start", *RISK_COLUMNS).orderBy(
        F.col("risk_score").desc(), F.col("byte_delta").asc(), F.col("event_id").asc_nulls_last())


def load_reconciliation(raw: DataFrame, pages: DataFrame, human: DataFrame, bots: DataFrame) -> DataFrame:
    """Per hour of the edits, how many received events the edit tables hold and how many they lack.

    Received are the valid records of ``raw`` and of the landed ``pages``; an event counts once however
    often it was delivered or loaded.
    """
    columns = ["payload", "window_start", "ingested_at"]
    received = loadable_changes(raw.select(*columns).unionByName(explode_pages(pages).select(*columns)))
    made = edit_columns()
    events = received.select(F.date_trunc("hour", made["event_timestamp"]).alias("hour_start"),
                             made["event_id"].alias("event_id")).distinct()
    loaded = human.select("event_id").union(bots.select("event_id")).distinct().withColumn("loaded", F.lit(True))
    return (events.join(loaded, "event_id", "left").groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("received_events"), F.count("loaded").alias("loaded_events"),
                 F.count_if(F.col("loaded").isNull()).alias("missing_events"))
            .orderBy("hour_start"))
