"""Running reports over streamed tables.

Counts, sums, minima and maxima are kept as streaming aggregate state; the
figures that need every group (shares of the total) or a division (means) are
computed when the current result is read.  Distinct editors per article are
kept as one state row per (title, user) pair, so no state row grows with the
number of editors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from editlake.functions.labels import DEFAULT_PROJECT_LABEL, namespace_label, war_status
from editlake.functions.numeric import percent, ratio, round_half_away
from editlake.operators.changes import with_route
from editlake.operators.dedupe import latest_order
from editlake.plans.reports import RISK_COLUMNS, scored_deletions
from editlake.schemas import EDIT_COLUMNS
from editlake.streaming.core import append_files, current_groups, run_running_aggregate


def _whole() -> Window:
    # Applied to the current result only: one row per group.
    return Window.partitionBy()


def stream_route_counts(raw_stream: DataFrame, work: str, bot_flag: str = "truthy") -> DataFrame:
    routed = with_route(raw_stream, bot_flag)
    agg = routed.groupBy("window_start", "ingested_at").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("route") == "human").alias("human"),
        F.count_if(F.col("route") == "bot").alias("bot"),
        F.count_if(F.col("route") == "dead_letter").alias("dead_letter"))
    run_running_aggregate(agg, f"{work}/log", f"{work}/checkpoint", ["window_start", "ingested_at"])
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("ingested_at", T.TimestampType())]
                          + [T.StructField(c, T.LongType()) for c in ("fetched", "human", "bot", "dead_letter")])
    return current_groups(raw_stream.sparkSession, f"{work}/log", ["window_start", "ingested_at"], schema) \
        .orderBy("window_start", "ingested_at")


def stream_hourly_ingestion(edits_stream: DataFrame, work: str) -> DataFrame:
    d = F.col("byte_delta")
    agg = (edits_stream.filter(F.col("window_start").isNotNull()).groupBy("window_start")
           .agg(F.count(F.lit(1)).alias("events_ingested"),
                F.count_if(F.col("user_is_anon") == F.lit(True)).alias("anon_edits"),
                F.count_if(F.col("user_is_anon") == F.lit(False)).alias("registered_edits"),
                F.count_if(F.col("is_minor") == F.lit(True)).alias("minor_edits"),
                F.sum(d).alias("_sum"), F.count(d).alias("_n"),
                F.sum(F.abs(d)).alias("total_bytes_changed")))
    run_running_aggregate(agg, f"{work}/log", f"{work}/checkpoint", ["window_start"])
    schema = T.StructType([T.StructField("window_start", T.TimestampType())]
                          + [T.StructField(c, T.LongType()) for c in
                             ("events_ingested", "anon_edits", "registered_edits", "minor_edits", "_sum", "_n",
                              "total_bytes_changed")])
    cur = current_groups(edits_stream.sparkSession, f"{work}/log", ["window_start"], schema)
    return cur.select("window_start", "events_ingested", "anon_edits", "registered_edits", "minor_edits",
                      ratio(F.col("_sum"), F.col("_n"), 2).alias("avg_byte_delta"),
                      "total_bytes_changed").orderBy(F.col("window_start").desc())


def stream_dlq_errors(dead_stream: DataFrame, work: str) -> DataFrame:
    agg = dead_stream.groupBy("error").agg(F.count(F.lit(1)).alias("occurrences"),
                                           F.min("ingested_at").alias("first_seen"),
                                           F.max("ingested_at").alias("last_seen"))
    run_running_aggregate(agg, f"{work}/log", f"{work}/checkpoint", ["error"])
    schema = T.StructType([T.StructField("error", T.StringType()), T.StructField("occurrences", T.LongType()),
                           T.StructField("first_seen", T.TimestampType()),
                           T.StructField("last_seen", T.TimestampType())])
    cur = current_groups(dead_stream.sparkSession, f"{work}/log", ["error"], schema)
    total = cur.agg(F.sum("occurrences")).scalar()
    return (cur.select("error", "occurrences", "first_seen", "last_seen",
                       percent(F.col("occurrences"), total, 2).alias("pct_of_errors"))
            .orderBy(F.col("occurrences").desc(), F.col("error").asc_nulls_last()))


def stream_namespace_counts(edits_stream: DataFrame, work: str,
                            project_label: str = DEFAULT_PROJECT_LABEL) -> DataFrame:
    d = F.col("byte_delta")
    agg = edits_stream.groupBy("namespace").agg(F.count(F.lit(1)).alias("total_edits"),
                                                F.sum(d).alias("_sum"), F.count(d).alias("_n"))
    run_running_aggregate(agg, f"{work}/log", f"{work}/checkpoint", ["namespace"])
    schema = T.StructType([T.StructField("namespace", T.LongType())]
                          + [T.StructField(c, T.LongType()) for c in ("total_edits", "_sum", "_n")])
    cur = current_groups(edits_stream.sparkSession, f"{work}/log", ["namespace"], schema)
    total = F.sum("total_edits").over(_whole())
    return (cur.select("namespace", namespace_label(F.col("namespace"), project_label).alias("namespace_name"),
                       "total_edits", ratio(F.col("_sum"), F.col("_n"), 2).alias("avg_byte_delta"),
                       percent(F.col("total_edits"), total, 2).alias("pct_of_total"))
            .orderBy(F.col("total_edits").desc(), F.col("namespace").asc_nulls_first()))


def stream_edit_war_scores(edits_stream: DataFrame, work: str, min_edits: int = 3) -> DataFrame:
    d = F.col("byte_delta")
    pairs = (edits_stream.filter(F.col("namespace") == 0).groupBy("title", "user")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs(d)).alias("churn"),
                  F.count_if(d < 0).alias("reverts"), F.sum(d + 1).alias("growth")))
    run_running_aggregate(pairs, f"{work}/log", f"{work}/checkpoint", ["title", "user"])
    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("user", T.StringType())]
                          + [T.StructField(c, T.LongType()) for c in ("n", "churn", "reverts", "growth")])
    cur = current_groups(edits_stream.sparkSession, f"{work}/log", ["title", "user"], schema)
    g = (cur.groupBy("title")
         .agg(F.sum("n").cast("bigint").alias("total_edits"), F.count("user").alias("unique_editors"),
              F.sum("churn").cast("bigint").alias("total_churn"),
              F.sum("reverts").cast("bigint").alias("reverts_approx"), F.sum("growth").alias("_growth"))
         .filter(F.col("total_edits") >= min_edits))
    score = round_half_away(F.try_divide(ratio(F.col("total_edits"), F.col("unique_editors"))
                                         * F.col("total_churn").cast("double"),
                                         F.col("_growth").cast("double")), 2)
    return (g.withColumn("edit_war_score", score)
            .withColumn("article_status", war_status(F.col("edit_war_score"), F.col("unique_editors")))
            .select("title", "total_edits", "unique_editors", "total_churn", "reverts_approx", "edit_war_score",
                    "article_status")
            .orderBy(F.col("edit_war_score").desc_nulls_last(), F.col("title").asc()))


def stream_latest_per_event(edits_stream: DataFrame, work: str) -> DataFrame:
    """Latest row per event id under the dedupe order, however late a row arrives."""
    agg = edits_stream.groupBy("event_id").agg(F.max(latest_order(EDIT_COLUMNS)).alias("best"))
    run_running_aggregate(agg, f"{work}/log", f"{work}/checkpoint", ["event_id"])
    best = T.StructType([T.StructField("event_id", T.StringType()), agg.schema["best"]])
    newest = current_groups(edits_stream.sparkSession, f"{work}/log", ["event_id"], best)
    return newest.select(*[F.col("best")[c].alias(c) for c in EDIT_COLUMNS]).orderBy("event_id")


def stream_vandalism_alerts(edits_stream: DataFrame, work: str, min_score: int = 2) -> DataFrame:
    """Every qualifying large deletion, each row judged alone, written once."""
    alerts = scored_deletions(edits_stream, min_score).select(*RISK_COLUMNS[:-2], "ingested_at", "risk_score",
                                                               "risk_level")
    append_files(alerts, f"{work}/alerts", f"{work}/checkpoint")
    spark = edits_stream.sparkSession
    return spark.read.schema(alerts.schema).parquet(f"{work}/alerts")
