"""Batch load jobs: route raw changes into the warehouse tables.

One load (``ingest_batch``) routes a batch of raw records, materialises the
routed rows once (a reliable checkpoint, so a lost executor never forces a
re-parse that could disagree with what was already written), then:

1. archives the human and bot rows as JSON lines,
2. stores the rejected records as dead letters,
3. merges the human and bot rows into their tables, keeping the latest row
   per event and rewriting only the id blocks the batch touches.

Archive lines and dead letters have no key.  They belong to a run: an hour window, or one landing of feed pages.  However
many loads overlap in a run, it holds each record as often as the load that has it most often.  A
micro-batch of a stream instead has a load id of its own, and a replay of it replaces what it wrote.
Either way, running a load again leaves every table as it was after the first run.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editlake.operators.changes import (DEFAULT_SERVER_NAME, DEFAULT_WIKI, assign_window, dead_letter_rows, edit_rows,
                                        route_changes, routed_edits, run_hour)
from editlake.operators.dedupe import dedupe_latest, dedupe_tables, latest_order
from editlake.schemas import EDIT_COLUMNS, ROUTED_COLUMNS
from editlake.sources.archive import (append_runs, archive_lines, archived_table, parse_archive_lines, read_archive,
                                      replace_runs, replay_archive, window_run, write_archive)
from editlake.sources.feed import cap_window, explode_pages
from editlake.sources.tables import Warehouse

log = logging.getLogger(__name__)

ROUTE_TABLES = {"human": "human_edits", "bot": "bot_edits"}


def ingest_batch(raw: DataFrame, wh: Warehouse, load_id: str | None = None, wiki: str = DEFAULT_WIKI,
                 server_name: str = DEFAULT_SERVER_NAME, bot_flag: str = "truthy",
                 keep: tuple[str, ...] = (), run: Column | None = None) -> DataFrame:
    """Route, archive and load one batch of raw records; returns the routed rows.

    ``raw`` has ``payload``, ``window_start`` and ``ingested_at`` (plus any
    ``keep`` columns to carry into the result).  ``run`` names the run of each record, by default its hour window.
    Records are added to their runs; with a ``load_id`` they are stored under it instead and replace
    what an earlier load with this id wrote.  An empty batch writes nothing.
    """
    routed = _route_batch(raw, wiki, server_name, bot_flag, keep, run)
    log.info("loaded %s as %s", _store_batch(routed, wh, load_id, run is not None), load_id or "runs")
    return routed.drop("_run")


def _route_batch(raw: DataFrame, wiki: str, server_name: str, bot_flag: str, keep: tuple[str, ...] = (), run: Column | None = None) -> DataFrame:
    """The routed records, stored, with the name of their ``_run``."""
    named = raw.withColumn("_run", window_run(F.col("window_start")) if run is None else run)
    return route_changes(named, wiki, server_name, bot_flag, keep=(*keep, "_run")).checkpoint(eager=True)


def _store_batch(routed: DataFrame, wh: Warehouse, load_id: str | None = None, named_runs: bool = True) -> dict[str, int]:
    """Write what ``_route_batch`` gives to all tables; returns the number of records by route."""
    counts = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    if not counts:
        return counts
    if load_id is None:
        append_runs(routed, wh.path("archive"), F.col("_run"))
        wh.add_dead_letters(dead_letter_rows(routed, "_run").withColumnRenamed("_run", "load_id"))
    else:
        write_archive(routed, wh.path("archive"), load_id, F.col("_run") if named_runs else load_id)
        wh.write_dead_letters(dead_letter_rows(routed), load_id)
    for route, table in ROUTE_TABLES.items():
        wh.merge_edits(table, edit_rows(routed, route))
    return counts


def hourly_ingest(raw: DataFrame, wh: Warehouse, logical_time, wiki: str = DEFAULT_WIKI,
                  server_name: str = DEFAULT_SERVER_NAME, bot_flag: str = "truthy") -> DataFrame:
    """Load every raw record of the hour window that holds ``logical_time`` (repeats included)."""
    batch = assign_window(raw.filter(F.col("window_start") == run_hour(logical_time)), logical_time)
    return ingest_batch(batch, wh, None, wiki, server_name, bot_flag)


def edit_tables(wh: Warehouse) -> DataFrame:
    """Both edit tables as ``table_name`` plus the 17 columns."""
    return (wh.edits("human_edits").select(F.lit("human_edits").alias("table_name"), *EDIT_COLUMNS)
            .unionByName(wh.edits("bot_edits").select(F.lit("bot_edits").alias("table_name"), *EDIT_COLUMNS)))


def backfill_ingest(raw: DataFrame, wh: Warehouse, wiki: str = DEFAULT_WIKI,
                    server_name: str = DEFAULT_SERVER_NAME, bot_flag: str = "truthy",
                    load_id: str | None = None) -> DataFrame:
    """Load every window of ``raw`` at once; returns the edit tables afterwards."""
    ingest_batch(raw, wh, load_id, wiki, server_name, bot_flag)
    return edit_tables(wh)


def hourly_runs(raw: DataFrame, wh: Warehouse, wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME,
                bot_flag: str = "truthy") -> DataFrame:
    """Load all hour windows of ``raw`` as runs of their own, and report what each run changed, oldest first.

    Per run: ``window_start``, its records by route (``human``, ``bot``, ``dead_letter``), and for both tables the events that it added and
    those whose stored row it replaced. Runs don't depend on each other's order for what they leave behind, so they are loaded
    at once, as ``backfill_ingest`` does; what each one found is worked out from the rows of every event, run after run.
    """
    routed = _route_batch(raw.withColumn("run", F.col("window_start")), wiki, server_name, bot_flag, keep=("run",))
    table = F.when(F.col("route") == "bot", "bot").otherwise("human")
    loaded = (routed.filter("route != 'dead_letter'").groupBy(table.alias("table"), "event_id", "run")
              .agg(F.max(latest_order(EDIT_COLUMNS)).alias("row")))
    events = loaded.select("table", "event_id").distinct()
    held = [wh.edits(name).select(F.lit(route).alias("table"), "event_id", F.lit(None).cast("timestamp").alias("run"), latest_order(EDIT_COLUMNS).alias("row"))
            for route, name in ROUTE_TABLES.items()]
    # read before the load changes the tables
    held = reduce(DataFrame.unionByName, held).join(events, ["table", "event_id"], "left_semi")
    history = loaded.unionByName(held)
    before = F.max("row").over(Window.partitionBy("table", "event_id").orderBy(F.col("run").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1))
    history = history.withColumn("before", before).filter(F.col("run").isNotNull())
    changes = [F.count_if((F.col("table") == t) & did).alias(f"{t}_{name}") for t in ROUTE_TABLES
               for name, did in (("added", F.col("before").isNull()), ("replaced", F.col("row") > F.col("before")))]
    changed = history.groupBy("run").agg(*changes).checkpoint()
    _store_batch(routed, wh)
    counts = routed.groupBy("run").agg(*[F.count_if(F.col("route") == r).alias(r) for r in ("human", "bot", "dead_letter")])
    names = [f"{t}_{name}" for t in ROUTE_TABLES for name in ("added", "replaced")]
    return (counts.join(changed, "run", "left").na.fill(0, names)
            .select(F.col("run").alias("window_start"), "human", "bot", "dead_letter", *names).orderBy("window_start"))


def correct_bot_accounts(human: DataFrame, bots: DataFrame, wh: Warehouse) -> DataFrame:
    """Store all edits of an account in the table it belongs to; returns both tables.

    An account is a bot when its lower-cased name contains 'bot', or when its latest edit is in the bot table (an edit
    without a time is the earliest; of equally late ones, one in the bot table decides). Rows without a user stay where they are.
    """
    rows = human.select(*EDIT_COLUMNS, F.lit(False).alias("bot")).unionByName(bots.select(*EDIT_COLUMNS, F.lit(True).alias("bot")))
    latest = F.max(F.struct("event_timestamp", "bot"))["bot"]
    accounts = rows.filter(F.col("user").isNotNull()).groupBy("user").agg(latest.alias("latest"), F.bool_and("bot").alias("only_bot"), F.bool_or("bot").alias("some_bot"))
    belongs = F.col("latest") | F.lower("user").contains("bot")
    # only accounts with rows in the wrong table are joined; they are few
    moved = accounts.select("user", belongs.alias("to_bot"), "only_bot", "some_bot").filter("if(to_bot, not only_bot, some_bot)").select("user", "to_bot")
    placed = rows.join(moved, "user", "left").withColumn("bot", F.coalesce("to_bot", "bot"))
    for is_bot, table in ((False, "human_edits"), (True, "bot_edits")):
        wh.replace_edits(table, placed.filter(F.col("bot") == is_bot))
    return edit_tables(wh)


def landed_changes(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Change records of landed pages as raw rows, with their landing id."""
    rows = explode_pages(pages) if max_pages is None else cap_window(pages, max_pages)
    return rows.select("landing_id", "payload", "window_start", "ingested_at")


def feed_page_ingest(pages: DataFrame, wh: Warehouse, wiki: str = DEFAULT_WIKI,
                     server_name: str = DEFAULT_SERVER_NAME, bot_flag: str = "truthy",
                     max_pages: int | None = None, load_id: str | None = None) -> DataFrame:
    """Unpack landed pages and load their records; returns landing_id plus the routed rows."""
    return ingest_batch(landed_changes(pages, max_pages), wh, load_id, wiki, server_name, bot_flag,
                        keep=("landing_id",), run=landing_run())


def landing_run():
    """Run name of landed pages: each landing (one fetch of one window) is a run."""
    return F.concat(F.lit("landing__"), F.col("landing_id").cast("string"))


def edit_table_upsert(raw: DataFrame, wh: Warehouse, wiki: str = DEFAULT_WIKI,
                      server_name: str = DEFAULT_SERVER_NAME, bot_flag: str = "truthy") -> DataFrame:
    """Merge the human-routed records of ``raw`` into the human table; returns the table."""
    wh.merge_edits("human_edits", routed_edits(raw, "human", wiki, server_name, bot_flag).checkpoint())
    return wh.edits("human_edits")


def dead_letter_reprocess(wh: Warehouse, wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME,
                          bot_flag: str = "truthy") -> DataFrame:
    """Route stored dead letters again; load those that now pass, keep the rest once.

    Dead letters with a null payload are left as they are and not returned.
    """
    stored = wh.dead_letters_with_load()
    todo = stored.filter(F.col("raw_payload").isNotNull()).select(
        F.col("raw_payload").alias("payload"), F.lit(None).cast("timestamp").alias("window_start"),
        "ingested_at", F.col("error").alias("old_error"), "load_id")
    routed = route_changes(todo, wiki, server_name, bot_flag, keep=("old_error", "load_id")) \
        .checkpoint(eager=True)
    for route, table in (("human", "human_edits"), ("bot", "bot_edits")):
        wh.merge_edits(table, edit_rows(routed, route))
    append_runs(routed, wh.path("archive"), F.concat(F.lit("reprocess__"), F.date_format("ingested_at", "yyyy-MM-dd")))
    still_dead = routed.filter(F.col("route") == "dead_letter").select("raw_payload", "error", "ingested_at",
                                                                     "load_id")
    untouched = stored.filter(F.col("raw_payload").isNull())
    wh.replace_dead_letters(untouched.unionByName(still_dead))
    return routed.select(*ROUTED_COLUMNS, "old_error")


def archive_runs(raw: DataFrame, wh: Warehouse, wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME,
                 bot_flag: str = "truthy") -> DataFrame:
    """Archive the human and bot rows of every hour window in ``raw``; returns the archive read back.

    The windows' earlier lines are replaced, so ``raw`` must hold all records of each window it has.
    """
    replace_runs(route_changes(raw, wiki, server_name, bot_flag), wh.path("archive"), raw)
    lines = read_archive(wh.spark, wh.path("archive"))
    parsed = parse_archive_lines(lines)
    return parsed.filter("_ok").select("ds", "run_id", "route", *EDIT_COLUMNS)


def replay_into(lines: DataFrame, wh: Warehouse) -> tuple[DataFrame, int]:
    """Rebuild both edit tables from archive lines and write them.

    Returns the rebuilt tables (``table_name`` plus the 17 columns) and the
    number of lines that were not JSON objects.
    """
    rows, rejected = replay_archive(lines)
    rows = rows.checkpoint(eager=True)
    rejected_lines = rejected.first()["rejected_lines"]
    if rejected_lines:
        log.warning("archive replay skipped %d unreadable lines", rejected_lines)
    for table in ("human_edits", "bot_edits"):
        wh.replace_edits(table, rows.filter(F.col("table_name") == table).select(*EDIT_COLUMNS))
    return edit_tables(wh), rejected_lines


def rebuild_warehouse(wh: Warehouse, human: DataFrame, bots: DataFrame, lines: DataFrame, raw: DataFrame,
                      dead_letters: DataFrame, wiki: str = DEFAULT_WIKI, server_name: str = DEFAULT_SERVER_NAME,
                      bot_flag: str = "truthy") -> DataFrame:
    """Fill a new warehouse from everything held; returns both edit tables.

    The latest row per event wins, wherever it comes from: stored edits, archived ``lines`` or ``raw`` changes.
    Lines that break the declared schema become dead letters with the reason, beside those stored before and
    those of the raw changes.
    """
    wh.create_tables()
    routed = route_changes(raw, wiki, server_name, bot_flag).checkpoint()
    archived = parse_archive_lines(lines).withColumn("table_name", archived_table()).checkpoint()
    good = archived.filter(F.col("line_error").isNull())
    for route, table, stored in (("human", "human_edits", human), ("bot", "bot_edits", bots)):
        wh.replace_edits(table, stored.select(*EDIT_COLUMNS)
                         .unionByName(good.filter(F.col("table_name") == table).select(*EDIT_COLUMNS))
                         .unionByName(edit_rows(routed, route)))
    refused = archived.filter(F.col("line_error").isNotNull()).select(
        F.col("line").alias("raw_payload"), F.col("line_error").alias("error"), "ingested_at")
    sources = {"stored": dead_letters, "changes": dead_letter_rows(routed), "archive": refused}
    tagged = [rows.select("raw_payload", "error", "ingested_at", F.lit(f"rebuild__{name}").alias("load_id"))
              for name, rows in sources.items()]
    wh.replace_dead_letters(reduce(DataFrame.unionByName, tagged))
    return edit_tables(wh)


def archive_consistency(lines: DataFrame, human: DataFrame, bots: DataFrame) -> DataFrame:
    """Events in both the replayed archive and the loaded tables whose rows differ.

    Both sides are reduced to one row per (table, event), so the join is
    one-to-one; ``differing_columns`` lists the differing columns in table order.
    """
    rows, _ = replay_archive(lines)
    replayed = dedupe_latest(rows, group=("table_name",)).filter(F.col("event_id").isNotNull())
    loaded = dedupe_tables({"human_edits": human, "bot_edits": bots}).filter(F.col("event_id").isNotNull())
    a = replayed.select("table_name", "event_id", *[F.col(c).alias(f"a_{c}") for c in EDIT_COLUMNS])
    b = loaded.select("table_name", "event_id", *[F.col(c).alias(f"b_{c}") for c in EDIT_COLUMNS])
    # Spark takes parsed lines for much smaller than they are, and would send the whole archive to every executor
    joined = a.hint("merge").join(b, ["table_name", "event_id"])
    diffs = F.filter(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c))
                               for c in EDIT_COLUMNS]), lambda x: x.isNotNull())
    return (joined.select("table_name", "event_id", diffs.alias("differing_columns"))
            .filter(F.size("differing_columns") > 0)
            .orderBy("table_name", "event_id"))


__all__ = ["ingest_batch", "hourly_ingest", "backfill_ingest", "feed_page_ingest", "edit_table_upsert",
           "dead_letter_reprocess", "archive_runs", "replay_into", "rebuild_warehouse", "archive_consistency", "edit_tables",
           "landed_changes", "archive_lines"]
