"""Batch loads into a warehouse: reruns, merges, archive round trips, reprocessing."""

import datetime
import json

from pyspark.sql import functions as F

from edits import T0, edit, edits_frame
from editlake.operators.changes import route_changes
from editlake.operators.dedupe import dedupe_latest, dedupe_tables
from editlake.plans import loads
from editlake.schemas import EDIT_COLUMNS
from editlake.sources.archive import read_archive
from editlake.sources.tables import Warehouse, read_table


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_merge_keeps_latest_and_leaves_other_blocks(spark, work_dir):
    wh = Warehouse(spark, work_dir, block_size=10)
    first = edits_frame(spark, [edit(event_id="1", title="a"), edit(event_id="25", title="b"), edit(event_id=None)])
    wh.merge_edits("human_edits", first)
    later = T0 + datetime.timedelta(hours=2)
    batch = edits_frame(spark, [edit(event_id="1", title="a2", ingested_at=later), edit(event_id=None, title="n2",
                                                                                      ingested_at=later)])
    wh.merge_edits("human_edits", batch)
    wh.merge_edits("human_edits", batch)
    got = {r["event_id"]: r["title"] for r in wh.edits("human_edits").collect()}
    assert got == {"1": "a2", "25": "b", None: "n2"}


def test_hourly_ingest_rerun_changes_nothing(spark, sf001, work_dir):
    raw = read_table(spark, sf001, "raw_changes")
    wh = Warehouse(spark, work_dir).import_tables(sf001, archive=False)
    window = raw.agg(F.min("window_start")).first()[0]
    first = loads.hourly_ingest(raw, wh, window)
    n_window = raw.filter(F.col("window_start") == window).count()
    assert first.count() == n_window
    after_one = (rows(wh.edits("human_edits")), rows(wh.edits("bot_edits")), rows(wh.dead_letters()))
    loads.hourly_ingest(raw, wh, window)
    after_two = (rows(wh.edits("human_edits")), rows(wh.edits("bot_edits")), rows(wh.dead_letters()))
    assert after_one == after_two
    human = wh.edits("human_edits")
    assert human.count() == human.select("event_id").distinct().count() + 0


def test_hourly_ingest_of_empty_window_writes_nothing(spark, sf001, work_dir):
    raw = read_table(spark, sf001, "raw_changes")
    wh = Warehouse(spark, work_dir)
    assert loads.hourly_ingest(raw, wh, datetime.datetime(1999, 1, 1)).count() == 0
    assert wh.edits("human_edits").count() == 0


def test_backfill_equals_dedupe_of_everything(spark, sf001, work_dir):
    raw = read_table(spark, sf001, "raw_changes")
    wh = Warehouse(spark, work_dir).import_tables(sf001, archive=False)
    got = loads.backfill_ingest(raw, wh)
    routed = route_changes(raw)
    expected = dedupe_tables({
        "human_edits": read_table(spark, sf001, "human_edits").unionByName(
            routed.filter("route = 'human'").select(*EDIT_COLUMNS)),
        "bot_edits": read_table(spark, sf001, "bot_edits").unionByName(
            routed.filter("route = 'bot'").select(*EDIT_COLUMNS)),
    })
    assert rows(got) == rows(expected)
    dead = read_table(spark, sf001, "dead_letters").count() + routed.filter("route = 'dead_letter'").count()
    assert wh.dead_letters().count() == dead


def test_windows_one_at_a_time_equal_backfill(spark, sf001, work_dir):
    raw = read_table(spark, sf001, "raw_changes")
    windows = [r[0] for r in raw.select("window_start").distinct().orderBy(F.col("window_start").desc())
               .limit(4).collect()]
    some = raw.filter(F.col("window_start").isin(windows))
    one = Warehouse(spark, work_dir + "/one")
    for w in windows:
        loads.hourly_ingest(some, one, w)
    allw = Warehouse(spark, work_dir + "/all")
    loads.backfill_ingest(some, allw)
    assert rows(loads.edit_tables(one)) == rows(loads.edit_tables(allw))


def test_archive_round_trip(spark, sf001, work_dir):
    raw = read_table(spark, sf001, "raw_changes")
    wh = Warehouse(spark, work_dir)
    back = loads.archive_runs(raw, wh)
    routed = route_changes(raw).filter("route != 'dead_letter'")
    assert rows(back, ["route", *EDIT_COLUMNS]) == rows(routed, ["route", *EDIT_COLUMNS])
    lines = read_archive(spark, wh.path("archive"))
    assert all(":" not in r["run_id"] and "+" not in r["run_id"] for r in lines.select("run_id").distinct().collect())
    n_lines = lines.count()
    loads.archive_runs(raw, wh)
    lines = read_archive(spark, wh.path("archive"))
    assert lines.count() == n_lines
    replayed, rejected = loads.replay_into(lines, Warehouse(spark, work_dir + "/replay"))
    assert rejected == 0
    expected = dedupe_tables({"human_edits": routed.filter("route = 'human'").select(*EDIT_COLUMNS),
                              "bot_edits": routed.filter("route = 'bot'").select(*EDIT_COLUMNS)})
    assert rows(replayed) == rows(expected)


def test_replay_rules_for_old_lines(spark, work_dir):
    line = {c: None for c in EDIT_COLUMNS}
    line.update(event_id="9", title="T", user="Abbott", ingested_at="2026-01-01T11:05:00Z", wiki="w")
    human_line = dict(line, user="Ada", route="human", event_id="8")
    rows_in = [("2026-01-01", "r", json.dumps(line)), ("2026-01-01", "r", json.dumps(human_line)),
               ("2026-01-01", "r", '{"event_id": "7", "title": "cut')]
    lines = spark.createDataFrame(rows_in, "ds string, run_id string, line string")
    tables, rejected = loads.replay_into(lines, Warehouse(spark, work_dir))
    got = {(r["table_name"], r["event_id"]) for r in tables.collect()}
    assert got == {("bot_edits", "9"), ("human_edits", "8")} and rejected == 1
    one = tables.filter("event_id = '9'").collect()[0]
    assert one["ingested_at"] == datetime.datetime(2026, 1, 1, 11, 5)


def test_dead_letter_reprocess(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    good = json.dumps({"rcid": 5, "title": "A", "user": "Ada", "timestamp": "2026-01-01T10:00:00Z"})
    dead = spark.createDataFrame([(good, "old error", T0), ("7", "old", T0), (None, "gone", T0)],
                                 "raw_payload string, error string, ingested_at timestamp")
    wh.replace_dead_letters(dead.withColumn("load_id", F.lit("imported")))
    out = loads.dead_letter_reprocess(wh)
    assert {(r["route"], r["old_error"]) for r in out.collect()} == {("human", "old error"), ("dead_letter", "old")}
    left = {(r["raw_payload"], r["error"]) for r in wh.dead_letters().collect()}
    assert left == {("7", "not a JSON object"), (None, "gone")}
    assert [r["event_id"] for r in wh.edits("human_edits").collect()] == ["5"]


def test_edit_table_upsert_is_idempotent(spark, sf001, work_dir):
    raw = read_table(spark, sf001, "raw_changes")
    wh = Warehouse(spark, work_dir).import_tables(sf001, archive=False)
    first = rows(loads.edit_table_upsert(raw, wh))
    assert rows(loads.edit_table_upsert(raw, wh)) == first
    human = read_table(spark, sf001, "human_edits")
    assert len(first) == dedupe_latest(human.unionByName(
        route_changes(raw).filter("route = 'human'").select(*EDIT_COLUMNS))).count()


def test_archive_consistency_reports_differences(spark):
    base = edit(event_id="1", title="A")
    changed = edit(event_id="1", title="B")
    line = {c: v for c, v in zip(EDIT_COLUMNS, base)}
    for c in ("event_timestamp", "publisher_ts", "ingested_at", "window_start"):
        line[c] = line[c] and line[c].strftime("%Y-%m-%dT%H:%M:%SZ")
    line["route"] = "human"
    lines = spark.createDataFrame([("d", "r", json.dumps(line))], "ds string, run_id string, line string")
    empty = edits_frame(spark, [])
    out = loads.archive_consistency(lines, edits_frame(spark, [changed]), empty).collect()
    assert [(r["table_name"], r["event_id"], r["differing_columns"]) for r in out] == \
        [("human_edits", "1", ["title"])]
    assert loads.archive_consistency(lines, edits_frame(spark, [base]), empty).count() == 0


def test_archive_consistency_never_broadcasts_the_archive(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("archive_lines", "human_edits", "bot_edits")]
    plan = loads.archive_consistency(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_merge_of_many_blocks_joins_on_the_block(spark, work_dir):
    wh = Warehouse(spark, work_dir, block_size=10)
    wh.merge_edits("human_edits", edits_frame(spark, [edit(event_id=str(i), title="a") for i in range(0, 50, 7)]))
    later = T0 + datetime.timedelta(hours=2)
    wh.merge_edits("human_edits", edits_frame(spark, [edit(event_id="7", title="b", ingested_at=later),
                                                      edit(event_id="35", title="c", ingested_at=later)]))
    got = {r["event_id"]: r["title"] for r in wh.edits("human_edits").collect()}
    assert got == {"0": "a", "7": "b", "14": "a", "21": "a", "28": "a", "35": "c", "42": "a", "49": "a"}


def test_rerun_without_dead_letters_clears_the_earlier_ones(spark, sf001, work_dir):
    raw = read_table(spark, sf001, "raw_changes")
    good = raw.join(route_changes(raw).filter("route = 'human'").select(F.col("window_start")).limit(1), "window_start").limit(50)
    wh = Warehouse(spark, work_dir)
    loads.ingest_batch(good.withColumn("payload", F.lit("not json")), wh, "run")
    loads.ingest_batch(good.withColumn("payload", F.lit("not json")), wh, "other")
    assert wh.dead_letters().count() == 2 * good.count()
    fine = '{"rcid": 5, "title": "T", "user": "Ada", "timestamp": "2026-02-01T10:30:00Z"}'
    loads.ingest_batch(good.withColumn("payload", F.lit(fine)), wh, "run")
    assert wh.dead_letters().count() == good.count()


def test_one_large_run_is_archived_by_several_tasks(spark, sf001, work_dir):
    import glob
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        raw = read_table(spark, sf001, "raw_changes").withColumn("window_start", F.lit(T0)).repartition(8)
        for _ in range(2):
            loads.ingest_batch(raw, Warehouse(spark, work_dir), "run")
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{work_dir}/archive/load_id=run/*/*/*.txt")) > 1
    assert read_archive(spark, f"{work_dir}/archive").count() == route_changes(raw).filter("route != 'dead_letter'").count()
