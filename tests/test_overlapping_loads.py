"""Loads that overlap keep every record as often as one of them has it, and touch nothing else."""

import datetime
import glob
import json

import pytest
from pyspark.sql import functions as F

from edits import T0, edit, edits_frame
from editlake.operators.repeats import missing_rows, repeat_rows
from editlake.plans import loads
from editlake.schemas import DEAD_LETTER_SCHEMA
from editlake.sources.archive import read_archive
from editlake.sources.tables import Warehouse, read_table

HOUR = datetime.timedelta(hours=1)


def change(n, hour=0, good=True):
    """A made-up change record of an hour after T0; a bad one lacks its title."""
    time = T0 + hour * HOUR
    record = {"rcid": n, "title": f"P{n}", "user": "Ada", "timestamp": time.strftime("%Y-%m-%dT%H:10:00Z")}
    if not good:
        del record["title"]
    return json.dumps(record), time, time + HOUR


def changes(spark, *rows):
    return spark.createDataFrame(list(rows), "payload string, window_start timestamp, ingested_at timestamp")


def dead(wh):
    return sorted(json.loads(r["raw_payload"])["rcid"] for r in wh.dead_letters().collect())


def archived(wh):
    return sorted((r["run_id"], json.loads(r["line"])["event_id"]) for r in read_archive(wh.spark, wh.path("archive")).collect())


def state(wh):
    return dead(wh), archived(wh), sorted(map(repr, loads.edit_tables(wh).collect()))


def test_backfills_of_different_records_over_one_span_keep_both(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    ends = [change(1), change(2, 2)]
    loads.backfill_ingest(changes(spark, *ends, change(3, good=False)), wh)
    loads.backfill_ingest(changes(spark, *ends, change(4, good=False), change(5)), wh)
    assert dead(wh) == [3, 4]
    assert [e for _, e in archived(wh)] == ["1", "5", "2"]


def test_backfill_then_hourly_rerun_stores_each_record_once(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    # a record that was landed twice as it is stays twice
    raw = changes(spark, change(1), change(1), change(2, good=False), change(2, good=False), change(3, 1), change(4, 1, good=False))
    loads.backfill_ingest(raw, wh)
    before = state(wh)
    assert before[0] == [2, 2, 4] and len(before[1]) == 3
    for hour in (0, 1, 1):
        assert loads.hourly_ingest(raw, wh, T0 + hour * HOUR + datetime.timedelta(minutes=20)).count() == (4, 2)[hour]
        assert state(wh) == before
    other = Warehouse(spark, f"{work_dir}/hourly")
    for hour in (1, 0):
        loads.hourly_ingest(raw, other, T0 + hour * HOUR)
    assert state(other) == before


def test_landed_pages_are_loaded_once_however_they_overlap(spark, sf001, work_dir):
    pages = read_table(spark, sf001, "feed_pages")
    first, second = (r[0] for r in pages.select("landing_id").distinct().orderBy("landing_id").limit(2).collect())
    wh = Warehouse(spark, work_dir)
    loads.feed_page_ingest(pages.filter(F.col("landing_id") == first), wh)
    both = pages.filter(F.col("landing_id").isin(first, second))
    routed = loads.feed_page_ingest(both, wh)
    assert wh.dead_letters().count() == routed.filter("route = 'dead_letter'").count()
    assert read_archive(spark, wh.path("archive")).count() == routed.filter("route != 'dead_letter'").count()


def test_two_reprocess_runs_keep_both_archives(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    for n in (1, 2):
        letters = [(change(n)[0], "old", T0), (change(9, good=False)[0], "old", T0)]
        wh.add_dead_letters(spark.createDataFrame(letters, DEAD_LETTER_SCHEMA).withColumn("load_id", F.lit("window__x")))
        loads.dead_letter_reprocess(wh)
    assert [e for _, e in archived(wh)] == ["1", "2"]
    assert sorted(r["event_id"] for r in wh.edits("human_edits").collect()) == ["1", "2"]


def test_windows_are_archive_runs_of_their_own(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    late = (*change(2)[:2], T0 + 5 * HOUR)
    loads.archive_runs(changes(spark, change(1), late, change(3, 1)), wh)
    lines = archived(wh)
    assert len({run for run, _ in lines}) == 2 and [e for _, e in lines] == ["1", "2", "3"]
    loads.archive_runs(changes(spark, change(7), change(8, good=False)), wh)
    assert [e for _, e in archived(wh)] == ["7", "3"]
    # a window in which nothing can be loaded any more loses its lines
    loads.archive_runs(changes(spark, change(7, good=False)), wh)
    assert [e for _, e in archived(wh)] == ["3"]


@pytest.fixture()
def given(spark, work_dir):
    """Small given tables over several id blocks, one event loaded twice."""
    later = T0 + 3 * HOUR
    rows = [edit(event_id="1", title="a"), edit(event_id="1", title="a2", ingested_at=later), edit(event_id="25", title="b"), edit(event_id="47", title="c")]
    edits_frame(spark, rows).write.parquet(f"{work_dir}/given/human_edits.parquet")
    edits_frame(spark, []).write.parquet(f"{work_dir}/given/bot_edits.parquet")
    spark.createDataFrame([("7", "old", T0)], DEAD_LETTER_SCHEMA).write.parquet(f"{work_dir}/given/dead_letters.parquet")
    return f"{work_dir}/given"


def test_hourly_load_writes_only_the_blocks_it_touches(spark, work_dir, given):
    wh = Warehouse(spark, f"{work_dir}/wh", block_size=10, base=given)
    for _ in range(2):
        loads.hourly_ingest(changes(spark, change(22), change(3, 1)), wh, T0)
        assert {r["event_id"]: r["title"] for r in wh.edits("human_edits").collect()} == {"1": "a2", "22": "P22", "25": "b", "47": "c"}
    assert len(glob.glob(f"{work_dir}/wh/human_edits/id_block=*")) == 1
    assert not glob.glob(f"{work_dir}/wh/dead_letters") and wh.dead_letters().count() == 1
    loads.hourly_ingest(changes(spark, change(3, 1)), wh, T0 + HOUR)
    assert {r["event_id"] for r in wh.edits("human_edits").collect()} == {"1", "3", "22", "25", "47"}


def test_reprocessed_dead_letters_of_given_tables_are_gone(spark, work_dir, given):
    spark.createDataFrame([(change(5)[0], "old", T0)], DEAD_LETTER_SCHEMA).write.mode("overwrite").parquet(f"{given}/dead_letters.parquet")
    wh = Warehouse(spark, f"{work_dir}/wh", base=given)
    assert loads.dead_letter_reprocess(wh).count() == 1
    assert wh.dead_letters().count() == 0
    assert read_table(spark, given, "dead_letters").count() == 1


def test_a_load_computes_its_batch_once(spark, sf001, work_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    raw = read_table(spark, sf001, "raw_changes").limit(200)
    loads.edit_table_upsert(raw.mapInArrow(count, raw.schema), Warehouse(spark, work_dir, base=sf001)).count()
    assert seen.value == 200


def test_missing_rows_are_counted_not_compared(spark):
    stored = spark.createDataFrame([("a", 1)] * 3 + [(None, 2)], "x string, y int")
    loaded = spark.createDataFrame([("a", 1)] * 5 + [(None, 2)] * 2 + [("b", None)], "x string, y int")
    assert sorted(map(repr, missing_rows(stored, loaded).collect())) == sorted(map(repr, spark.createDataFrame([("a", 1)] * 2 + [(None, 2), ("b", None)], "x string, y int").collect()))
    counts = {r["n"]: r["count"] for r in repeat_rows(spark.range(-1, 130).selectExpr("id AS n", "id AS k"), "k").groupBy("n").count().collect()}
    assert counts == {n: n for n in range(1, 130)}


def test_hourly_runs_report_what_single_loads_change(spark, sf001, work_dir):
    raw = read_table(spark, sf001, "raw_changes")
    windows = [r[0] for r in raw.select("window_start").distinct().orderBy("window_start").limit(3).collect()]
    again = raw.filter(F.col("window_start") == windows[0]).withColumn("window_start", F.lit(windows[2])).withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 9 HOURS"))
    raw = raw.filter(F.col("window_start").isin(windows)).unionByName(again)
    single, bulk = (Warehouse(spark, f"{work_dir}/{name}", base=sf001) for name in ("single", "bulk"))
    expected = []
    for window in windows:
        tables = ("human_edits", "bot_edits")
        before = [{r["event_id"]: r for r in single.edits(t).collect()} for t in tables]
        routes = [r["route"] for r in loads.hourly_ingest(raw, single, window).collect()]
        after = [{r["event_id"]: r for r in single.edits(t).collect()} for t in tables]
        changed = [n for b, a in zip(before, after) for n in (len(a.keys() - b.keys()), sum(b[e] != a[e] for e in b))]
        expected.append((window, *[routes.count(r) for r in ("human", "bot", "dead_letter")], *changed))
    assert list(map(tuple, loads.hourly_runs(raw, bulk).collect())) == expected
    assert any(row[5] for row in expected)

    def kept(wh):
        return [sorted(map(repr, df.collect())) for df in (loads.edit_tables(wh), wh.dead_letters(), read_archive(spark, wh.path("archive")))]
    whole = kept(bulk)
    assert whole == kept(single)
    repeated = loads.hourly_runs(raw, bulk).collect()
    assert kept(bulk) == whole and all(r["human_added"] == r["human_replaced"] == r["bot_added"] == 0 for r in repeated)


def test_accounts_move_to_the_table_of_their_latest_edit(spark, work_dir):
    at = lambda n: T0 + datetime.timedelta(minutes=n)
    human = [("1", "Ada", 1), ("2", "Ada", 9), ("3", "Worker", 1), ("4", "CleanBOT", 1), ("5", None, 1), ("6", "Tie", 5), ("7", "Timeless", None)]
    bots = [("8", "Ada", 5), ("9", "Worker", 2), ("10", None, 3), ("11", "Tie", 5), ("12", "Timeless", 0)]
    frames = [edits_frame(spark, [edit(event_id=i, user=u, event_timestamp=None if t is None else at(t)) for i, u, t in rows]) for rows in (human, bots)]
    for step in range(2):
        wh = Warehouse(spark, f"{work_dir}/{step}")
        found = loads.correct_bot_accounts(*frames, wh).collect()
        ids = {t: sorted(int(r["event_id"]) for r in found if r["table_name"] == t) for t in ("human_edits", "bot_edits")}
        assert ids == {"human_edits": [1, 2, 5, 8], "bot_edits": [3, 4, 6, 7, 9, 10, 11, 12]}
        frames = [wh.edits("human_edits"), wh.edits("bot_edits")]


def test_dead_letters_of_a_run_are_written_by_one_task(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    loads.backfill_ingest(changes(spark, *[change(n, n % 2, good=False) for n in range(40)]).repartition(8), wh)
    assert len(glob.glob(f"{work_dir}/dead_letters/*/*.parquet")) == 2 and len(dead(wh)) == 40
