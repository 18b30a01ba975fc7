"""Revert chains, field audit, reconciliation and rebuilding a warehouse, on small made-up rows."""

import datetime
import json

from pyspark.sql import functions as F

from edits import T0, edit, edits_frame
from editlake.operators.dedupe import dedupe_latest
from editlake.plans.checks import load_reconciliation
from editlake.plans.loads import rebuild_warehouse
from editlake.plans.page_history import article_velocity, page_revert_chains
from editlake.schemas import ARCHIVE_LINE_SCHEMA, DEAD_LETTER_SCHEMA, FEED_PAGE_SCHEMA, RAW_CHANGE_SCHEMA
from editlake.sources.archive import archive_lines, audit_fields
from editlake.sources.feed import explode_pages
from editlake.sources.tables import Warehouse


def _edits(spark, deltas, minutes, title="A"):
    return edits_frame(spark, [
        edit(event_id=f"{title}{i}", revision_id=i, title=title, byte_delta=delta, user=f"U{i % 2}",
             event_timestamp=T0 + datetime.timedelta(minutes=minutes * i)) for i, delta in enumerate(deltas)])


def test_chains_cross_hours_and_stop_at_unknown_sizes(spark):
    deltas = [5, -5, 5, None, -5, 0, 0, 7, -7, 7, -7, 3]
    for minutes in (0, 1, 25, 60, 600):
        rows = page_revert_chains(_edits(spark, deltas, minutes)).orderBy("chain_no").collect()
        assert [(r.title, r.chain_no, r.edits, r.editors, r.bytes) for r in rows] == [("A", 1, 3, 2, 5), ("A", 2, 4, 2, 7)]


def test_peak_excludes_its_end_and_prefers_the_earliest(spark):
    edits = _edits(spark, [1, -2, None, 4, 5], 12 * 60).union(_edits(spark, [1, 1], 1, "rare"))
    row, = article_velocity(edits).collect()
    assert (row.title, row.total_edits, row.peak_edits, row.peak_editors, row.peak_churn) == ("A", 5, 2, 2, 3)
    assert row.peak_start == edits.agg({"event_timestamp": "min"}).first()[0]


def test_audit_counts_each_fault_once(spark):
    good = {"wiki": "w", "title": "", "namespace": 1, "is_minor": True, "ingested_at": "2026-01-01T10:00:00Z"}
    texts = [json.dumps(good), json.dumps(good | {"namespace": 1.0, "title": None, "ingested_at": "2026-02-30T10:00:00Z"}),
             json.dumps(good | {"namespace": 2**63, "title": 7, "ingested_at": "2026-01-01T10:00:00Z\n"}),
             json.dumps(good | {"namespace": -2**63, "is_minor": "true", "Title": 1, "ingested_at": 5}),
             '{"wiki": "w", "wiki": "w"}', json.dumps(good) + " x", "[1]", "", None, "{}{}"]
    lines = spark.createDataFrame([("2026-01-01", "r", text) for text in texts], ARCHIVE_LINE_SCHEMA)
    rows = {r.field: r for r in audit_fields(lines, "lines").collect()}
    assert len(rows) == 17 and {(r.readable_lines, r.unreadable_lines) for r in rows.values()} == {(4, 6)}
    assert {f for f, r in rows.items() if r.required} == {"wiki", "title", "ingested_at"}
    found = {f: (r.missing, r.nulls, r.wrong_type) for f, r in rows.items()}
    assert found["namespace"] == (0, 0, 2) and found["title"] == (0, 1, 1) and found["is_minor"] == (0, 0, 1)
    assert found["ingested_at"] == (0, 0, 3) and found["user"] == (4, 0, 0) and found["wiki"] == (0, 0, 0)
    assert audit_fields(lines.limit(0), "none").count() == 17


def test_reconciliation_counts_events_once_per_hour(spark):
    def change(rcid, time):
        return {"rcid": rcid, "title": "A", "user": "U", "timestamp": f"2026-01-01T{time}Z", "type": "edit"}

    raw = [change(1, "10:00:00"), change(1, "10:00:00"), change(2, "10:59:59"), change(2, "11:00:00"), {"rcid": 9}]
    body = json.dumps({"query": {"recentchanges": [change(1, "10:00:00"), change(3, "11:30:00")]}})
    rows = load_reconciliation(
        spark.createDataFrame([(json.dumps(r), T0, T0) for r in raw], RAW_CHANGE_SCHEMA),
        spark.createDataFrame([(1, T0, 1, T0, body)], FEED_PAGE_SCHEMA),
        edits_frame(spark, [edit(event_id="1"), edit(event_id="1"), edit(event_id=None)]),
        edits_frame(spark, [edit(event_id="3")])).collect()
    assert [tuple(r)[1:] for r in rows] == [(2, 1, 1), (2, 1, 1)]


def test_rebuild_keeps_the_latest_rows_and_refused_lines(spark, work_dir):
    late = T0 + datetime.timedelta(days=1)
    lines = archive_lines(edits_frame(spark, [
        edit(event_id="1", title="newer", ingested_at=late), edit(event_id="2", user="Sortbot")])
        .withColumn("route", F.lit(None).cast("string"))).select("ds", "run_id", "line")
    bad = spark.createDataFrame([("d", "r", '{"wiki": "w", "title": "t"}'), ("d", "r", "cut {"), ("d", "r", None)], ARCHIVE_LINE_SCHEMA)
    change = {"rcid": 3, "title": "A", "user": "U", "timestamp": "2026-01-01T10:00:00Z", "type": "edit"}
    raw = spark.createDataFrame([(json.dumps(change), T0, T0), ("7", T0, T0)], RAW_CHANGE_SCHEMA)
    stored = spark.createDataFrame([("x", "old", T0)], DEAD_LETTER_SCHEMA)
    wh = Warehouse(spark, work_dir)
    human, bots = edits_frame(spark, [edit(event_id="1", title="older")]), edits_frame(spark, [])
    rows = rebuild_warehouse(wh, human, bots, lines.union(bad).union(lines), raw, stored).collect()
    assert sorted((r.table_name, r.event_id, r.title) for r in rows) == [
        ("bot_edits", "2", "A"), ("human_edits", "1", "newer"), ("human_edits", "3", "A")]
    assert sorted(r.error for r in wh.dead_letters().collect()) == [
        "not a JSON object", "not a JSON object", "not a JSON object", "old", "schema violation: ingested_at"]
    wh.merge_edits("human_edits", edits_frame(spark, [edit(event_id="4")]))
    assert wh.edits("human_edits").count() == 3


def test_elements_of_pages_that_repeat_a_key_stay_json_text(spark):
    body = '{"query": {"recentchanges": ["edit", null, 7, {"rcid": 1, "rcid": 2}, "a\\"b"]}}'
    rows = explode_pages(spark.createDataFrame([(1, T0, 1, T0, body)], FEED_PAGE_SCHEMA)).orderBy("position").collect()
    assert [r.payload for r in rows] == ['"edit"', "null", "7", '{"rcid":1,"rcid":2}', '"a\\"b"']


def test_risk_ranks_undone_edits_first_and_ignores_what_comes_later(spark, sf001):
    from editlake.plans.page_history import revert_risk
    from editlake.sources.tables import read_table
    # one row per event, so that leaving out rows leaves out whole events
    edits = dedupe_latest(read_table(spark, sf001, "human_edits").unionByName(read_table(spark, sf001, "history_edits"))).checkpoint()
    found = revert_risk(edits).collect()
    undone, others = ([r["risk"] for r in found if r["undone"] == side] for side in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in undone for b in others)
    assert len(undone) >= 50 and wins >= 0.9 * len(undone) * len(others)
    first, last = (f(r["event_timestamp"] for r in found) for f in (min, max))
    middle, cutoff = first + (last - first) / 2, first - datetime.timedelta(seconds=1)
    early = {r["event_id"]: r["risk"] for r in revert_risk(edits.filter(F.col("event_timestamp") <= F.lit(middle)), cutoff).collect()}
    whole = {r["event_id"]: r["risk"] for r in revert_risk(edits, cutoff).collect()}
    assert early and all(whole[e] == risk for e, risk in early.items())


def test_risk_without_a_past(spark):
    from editlake.plans.page_history import revert_risk
    rows = revert_risk(_edits(spark, [5, -5, None], 10)).collect()
    assert [(r["undone"], r["risk"]) for r in sorted(rows, key=lambda r: r["event_id"])] == [(True, 0.5), (False, 0.5), (False, 0.5)]
    assert revert_risk(_edits(spark, [5], 1).limit(0)).count() == 0
