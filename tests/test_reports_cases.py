"""Hand-worked cases for the report rules (rows are made up for the test)."""

import datetime

import pytest

from edits import T0, edit, edits_frame
from editlake.plans import reports as R
from editlake.schemas import DEAD_LETTER_SCHEMA, EDIT_SCHEMA


def empty(spark):
    return spark.createDataFrame([], EDIT_SCHEMA)


@pytest.mark.parametrize("deltas, editors, score, status", [
    ([600, -600, 600, -600], 2, 1200.0, "High Risk — Edit War"),
    ([500, -500, 500, -500], 2, 1000.0, "Contested"),
    ([50, -50, 50, -50], 2, 100.0, "Normal"),
    ([10, 20, 30], 1, 2.86, "Single Editor"),
    ([-100, -100, -100], 3, -1.01, "Normal"),
    ([-1, -1, -1], 3, None, "Normal"),
])
def test_edit_war_scores(spark, deltas, editors, score, status):
    rows = [edit(title="P", user=f"u{i % editors}", byte_delta=d) for i, d in enumerate(deltas)]
    out = R.edit_wars(edits_frame(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["edit_war_score"] == score and out[0]["article_status"] == status


def test_edit_wars_needs_three_edits_and_sorts_nulls_last(spark):
    rows = [edit(title="small", byte_delta=5), edit(title="small", byte_delta=5)]
    rows += [edit(title="nul", user=f"u{i}", byte_delta=-1) for i in range(3)]
    rows += [edit(title="hot", user=f"u{i % 2}", byte_delta=d) for i, d in enumerate([600, -600, 600, -600])]
    rows += [edit(title="talk", namespace=1, byte_delta=600) for _ in range(3)]
    out = [r["title"] for r in R.edit_wars(edits_frame(spark, rows)).collect()]
    assert out == ["hot", "nul"]


@pytest.mark.parametrize("delta, minor, anon, comment, q5, n7", [
    (-500, False, True, "", None, None),
    (-501, False, False, "", None, None),
    (-501, False, True, "text", (2, "MEDIUM"), (2, "MEDIUM")),
    (-1000, True, False, "text", None, None),
    (-1001, True, False, "\t", (3, "HIGH"), (3, "HIGH")),
    (-1001, True, False, None, (2, "MEDIUM"), (3, "HIGH")),
    (-5000, False, False, "text", None, None),
    (-5001, False, False, "text", (3, "HIGH"), (3, "HIGH")),
    (-5001, True, False, "text", (5, "CRITICAL"), (5, "CRITICAL")),
    (-5001, True, True, "", (8, "CRITICAL"), (8, "CRITICAL")),
    (-5001, True, True, "　 ", (8, "CRITICAL"), (8, "CRITICAL")),
])
def test_vandalism_scores(spark, delta, minor, anon, comment, q5, n7):
    df = edits_frame(spark, [edit(event_id="1", byte_delta=delta, is_minor=minor, user_is_anon=anon, comment=comment)])
    got = [(r["risk_score"], r["risk_level"]) for r in R.vandalism_risk(df).collect()]
    assert got == ([q5] if q5 else [])
    got = [(r["risk_score"], r["risk_level"]) for r in R.vandalism_risk_brief(df).collect()]
    assert got == ([n7] if n7 else [])


def test_vandalism_order_and_columns(spark):
    rows = [edit(event_id=e, byte_delta=d, user_is_anon=True) for e, d in [("b", -600), ("a", -600), (None, -600),
                                                                           ("c", -9000)]]
    out = R.vandalism_risk(edits_frame(spark, rows))
    assert out.columns[0] == "event_id" and out.columns[-2:] == ["risk_score", "risk_level"]
    assert [r["event_id"] for r in out.collect()] == ["c", "a", "b", None]
    assert "event_id" not in R.vandalism_risk_brief(edits_frame(spark, rows)).columns


def test_dedup_audit_and_duplicate_rate(spark):
    df = edits_frame(spark, [edit(event_id=i) for i in ["a", "a", "a", "b", None]])
    audit = R.dedup_audit(df, empty(spark)).collect()
    assert tuple(audit[0])[1:] == (3, 2, 3, 1)
    assert tuple(audit[1])[1:] == (0, 0, None, 0)
    rate = R.duplicate_rate(df, empty(spark)).collect()
    assert tuple(rate[0])[1:] == (5, 2, 3, 60.0)
    assert tuple(rate[1])[1:] == (0, 0, 0, None)


def test_rolling_volume_rows_and_range(spark):
    rows = []
    for hour, n in list(enumerate(range(1, 8))) + [(20, 8)]:
        rows += [edit(event_timestamp=T0 + datetime.timedelta(hours=hour, minutes=3)) for _ in range(n)]
    df = edits_frame(spark, rows)
    by_rows = sorted(R.rolling_volume(df, limit=None).collect(), key=lambda r: r["hour_bucket"])
    assert [r["rolling_6hr_total"] for r in by_rows] == [1, 3, 6, 10, 15, 21, 27, 33]
    assert by_rows[-1]["rolling_6hr_avg"] == 5.5
    by_range = sorted(R.rolling_volume_range(df, limit=None).collect(), key=lambda r: r["hour_bucket"])
    assert [r["rolling_6hr_total"] for r in by_range] == [1, 3, 6, 10, 15, 21, 27, 8]
    assert by_range[-1]["rolling_6hr_avg"] == 8.0
    assert R.rolling_volume(df, limit=2).count() == 2


@pytest.mark.parametrize("editors, sizes", [(10, [3, 3, 2, 2]), (1, [1, 0, 0, 0]), (4, [1, 1, 1, 1]),
                                            (7, [2, 2, 2, 1])])
def test_editor_quartiles(spark, editors, sizes):
    rows = []
    for i in range(editors):
        rows += [edit(user=f"e{i:02d}") for _ in range(editors - i)]
    out = R.editor_segments(edits_frame(spark, rows), limit=None).collect()
    got = [sum(1 for r in out if r["editor_segment"] == label) for label in
           ["Power Editor", "Active Editor", "Casual Editor", "Infrequent Editor"]]
    assert got == sizes
    assert [r["rank"] for r in out] == list(range(1, editors + 1))


def test_editor_segments_skip_anonymous_and_null(spark):
    rows = [edit(user="a"), edit(user="b", user_is_anon=True), edit(user="c", user_is_anon=None), edit(user=None)]
    assert [r["user"] for r in R.editor_segments(edits_frame(spark, rows)).collect()] == ["a"]


def test_namespace_labels(spark):
    rows = [edit(namespace=6), edit(namespace=118), edit(namespace=None), edit(namespace=4)]
    full = {r["namespace"]: r["namespace_name"] for r in R.namespace_breakdown(edits_frame(spark, rows)).collect()}
    assert full == {6: "File", 118: "Other", None: "Other", 4: "Project"}
    brief = {r["namespace"]: r["namespace_name"]
             for r in R.namespace_breakdown_brief(edits_frame(spark, rows), project_label="Wikipedia").collect()}
    assert brief == {6: "Other", 118: "Other", None: "Other", 4: "Wikipedia"}


def test_hourly_ingestion_null_anon(spark):
    out = R.hourly_ingestion(edits_frame(spark, [edit(user_is_anon=None)])).collect()[0]
    assert (out["events_ingested"], out["anon_edits"], out["registered_edits"]) == (1, 0, 0)


def test_null_profile_counts(spark):
    rows = [edit(event_id=None, title=""), edit(event_id="", title=" "), edit(event_id="None", user=None)]
    r = R.null_profile(edits_frame(spark, rows)).collect()[0]
    assert (r["null_event_id"], r["null_or_empty_title"], r["null_or_empty_user"]) == (1, 1, 1)
    assert R.null_profile(empty(spark)).collect()[0]["anon_pct"] is None


def test_empty_tables(spark):
    dead = spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    health = {r["table_name"]: r for r in R.load_health(empty(spark), empty(spark), dead).collect()}
    assert health["dead_letters"]["total_rows"] == 0 and health["dead_letters"]["days_loaded"] == 0
    assert health["dead_letters"]["last_ingested"] is None
    assert R.dlq_errors(dead).count() == 0
    bot = [r for r in R.bot_vs_human(edits_frame(spark, [edit()]), empty(spark)).collect()
           if r["editor_type"] == "Bot"][0]
    assert bot["total_edits"] == 0 and bot["avg_edits_per_editor"] is None and bot["minor_edit_pct"] is None


def test_brief_rounds_from_raw_values(spark):
    rows = [edit(user="a", is_minor=True), edit(user="a"), edit(user="b")]
    full = {r["editor_type"]: r for r in R.bot_vs_human(edits_frame(spark, rows), empty(spark)).collect()}
    brief = {r["editor_type"]: r for r in R.bot_vs_human_brief(edits_frame(spark, rows), empty(spark)).collect()}
    assert full["Human"]["minor_edit_pct"] == 33.33 and brief["Human"]["minor_edit_pct"] == 33.3
    assert brief["Human"]["avg_edits_per_editor"] == 1.5


def test_missing_windows_and_lag(spark):
    rows = [edit(window_start=T0), edit(window_start=T0 + datetime.timedelta(hours=3),
                                        ingested_at=T0 + datetime.timedelta(hours=3, minutes=30))]
    raw = spark.createDataFrame([("{}", T0 + datetime.timedelta(hours=1), T0)],
                                "payload string, window_start timestamp, ingested_at timestamp")
    gaps = [(r["window_start"], r["raw_rows"]) for r in R.missing_windows(edits_frame(spark, rows), empty(spark),
                                                                         raw).collect()]
    assert gaps == [(T0 + datetime.timedelta(hours=1), 1), (T0 + datetime.timedelta(hours=2), 0)]
    lag = {r["window_start"]: r for r in R.load_lag(edits_frame(spark, rows)).collect()}
    assert lag[T0]["first_lag_minutes"] == 5
    assert lag[T0 + datetime.timedelta(hours=3)]["first_lag_minutes"] == -30


def test_cross_table_events(spark):
    human = edits_frame(spark, [edit(event_id="1", user="b"), edit(event_id="1", user="a"), edit(event_id="2"),
                                edit(event_id=None)])
    bots = edits_frame(spark, [edit(event_id="1", user="XBot"), edit(event_id=None)])
    out = R.cross_table_events(human, bots).collect()
    assert [(r["event_id"], r["human_rows"], r["bot_rows"], r["human_users"], r["bot_users"]) for r in out] == \
        [("1", 2, 1, ["a", "b"], ["XBot"])]


def test_daily_bot_share(spark):
    human = edits_frame(spark, [edit(), edit(), edit(event_timestamp=None)])
    bots = edits_frame(spark, [edit()])
    r = R.daily_bot_share(human, bots).collect()[0]
    assert (r["human_edits"], r["bot_edits"], r["bot_pct"]) == (2, 1, 33.33)


def test_load_latency(spark):
    rows = [edit(event_timestamp=T0, ingested_at=T0 + datetime.timedelta(minutes=m)) for m in (10, 20, 30, 40, 2000)]
    rows.append(edit(event_timestamp=None))
    r = R.load_latency(edits_frame(spark, rows)).collect()
    assert len(r) == 1
    assert (r[0]["rows"], r[0]["median_minutes"], r[0]["max_minutes"], r[0]["loaded_after_a_day"]) == (5, 30.0, 2000.0, 1)
    assert r[0]["p95_minutes"] == 2000.0


def test_title_padding_audit(spark):
    rows = [edit(title="\tAlpha ", normalized_title="Alpha"), edit(title="Alpha", normalized_title="Alpha"),
            edit(title="Beta", normalized_title="Beta", namespace=1)]
    got = {r["namespace"]: (r["padded_edits"], r["distinct_titles"], r["distinct_normalized_titles"], r["split_pages"])
           for r in R.title_padding_audit(edits_frame(spark, rows)).collect()}
    assert got == {0: (1, 2, 1, 1), 1: (0, 1, 1, 0)}
