"""Physical plans keep work on the JVM, push filters and prune columns."""

import pytest

from editlake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "change_routing", "change_validation", "route_counts", "bot_vs_human", "edit_wars", "vandalism_risk",
    "namespace_breakdown", "rolling_volume", "dlq_errors", "edit_dedupe_latest", "cross_table_events",
    "daily_bot_share", "load_lag", "feed_page_explode", "window_select", "route_rule_impact",
])
def test_no_python_in_plan(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_vandalism_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.vandalism_risk(spark, sf001))
    assert "LessThan(byte_delta,-500)" in plan
    assert "TakeOrderedAndProject" in plan


def test_edit_wars_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.edit_wars(spark, sf001))
    assert "ReadSchema: struct<title:string,namespace:bigint,user:string,byte_delta:bigint>" in plan
    assert "EqualTo(namespace,0)" in plan


def test_dedupe_combines_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.edit_dedupe_latest(spark, sf001))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_top_editors_use_distributed_top_k(spark, sf001):
    plan = plan_of(jobs.editor_segments(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["feed_vandalism_alerts", "bot_classification", "change_enrichment", "route_rule_impact"])
def test_records_are_parsed_once(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # enrichment validates the records first, which parses them for itself
    assert plan.count("parseJson") == (2 if name == "change_enrichment" else 1)


def test_all_editors_are_sorted_once(spark, sf001):
    ranked = jobs.editor_segments_all(spark, sf001)
    assert "rangepartitioning" not in plan_of(ranked)
    assert [r["rank"] for r in ranked.select("rank").collect()] == list(range(1, ranked.count() + 1))


def test_only_shared_events_gather_their_editors(spark, sf001):
    plan = plan_of(jobs.cross_table_events(spark, sf001))
    assert plan.index("collect_set") < plan.index("LeftSemi")


def test_a_wrong_date_makes_no_array_of_hours(spark):
    import datetime
    from edits import edit, edits_frame
    from editlake.plans.reports import missing_windows
    # made-up windows over a thousand years
    dates = [datetime.datetime(1026, 1, 1, 10), datetime.datetime(2026, 1, 1, 12)]
    edits = edits_frame(spark, [edit(event_id=str(i), window_start=d) for i, d in enumerate(dates)])
    raw = spark.createDataFrame([], "window_start timestamp")
    assert missing_windows(edits, edits.limit(0), raw).count() == (dates[1] - dates[0]) // datetime.timedelta(hours=1) - 1
