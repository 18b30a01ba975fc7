"""Approximate reports stay within their stated error of the exact ones."""

import datetime

import pytest

from edits import edit, edits_frame
from editlake import jobs
from editlake.operators.changes import assign_window
from editlake.plans import heavy_hitters
from editlake.plans import reports as R
from editlake.sources.tables import Warehouse, read_table, register_views


def close(approx, exact, rel):
    if exact is None:
        return approx is None
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= rel * exact


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_estimates(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    pairs = [
        (jobs.approx_bot_vs_human, jobs.bot_vs_human, "editor_type", ["total_editors", "total_articles_touched"], 0.05),
        (jobs.approx_namespace_breakdown, jobs.namespace_breakdown, "namespace", ["unique_editors", "unique_pages"],
         0.05),
        (jobs.approx_edit_summary, jobs.edit_summary, None, ["unique_human_editors", "unique_articles_touched"], 0.05),
        (jobs.approx_duplicate_rate, jobs.duplicate_rate, "table_name", ["unique_event_ids"], 0.02),
    ]
    for approx_job, exact_job, key, cols, rel in pairs:
        got = {(r[key] if key else 0): r for r in approx_job(spark, d).collect()}
        want = {(r[key] if key else 0): r for r in exact_job(spark, d).collect()}
        assert got.keys() == want.keys()
        for k in want:
            for c in cols:
                assert close(got[k][c], want[k][c], rel), (approx_job.__name__, k, c, got[k][c], want[k][c])


def test_top_articles_guarantees(spark, data_dir):
    human = read_table(spark, f"{data_dir}/sf0.1", "human_edits")
    exact = {r["title"]: r["total_edits"] for r in R.top_articles(human, limit=None).collect()}
    m = sum(exact.values())
    got = heavy_hitters.approx_top_articles(human, limit=20).collect()
    assert len(got) == 20
    kth = sorted(exact.values(), reverse=True)[19]
    slack = 0.001 * m
    for r in got:
        assert exact[r["title"]] <= r["total_edits"] <= exact[r["title"]] + slack
        assert exact[r["title"]] >= kth - slack
    returned = {r["title"] for r in got}
    assert all(t in returned for t, n in exact.items() if n > kth + slack)


def test_heavy_hitters_with_a_hot_title(spark):
    rows = [edit(title="hot") for _ in range(300)] + [edit(title=f"t{i}") for i in range(200)]
    rows += [edit(title="warm") for _ in range(20)]
    got = heavy_hitters.approx_top_articles(edits_frame(spark, rows), limit=2).collect()
    assert [(r["title"], r["total_edits"]) for r in got] == [("hot", 300), ("warm", 20)]


def test_helpers(spark, sf001, work_dir):
    wh = Warehouse(spark, work_dir).create_tables()
    assert wh.edits("human_edits").count() == 0 and wh.dead_letters().count() == 0
    register_views(spark, sf001, ("dead_letters",))
    assert spark.sql("SELECT count(*) FROM dead_letters").first()[0] == read_table(spark, sf001,
                                                                                  "dead_letters").count()
    df = assign_window(spark.range(1), datetime.datetime(2026, 1, 1, 10, 42, 7))
    assert df.first()["window_start"] == datetime.datetime(2026, 1, 1, 10, 0)
