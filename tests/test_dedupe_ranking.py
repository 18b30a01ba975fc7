"""Latest-row reduction and ranking against brute-force versions (rows are made up)."""

import datetime
import random

from hypothesis import given, settings, strategies as st

from edits import T0, edit, edits_frame
from editlake.operators.dedupe import dedupe_latest
from editlake.operators.ranking import global_ranked, ntile_of, top_ranked
from editlake.schemas import EDIT_COLUMNS
from pyspark.sql import functions as F


def _key(row):
    """Brute-force winner order: the dedupe order with null lowest."""
    def k(v):
        return (0, 0) if v is None else (1, v)
    d = dict(zip(EDIT_COLUMNS, row))
    return tuple(k(d[c]) for c in ("ingested_at", "window_start", "revision_id", "event_timestamp")) + \
        tuple(k(v.encode("utf-8") if isinstance(v, str) else v) for v in row)


def brute_latest(rows):
    best = {}
    for row in rows:
        key = row[0]
        if key not in best or _key(row) > _key(best[key]):
            best[key] = row
    return sorted(best.values(), key=repr)


def test_dedupe_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        rows.append(edit(
            event_id=rng.choice(["1", "2", "3", "", "None", None]),
            revision_id=rng.choice([None, 1, 2]),
            ingested_at=T0 + datetime.timedelta(minutes=rng.choice([1, 2])),
            window_start=rng.choice([None, T0]),
            event_timestamp=rng.choice([None, T0]),
            title=rng.choice(["a", "b", "é", "z"]),
            is_minor=rng.choice([True, False, None]),
            byte_delta=rng.choice([None, -5, 5])))
    df = edits_frame(spark, rows)
    got = sorted(map(tuple, dedupe_latest(df).collect()), key=repr)
    assert got == brute_latest(rows)
    again = sorted(map(tuple, dedupe_latest(dedupe_latest(df)).collect()), key=repr)
    assert again == got
    shuffled = sorted(map(tuple, dedupe_latest(df.repartition(5).orderBy(F.rand(3))).collect()), key=repr)
    assert shuffled == got


def test_dedupe_prefers_later_load(spark):
    early = edit(event_id="x", title="old", ingested_at=T0 + datetime.timedelta(minutes=65))
    late = edit(event_id="x", title="new", ingested_at=T0 + datetime.timedelta(minutes=125))
    assert [r["title"] for r in dedupe_latest(edits_frame(spark, [late, early])).collect()] == ["new"]


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=1, max_value=300))
def test_ntile_formula(n):
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.range(1, n + 1).select(F.col("id").alias("rank"))
    got = [r[0] for r in df.select(ntile_of(F.col("rank"), F.lit(n))).collect()]
    z, m = divmod(n, 4)
    expected = []
    for q in range(4):
        expected += [q + 1] * (z + (1 if q < m else 0))
    assert got == expected


def test_global_rank_equals_sorted_order(spark):
    rng = random.Random(11)
    data = [(f"u{i:04d}", rng.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(data, "user string, n long")
    order = [F.col("n").desc(), F.col("user").asc()]
    ranked = {r["user"]: r["rank"] for r in global_ranked(df, order, partitions=7).collect()}
    expected = sorted(data, key=lambda t: (-t[1], t[0]))
    assert [ranked[u] for u, _ in expected] == list(range(1, 501))
    top = [r["user"] for r in top_ranked(df, order, 10).orderBy("rank").collect()]
    assert top == [u for u, _ in expected[:10]]
