"""Schema conformance and plain appends (rows are made up for the test)."""

import datetime

from pyspark.sql import types as T

from editlake.operators.conform import conform_schema
from editlake.sources.tables import Warehouse

SCHEMA = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("byte_delta", T.LongType()),
                       T.StructField("title", T.StringType()), T.StructField("ingested_at", T.TimestampType())])
T0 = datetime.datetime(2026, 1, 1, 11, 5)


def test_conform_splits_rows(spark):
    df = spark.createDataFrame([("1", "12", "A", T0), ("2", "x", "B", T0), ("3", "5", None, T0)],
                               "event_id string, byte_delta string, title string, ingested_at timestamp")
    ok, rejected = conform_schema(df, SCHEMA, required=("title", "ingested_at"))
    assert [tuple(r) for r in ok.collect()] == [("1", 12, "A", T0)]
    assert sorted(r["error"] for r in rejected.collect()) == ["schema violation: byte_delta",
                                                              "schema violation: title"]
    assert all(r["ingested_at"] == T0 for r in rejected.collect())


def test_append_rows(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    df = spark.createDataFrame([(1,)], "n int")
    wh.append_rows(df.limit(0), "counts")
    wh.append_rows(df, "counts")
    wh.append_rows(df, "counts")
    assert spark.read.parquet(wh.path("counts")).count() == 2
