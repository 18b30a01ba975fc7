"""Streaming loads: raw changes or landed feed pages into the warehouse.

Each micro-batch runs the batch load (``ingest_batch``) with a load id made
from the stream's checkpoint folder and the batch id, so a replayed batch
rewrites exactly what it wrote before, and nothing of another stream: dead
letters and archive lines are never written twice and the edit-table merge is
idempotent.

Feed pages are loaded per landing, and only once every page of the landing
is present: pages 1..n, where the last has no continuation token, or is as far as
a fetch that is cut goes.  Pages that come after such a cut are loaded when they come.

Pages that wait for others are kept in two folders in turn: each batch reads what the one before left and writes what still
waits after it.  Loaded pages are gone from there two batches later, and a replayed batch finds what it read the
first time.  Of loaded landings only the id, the last page and the load time are kept.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from editlake.operators.changes import DEFAULT_SERVER_NAME, DEFAULT_WIKI
from editlake.plans.loads import edit_tables, ingest_batch, landed_changes, landing_run
from editlake.schemas import FEED_PAGE_SCHEMA, RAW_CHANGE_SCHEMA, ROUTED_COLUMNS
from editlake.session import path_exists
from editlake.sources.feed import MAX_PAGES, explode_pages, page_records
from editlake.sources.tables import Warehouse
from editlake.streaming.core import run_foreach_batch, stream_files

_PROGRESS_SCHEMA = T.StructType([T.StructField("landing_id", T.LongType()), T.StructField("last_page", T.IntegerType()),
                                 T.StructField("load_time", T.TimestampType()), T.StructField("_batch", T.StringType())])


def batch_key(checkpoint: str, batch_id: int) -> str:
    """Names a batch of the stream that keeps its progress in ``checkpoint``; later batches sort after it."""
    return f"{stream_key(checkpoint)}_{batch_id:010d}"


def stream_key(checkpoint: str) -> str:
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def stream_change_ingest(wh: Warehouse, source: str, checkpoint: str, wiki: str = DEFAULT_WIKI,
                         server_name: str = DEFAULT_SERVER_NAME, bot_flag: str = "truthy",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Load raw change files as they arrive; returns both edit tables afterwards."""
    stream = stream_files(wh.spark, source, RAW_CHANGE_SCHEMA, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, wh, f"stream__{batch_key(checkpoint, batch_id)}", wiki, server_name, bot_flag)

    run_foreach_batch(stream, load, checkpoint)
    return edit_tables(wh)


def _progress(wh: Warehouse, key: str) -> DataFrame:
    """The last loaded page and the load time of each landing, as they were before the batch ``key``."""
    path = wh.path("loaded_landings")
    if not path_exists(wh.spark, path):
        return wh.spark.createDataFrame([], _PROGRESS_SCHEMA).drop("_batch")
    earlier = (F.col("_batch") < key) | ~F.col("_batch").startswith(key.split("_")[0])
    return (wh.spark.read.schema(_PROGRESS_SCHEMA).parquet(path).filter(earlier)
            .groupBy("landing_id").agg(F.max("last_page").alias("last_page"), F.min("load_time").alias("load_time")))


def newly_complete_pages(batch: DataFrame, wh: Warehouse, checkpoint: str, batch_id: int,
                         cut_at: int = MAX_PAGES) -> DataFrame | None:
    """Pages that this batch makes loadable, or None; the others are kept for later batches.

    ``cut_at`` is the page after which a fetch may have been cut, though the page has a continuation token.  A landing's pages get
    the ``fetched_at`` of its first load, so that all its records have one load time.  Call ``mark_loaded`` once they are stored.
    """
    spark, key = wh.spark, batch_key(checkpoint, batch_id)
    columns = FEED_PAGE_SCHEMA.fieldNames()
    folder = wh.path(f"waiting_pages/{stream_key(checkpoint)}")
    before, after = f"{folder}/{(batch_id + 1) % 2}", f"{folder}/{batch_id % 2}"
    pages = batch.select(*columns)
    if batch_id and path_exists(spark, before):
        pages = pages.unionByName(spark.read.schema(FEED_PAGE_SCHEMA).parquet(before))
    pages = (pages.dropDuplicates(["landing_id", "page_no"]).join(_progress(wh, key), "landing_id", "left")
             .withColumn("last_page", F.coalesce("last_page", F.lit(0))).filter("page_no > last_page").checkpoint())
    # pages without a gap since the last loaded one; the window has numbers only, no bodies
    place = F.row_number().over(Window.partitionBy("landing_id").orderBy("page_no"))
    unbroken = (page_records(pages).select("landing_id", "page_no", "fetched_at", "has_continue")
                .join(pages.select("landing_id", "page_no", "last_page", "load_time"), ["landing_id", "page_no"])
                .withColumn("_place", place).filter("page_no = last_page + _place"))
    ready = (unbroken.groupBy("landing_id")
             .agg(F.max("page_no").alias("upto"), F.max_by("has_continue", "page_no").alias("_continues"),
                  F.least(F.min("load_time"), F.min("fetched_at")).alias("first_fetched"))
             .filter(~F.col("_continues") | (F.col("upto") >= cut_at)).drop("_continues"))
    judged = pages.drop("last_page", "load_time").join(ready, "landing_id", "left").checkpoint()
    loadable = F.coalesce(F.col("page_no") <= F.col("upto"), F.lit(False))
    judged.filter(~loadable).select(*columns).write.mode("overwrite").parquet(after)
    complete = judged.filter(loadable).withColumn("fetched_at", F.col("first_fetched")).select(*columns)
    return None if complete.isEmpty() else complete


def mark_loaded(pages: DataFrame, wh: Warehouse, key: str) -> None:
    (pages.groupBy("landing_id").agg(F.max("page_no").alias("last_page"), F.min("fetched_at").alias("load_time"))
     .withColumn("_batch", F.lit(key)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch").parquet(wh.path("loaded_landings")))


def stream_page_ingest(wh: Warehouse, source: str, checkpoint: str, wiki: str = DEFAULT_WIKI,
                       server_name: str = DEFAULT_SERVER_NAME, bot_flag: str = "truthy",
                       max_pages: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load landed feed pages as they arrive, one complete landing at a time.

    Returns landing_id plus the routed columns of every loaded record.
    """
    stream = stream_files(wh.spark, source, FEED_PAGE_SCHEMA, max_files_per_trigger)
    routed_path = wh.path("routed_pages")

    def load(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(checkpoint, batch_id)
        pages = newly_complete_pages(batch, wh, checkpoint, batch_id)
        if pages is None:
            return
        load_id = f"stream_pages__{key}"
        routed = ingest_batch(landed_changes(pages, max_pages), wh, load_id, wiki, server_name, bot_flag,
                              keep=("landing_id",), run=landing_run())
        (routed.withColumn("load_id", F.lit(load_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(routed_path))
        mark_loaded(pages, wh, key)

    run_foreach_batch(stream, load, checkpoint)
    if not path_exists(wh.spark, routed_path):
        return wh.spark.createDataFrame([], "landing_id bigint").select(
            "landing_id", *[F.lit(None).alias(c) for c in ROUTED_COLUMNS]).limit(0)
    return wh.spark.read.parquet(routed_path).select("landing_id", *ROUTED_COLUMNS)


def stream_page_explode(wh: Warehouse, source: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Unpack landed pages into change records once each landing is complete."""
    stream = stream_files(wh.spark, source, FEED_PAGE_SCHEMA, max_files_per_trigger)
    out_path = wh.path("exploded_pages")

    def unpack(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(checkpoint, batch_id)
        pages = newly_complete_pages(batch, wh, checkpoint, batch_id)
        if pages is None:
            return
        (explode_pages(pages).withColumn("_batch", F.lit(key)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(out_path))
        mark_loaded(pages, wh, key)

    run_foreach_batch(stream, unpack, checkpoint)
    cols = ["landing_id", "window_start", "page_no", "position", "payload", "ingested_at"]
    if not path_exists(wh.spark, out_path):
        return wh.spark.createDataFrame(
            [], "landing_id bigint, window_start timestamp, page_no int, position int, payload string, "
                "ingested_at timestamp")
    return wh.spark.read.parquet(out_path).select(*cols)
