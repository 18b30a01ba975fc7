"""Stream sources and the two sink patterns used by every streaming job.

* ``run_foreach_batch``: a micro-batch is handed to a batch function together
  with its batch id.  Everything the function writes is keyed by that id, so
  a batch replayed after a failure overwrites its own output and nothing is
  written twice.
* ``run_running_aggregate``: a stateful aggregation in update mode.  Each
  micro-batch writes the groups it changed into a log partitioned by batch id
  (overwritten on replay); the current result is the row of each group from
  its newest batch.  Every ``COMPACT_EVERY`` batches the log starts anew with all current groups, so it grows with
  their number, not with time.  State lives in the checkpoint (RocksDB state store), so a
  restart neither loses nor double-counts rows.

All jobs run with ``trigger(availableNow=True)``: they process everything
present and stop, and a later run resumes from the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editlake.session import path_exists

#: Batches between two compactions of the log of a running aggregate.
COMPACT_EVERY = 16
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path_exists(spark, path) and fs.getFileStatus(jpath).isDirectory()


def stream_files(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files: a folder of files, or a single-file table.

    For a single file the parent folder is watched with a filter on the
    file's name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def _prepare(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``fn(batch, batch_id)`` over everything available, then stop."""
    _prepare(stream.sparkSession)
    query = (stream.writeStream.foreachBatch(fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_running_aggregate(aggregated: DataFrame, log_path: str, checkpoint: str, keys: list[str],
                          compact_every: int = COMPACT_EVERY) -> None:
    """Maintain a stateful aggregate; changed groups (named by ``keys``) go to a log by batch id.

    The log has two parts in turn.  The first batch of a part writes all current groups, which replaces what the part held
    two turns ago; the other part stays as it is until the next turn, so that a replayed batch finds it.
    """
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        turn, place = divmod(batch_id, compact_every)
        rows, overwrite = batch.withColumn("_batch", F.lit(batch_id)), "dynamic"
        if place == 0:
            overwrite, earlier = "static", f"{log_path}/part={(turn + 1) % 2}"
            if turn and path_exists(batch.sparkSession, earlier):
                rows = newest_groups(batch.sparkSession.read.parquet(earlier).unionByName(rows), keys).withColumn("_batch", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("_batch")
         .parquet(f"{log_path}/part={turn % 2}"))

    _prepare(aggregated.sparkSession)
    query = (aggregated.writeStream.outputMode("update").foreachBatch(write_changes)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def newest_groups(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each group from its newest batch."""
    values = [c for c in log.columns if c not in (*keys, "_batch", "part")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def current_groups(spark: SparkSession, log_path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The running aggregate's current value."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    return newest_groups(spark.read.parquet(log_path), keys).select(*schema.fieldNames())


def append_files(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stateless stream to Parquet files (the file sink commits each batch once)."""
    _prepare(stream.sparkSession)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
