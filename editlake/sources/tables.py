"""The stored tables: reading given Parquet tables and a managed warehouse.

Given tables are single Parquet datasets named ``<dir>/<name>.parquet``.

A ``Warehouse`` keeps the tables the load jobs write:

* ``human_edits`` and ``bot_edits`` are partitioned by ``id_block``: the
  numeric event id divided by a block size (other ids share one block).  Feed
  ids grow with time, so one load touches a few blocks, and every row of an
  event always lives in the same block.  Keeping the latest row per event
  therefore only rewrites the blocks a batch touches, and a rewritten block
  can never lose an event to another block.
* ``dead_letters`` is partitioned by ``load_id``: the run or the unit of work that
  wrote it.  Loads of one run add what it lacks; a micro-batch replaces its own rows.
  Neither way duplicates dead letters.
* ``archive`` holds JSON lines by ``ds`` and ``run_id``.

A warehouse can lie over given tables (``base``).  They are read in place and never copied or changed: blocks that a load
touches are written to the warehouse and from then on hide those of the base.

Writes use dynamic partition overwrite.  Rows are rebalanced by partition, which
splits a partition too large for one task.  Data to be written over a table it
was read from is first checkpointed to cut the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editlake.operators.dedupe import dedupe_latest
from editlake.operators.repeats import missing_rows
from editlake.schemas import (DEAD_LETTER_COLUMNS, DEAD_LETTER_SCHEMA, EDIT_COLUMNS, EDIT_SCHEMA,
                              TABLE_SCHEMAS)
from editlake.session import checkpoint_root, path_exists

#: Event ids per block of the edit-table layout.
DEFAULT_ID_BLOCK = 100_000
OTHER_BLOCK = "other"
#: The load id of dead letters that were there before the first load.
IMPORTED = "imported"


def _with_field(schema: T.StructType, name: str) -> T.StructType:
    """A copy of ``schema`` with one more string column."""
    return T.StructType(list(schema.fields) + [T.StructField(name, T.StringType(), True)])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a given table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df if schema is None else df.select(*schema.fieldNames())


def register_views(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = tuple(TABLE_SCHEMAS)) -> None:
    """Expose the given tables as temporary views for ad-hoc ``spark.sql``."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def id_block(event_id: Column, block_size: int = DEFAULT_ID_BLOCK) -> Column:
    """Layout block of an event id: numeric ids by range, all others together."""
    numeric = event_id.rlike("^[0-9]{1,18}$")
    block = F.floor(event_id.cast("bigint") / F.lit(block_size)).cast("bigint")
    return F.when(F.coalesce(numeric, F.lit(False)), F.lpad(block.cast("string"), 12, "0")) \
        .otherwise(F.lit(OTHER_BLOCK))


class Warehouse:
    """Edit, dead-letter and archive tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, block_size: int = DEFAULT_ID_BLOCK, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.block_size = block_size
        self.base = base

    # ------------------------------------------------------------- paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    # ------------------------------------------------------------- reads
    def _read_edits_layout(self, name: str) -> DataFrame:
        schema = _with_field(EDIT_SCHEMA, "id_block")
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _base_edits(self, name: str, blocks: DataFrame | None = None) -> DataFrame:
        """Rows of the base (of some ``blocks``) that no load has touched yet, as given."""
        rows = self.with_block(read_table(self.spark, self.base, name).select(*EDIT_COLUMNS))
        if blocks is not None:
            rows = rows.join(blocks, "id_block", "left_semi")
        elif self._exists(name):
            rows = rows.join(self._read_edits_layout(name).select("id_block").distinct(), "id_block", "left_anti")
        return rows.select(*EDIT_COLUMNS)

    def edits(self, name: str) -> DataFrame:
        """An edit table with exactly its 17 columns (empty if never written)."""
        written = self._read_edits_layout(name).select(*EDIT_COLUMNS) if self._exists(name) else None
        if self.base is None:
            return self.spark.createDataFrame([], EDIT_SCHEMA) if written is None else written
        untouched = dedupe_latest(self._base_edits(name))
        return untouched if written is None else untouched.unionByName(written)

    def dead_letters(self) -> DataFrame:
        return self.dead_letters_with_load().select(*DEAD_LETTER_COLUMNS)

    # ------------------------------------------------------------ writes
    def with_block(self, edits: DataFrame) -> DataFrame:
        return edits.withColumn("id_block", id_block(F.col("event_id"), self.block_size))

    def replace_edits(self, name: str, edits: DataFrame) -> None:
        """Write a whole edit table (reduced to one row per event)."""
        if self.base is not None:
            raise ValueError("a warehouse over given tables can only be merged into")
        out = self.with_block(dedupe_latest(edits))
        (out.hint("rebalance", "id_block").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("id_block").parquet(self.path(name)))

    def merge_edits(self, name: str, batch: DataFrame) -> None:
        """Merge new rows into an edit table, keeping the latest row per event.

        Only the id blocks the batch touches are read and rewritten; every
        other block is left as it is.  Merging the same batch again changes
        nothing.  ``batch`` is read more than once: pass rows that are stored.
        """
        batch = batch.select(*EDIT_COLUMNS)
        touched = self.with_block(batch).select("id_block").distinct()
        rows, written = batch, self._exists(name)
        if written:
            layout = self._read_edits_layout(name)
            rows = rows.unionByName(layout.join(touched, "id_block", "left_semi").select(*EDIT_COLUMNS))
            touched = touched.join(layout.select("id_block").distinct(), "id_block", "left_anti")
        if self.base is not None and not (written and touched.isEmpty()):
            rows = rows.unionByName(self._base_edits(name, touched))
        merged = self.with_block(dedupe_latest(rows)).hint("rebalance", "id_block")
        if written:
            # the table is read and written at once
            merged = merged.checkpoint(eager=True)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_block").parquet(self.path(name))

    def append_rows(self, rows: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """Append rows to a Parquet table of the warehouse; empty input writes nothing."""
        if rows.isEmpty():
            return
        if partition_by:
            # otherwise every task would write a file to every partition
            rows = rows.hint("rebalance", *partition_by)
        rows.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))

    def add_dead_letters(self, rows: DataFrame) -> None:
        """Add the dead letters of runs (``load_id``), each record as often as ``rows`` has it.

        What a run holds from an earlier or overlapping load is not added again.
        """
        columns = [*DEAD_LETTER_COLUMNS, "load_id"]
        rows = rows.select(*columns)
        if self._exists("dead_letters"):
            runs = rows.select("load_id").distinct()
            first, last = runs.agg(F.min("load_id"), F.max("load_id")).first()
            # the range prunes partitions, the join picks the runs
            stored = self._written_dead_letters().filter(F.col("load_id").between(first, last)).join(runs, "load_id", "left_semi").select(*columns)
            if not stored.isEmpty():
                rows = missing_rows(stored, rows)
        self.append_rows(rows, "dead_letters", ("load_id",))

    def write_dead_letters(self, rows: DataFrame, load_id: str) -> None:
        """Store a load's dead letters, replacing what that load wrote before."""
        # written as the load's own partition, so that a load without dead letters clears its earlier ones
        rows.select(*DEAD_LETTER_COLUMNS).write.mode("overwrite").parquet(f"{self.path('dead_letters')}/load_id={load_id}")

    def replace_dead_letters(self, rows: DataFrame) -> None:
        """Rewrite the whole dead-letter table from ``rows`` (with ``load_id``)."""
        out = rows.checkpoint(eager=True)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("load_id").parquet(self.path("dead_letters")))
        if self.base is not None and not self._exists(f"dead_letters/load_id={IMPORTED}"):
            # an empty partition hides the rows of the base
            self.write_dead_letters(out.limit(0), IMPORTED)

    def _written_dead_letters(self) -> DataFrame:
        return self.spark.read.schema(_with_field(DEAD_LETTER_SCHEMA, "load_id")).parquet(self.path("dead_letters"))

    def dead_letters_with_load(self) -> DataFrame:
        """All dead letters with the ``load_id`` that wrote them; those of the base are ``imported``."""
        parts = [self._written_dead_letters()] if self._exists("dead_letters") else []
        if self.base is not None and not self._exists(f"dead_letters/load_id={IMPORTED}"):
            parts.append(read_table(self.spark, self.base, "dead_letters").withColumn("load_id", F.lit(IMPORTED)))
        if not parts:
            return self.spark.createDataFrame([], _with_field(DEAD_LETTER_SCHEMA, "load_id"))
        return reduce(DataFrame.unionByName, parts)

    def create_tables(self) -> "Warehouse":
        """Create the empty edit and dead-letter tables from their declared schemas."""
        for name in ("human_edits", "bot_edits"):
            if not self._exists(name):
                self.with_block(self.spark.createDataFrame([], EDIT_SCHEMA)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                    .partitionBy("id_block").parquet(self.path(name))
        if not self._exists("dead_letters"):
            empty = self.spark.createDataFrame([], _with_field(DEAD_LETTER_SCHEMA, "load_id"))
            empty.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(self.path("dead_letters"))
        return self

    # ------------------------------------------------------------ import
    def import_tables(self, tables_dir: str, archive: bool = True) -> "Warehouse":
        """Start the warehouse from given tables.

        Edit tables are reduced to one row per event on the way in, so that
        every later load only has to merge what it touches.
        """
        checkpoint_root(self.spark)
        for name in ("human_edits", "bot_edits"):
            self.replace_edits(name, read_table(self.spark, tables_dir, name))
        dead = read_table(self.spark, tables_dir, "dead_letters").withColumn("load_id", F.lit(IMPORTED))
        dead.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(self.path("dead_letters"))
        if archive:
            lines = read_table(self.spark, tables_dir, "archive_lines")
            (lines.select("line", "ds", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ds", "run_id").text(self.path("archive") + "/load_id=imported"))
        return self
