"""Combine overlapping loads of rows that have no key, where equal rows are separate records.

Counts of equal rows are compared, never the rows themselves, so a record that is repeated very often is one
small row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Each row as often as its column ``count`` says, which is dropped; not at all for 0 or less.

    Rows are repeated in two steps, so that no array is longer than the root of the count.
    """
    side = F.ceil(F.sqrt(count))
    blocks = (rows.filter(F.col(count) > 0)
              .select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / side) - 1)).alias("_block")))
    rest = F.least(side, F.col(count) - F.col("_block") * side)
    return blocks.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), rest)).alias("_copy")).drop(count, "_block", "_copy")


def missing_rows(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """What must be appended to ``stored`` to hold every row of ``loaded`` as often as ``loaded`` does.

    Both have the same columns.  Appending the result twice, or loading the same rows again, adds nothing.
    """
    columns = stored.columns
    counted = (stored.withColumn("_missing", F.lit(-1)).unionByName(loaded.withColumn("_missing", F.lit(1)))
               .groupBy(*columns).agg(F.sum("_missing").alias("_missing")))
    return repeat_rows(counted, "_missing").select(*columns)
