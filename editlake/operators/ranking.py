"""Ranks and quartiles over a total order, without funnelling rows into one task.

``ntile`` and an unpartitioned ``row_number`` put every row in one partition.
Two scalable forms are used instead:

* ``top_ranked``: the first ``k`` rows by a distributed top-k
  (``TakeOrderedAndProject``), numbered after the cut.  Only ``k`` rows reach
  the final task.
* ``global_ranked``: every row numbered 1..N.  Rows are range-partitioned on
  the order and sorted inside each partition; each partition numbers its rows
  locally, and the partition sizes (one small row per partition) give each
  partition its offset.

Quartiles follow ``ntile(4)``: with ``N`` rows, ``z = N div 4`` and
``m = N mod 4`` the first ``m`` quartiles hold ``z + 1`` rows and the rest ``z``.
The formula needs only the rank and ``N``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editlake.session import checkpoint_root

#: Bits for the place in a partition in the ids that Spark gives rows.
PLACE_BITS = 33


def ntile_of(rank: Column, total: Column, buckets: int = 4) -> Column:
    """``ntile(buckets)`` of 1-based ``rank`` among ``total`` rows."""
    z = F.floor(total / buckets)
    m = total - z * buckets
    big = m * (z + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (z + 1)) + 1) \
        .otherwise(m + F.floor((rank - 1 - big) / F.greatest(z, F.lit(1))) + 1).cast("bigint")


def top_ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so one partition for the numbering is bounded.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def global_ranked(df: DataFrame, order: list[Column], rank_col: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` numbered 1..N in ``order`` (order must be total).

    The sorted, locally numbered rows are checkpointed to the shared
    checkpoint folder so that partition sizes and row numbers come from one
    materialised result.  The result comes in ``order``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the id holds the partition in its upper bits and the place in the partition in the lower ones
    place = F.monotonically_increasing_id()
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_id", place).checkpoint(eager=True)
                .withColumn("_part", F.shiftright("_id", PLACE_BITS))
                .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded frame, so a single-partition window
    # and a broadcast join are safe.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    ranked = numbered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint")) \
        .drop("_id", "_part", "_local", "_offset")
