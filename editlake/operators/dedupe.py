"""Keep the latest row per event id.

The winner of each group is the row with the latest ``ingested_at``; ties go
to the later ``window_start``, the larger ``revision_id``, the later
``event_timestamp`` and finally to the larger row compared column by column
(null lowest, false below true, strings by code point).  Exactly that order is
the natural ordering of one struct, so the reduction is ``max(struct)`` per
key: an aggregate that Spark combines map-side before the shuffle.  A hot key
(all null ids, or one id redelivered many times) is therefore collapsed to one
row per input partition before it moves, and no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.schemas import EDIT_COLUMNS

#: Tie-break keys ahead of the column-by-column comparison.
LATEST_ORDER = ("ingested_at", "window_start", "revision_id", "event_timestamp")


def latest_order(columns: list[str]) -> Column:
    """A row's ``columns`` behind the keys that decide which row of an event is the latest: the largest struct."""
    keys = [F.col(c).alias(f"_o{i}") for i, c in enumerate(LATEST_ORDER)]
    row = [F.col(c).alias(c) for c in columns]
    return F.struct(*keys, *row)


def dedupe_latest(df: DataFrame, key: str = "event_id", group: tuple[str, ...] = (),
                  columns: list[str] | None = None) -> DataFrame:
    """One row per ``(group..., key)``: the latest-loaded row, all columns unchanged.

    ``columns`` are the row's columns in table order (default: the 17 edit
    columns); extra ``group`` columns (such as ``table_name``) are kept in front.
    """
    columns = list(columns or EDIT_COLUMNS)
    best = (df.groupBy(*group, key)
            .agg(F.max(latest_order(columns)).alias("_best")))
    return best.select(*group, *[F.col("_best")[c].alias(c) for c in columns])


def dedupe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Reduce several edit tables, each on its own, tagged with ``table_name``."""
    tagged = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), *EDIT_COLUMNS)
        tagged = part if tagged is None else tagged.unionByName(part)
    return dedupe_latest(tagged, group=("table_name",))
