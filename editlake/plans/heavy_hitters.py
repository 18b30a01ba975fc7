"""Most edited titles without counting every title.

``approx_top_k`` keeps a bounded number of titles per task, so no more than that is shuffled.  Its best
candidates are then counted exactly, so that the reported counts carry no sketch error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Titles tracked per task; a title with more than about this share of all edits is never missed.
TRACKED = 1 << 15


def approx_top_articles(edits: DataFrame, limit: int = 20, tracked: int = TRACKED) -> DataFrame:
    """Most edited namespace-0 titles: ``title``, ``total_edits``, by edits then title."""
    titles = edits.filter((F.col("namespace") == 0) & F.col("title").isNotNull()).select("title")
    # a few candidates more than asked for, so that ties at the end are settled by exact counts
    top = titles.agg(F.expr(f"approx_top_k(title, {2 * limit}, {tracked})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("title"))
    exact = titles.join(F.broadcast(candidates), "title", "left_semi").groupBy("title").agg(F.count(F.lit(1)).alias("total_edits"))
    return exact.orderBy(F.col("total_edits").desc(), F.col("title").asc()).limit(limit)
