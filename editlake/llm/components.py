"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from editlake.session import checkpoint_root


def _star(edges: DataFrame) -> DataFrame:
    """Link every node to its smallest neighbour, first from the larger side, then from the smaller one."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges``, two columns of longs that name linked nodes.

    Returns ``node`` and ``component`` for every node with a link to another one, itself included. Links may
    repeat, go both ways or join a node to itself. Each round links all nodes to smaller ones, so that long
    chains need few rounds; its result is written to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, edges = state, _star(edges).checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
