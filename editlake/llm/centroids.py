"""Cluster vectors around centroids, with compact approximations that settle most assignments.

Each component is rounded to an integer and also stored as one of 16 cells between the least and the largest value of
its dimension. For a set of centroids, tables say how near and how far a cell can be. Summed over the dimensions
they bound the distance between a vector and each centroid. Where only one centroid can be nearest, it is; full
vectors are compared only with the centroids whose bounds overlap the best one's. All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from editlake.session import checkpoint_root

CELLS = 16
#: Larger integers are not clustered: squared distances between them would not fit into 64 bits.
MAX_VALUE = 1 << 26
SLICE_ROWS = 4096
SCALE, DIMENSIONS, CLUSTERS, ROUNDS = 64, 64, 16, 3


def cell_edges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest value of each cell and one above the largest of the last, by dimension."""
    steps = np.arange(CELLS + 1)
    return low[:, None] + (high - low + 1)[:, None] * steps // CELLS


def to_cells(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cells of all components, two to a byte; an odd last dimension has its own."""
    cells = np.stack([np.searchsorted(edges[d, 1:-1], x[:, d], "right") for d in range(x.shape[1])], 1).astype(np.uint8)
    if cells.shape[1] % 2:
        cells = np.pad(cells, ((0, 0), (0, 1)))
    return cells[:, ::2] * CELLS + cells[:, 1::2]


def bound_tables(centroids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest squared distance of each centroid to what a byte of cells can hold, by byte."""
    first, last = edges[:, :-1], np.maximum(edges[:, 1:] - 1, edges[:, :-1])
    c = centroids.T[:, None, :]  # dimension, cell, centroid
    below, above = first[..., None] - c, c - last[..., None]
    near = np.maximum(np.maximum(below, above), 0) ** 2
    far = np.maximum(np.abs(below), np.abs(above)) ** 2
    tables = []
    for table in (near, far):
        if len(table) % 2:
            table = np.concatenate([table, np.zeros_like(table[:1])])
        tables.append((table[::2, :, None] + table[1::2, None]).reshape(len(table) // 2, CELLS * CELLS, -1))
    return tables[0], tables[1]


def nearest(x: np.ndarray, cells: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each row of ``x``, the first of equally near ones."""
    low, high = (sum(table[i][cells[:, i]] for i in range(cells.shape[1])) for table in tables)
    possible = low <= high.min(1, keepdims=True)
    found = possible.argmax(1)
    open_rows = np.flatnonzero(possible.sum(1) > 1)
    row, centroid = np.nonzero(possible[open_rows])
    exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    exact[row, centroid] = ((x[open_rows[row]] - centroids[centroid]) ** 2).sum(1)
    found[open_rows] = exact.argmin(1)
    return found


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part, part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _cells_of(part: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(part.num_rows, -1)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: str = "1"
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids, improved in ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. A component ``x`` becomes ``floor(scale * x)``.
    Rows are left out if their vector is null, hasn't exactly ``dimensions`` components, holds null or
    non-finite ones, or one whose integer is beyond ``MAX_VALUE``. The first centroids are the vectors with the smallest hashes of
    ``<seed>:<vec_id>`` (a null id: no digits); fewer vectors give fewer centroids. An empty centroid stays where it is.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sum over the cluster and
    over all; null beyond 64 bits) and ``centroid_sha256``. Repeated rows count each time. No vectors give no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    value = F.col("embedding").cast("array<double>")
    fine = (F.size("embedding") == dimensions) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x * scale) < MAX_VALUE))
    kept = vectors.where(fine).select(F.col("vec_id").cast("long"), F.transform(value, lambda x: F.floor(x * scale).cast("int")).alias("v"))

    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["v"] for r in kept.orderBy(start, "v").limit(clusters).select("v").collect()], np.int64)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], schema)
    ranges = kept.agg(*[f(F.col("v")[d]) for f in (F.min, F.max) for d in range(dimensions)]).first()
    edges = cell_edges(*np.array(ranges, np.int64).reshape(2, dimensions))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _slices(batches, dimensions):
            cells = pa.array([row.tobytes() for row in to_cells(x, edges)], pa.binary())
            yield pa.record_batch([part.column("vec_id"), part.column("v"), cells], ["vec_id", "v", "cells"])

    stored = kept.mapInArrow(approximate, "vec_id long, v array<int>, cells binary").checkpoint()
    for _ in range(rounds):
        centroids = _moved(stored, centroids, edges)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = bound_tables(centroids, edges)
        for part, x in _slices(batches, dimensions):
            own = nearest(x, _cells_of(part), centroids, tables)
            away = ((x - centroids[own]) ** 2).sum(1)
            yield pa.record_batch([part.column("vec_id"), pa.array(own, pa.int32()), pa.array(away)], ["vec_id", "cluster", "distance"])

    assigned = stored.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}

    def fitting(total: int) -> int | None:
        return int(total) if total < 1 << 63 else None

    whole = fitting(sum(inertia.values()))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, fitting(total), whole, digests[c]) for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row for each cluster
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(stored: DataFrame, centroids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The centroids after one round; each task sums its own vectors first."""
    shape = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = bound_tables(centroids, edges)
        sums, counts = np.zeros(shape, np.int64), np.zeros(len(centroids), np.int64)
        for part, x in _slices(batches, shape[1]):
            own = nearest(x, _cells_of(part), centroids, tables)
            np.add.at(sums, own, x)
            counts += np.bincount(own, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    partial = stored.mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(shape[1])])
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = np.array(row[2:], np.int64) // row["n"]
    return moved
