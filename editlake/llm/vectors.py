"""Find near-duplicate vectors with an inverted index of product-quantised residuals.

Every vector is stored in the list of its nearest coarse centre, as one code for each part of what remains
after that centre is subtracted. A query looks into every list that can hold a vector close enough to it: all
but those whose border is farther away. There it takes the distances to the coded vectors, drops what the known
quantisation error rules out, and computes the exact cosine of the rest. The centres are learnt from a
bounded sample, but they only decide how much work is done; every link is found.

The vectors of a label are dealt into large tiles, and a task searches one tile with the vectors of another. So a
vector is sent once for each tile of its label, however many lists it looks into.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from editlake.llm.components import connected_components
from editlake.session import checkpoint_root

MIN_COSINE = 0.93
#: Vectors that the centres are learnt from at most; those with the smallest hash.
TRAINING_VECTORS = 16_384
LIST_VECTORS, MAX_LISTS = 1024, 512
PARTS, CODES = 8, 64
#: Vectors of a tile, about.
TILE_VECTORS = 32_768
#: Queries and stored vectors that are compared at once, at most.
QUERIES, STORED = 4096, 1024


class Index(NamedTuple):
    centres: np.ndarray
    codebooks: list[np.ndarray]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between rows."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """The centres of ``k`` groups of rows, by Lloyd's method."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]]
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_index(sample: np.ndarray, n_vectors: int) -> Index:
    """Coarse centres and codebooks from a sample of unit vectors."""
    centres = _centres(sample, max(1, min(MAX_LISTS, n_vectors // LIST_VECTORS, len(sample) // 16)))
    rest = sample - centres[_distances(sample, centres).argmin(1)]
    return Index(centres, [_centres(part, CODES) for part in np.array_split(rest, PARTS, axis=1)])


def encode(x: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The list of each vector, its codes, and how far the coded vector is from it."""
    near = _distances(x, index.centres).argmin(1)
    rest = np.array_split(x - index.centres[near], PARTS, axis=1)
    codes = np.stack([_distances(part, book).argmin(1) for part, book in zip(rest, index.codebooks, strict=True)], 1)
    error = sum(((part - book[code]) ** 2).sum(1) for part, book, code in zip(rest, index.codebooks, codes.T, strict=True))
    return near, codes.astype(np.uint8), np.sqrt(error)


def sufficient_probes(x: np.ndarray, index: Index, reach: float) -> np.ndarray:
    """Which lists can hold a vector at most ``reach`` away: their border with the own list is no farther."""
    squares = _distances(x, index.centres)
    own = squares.argmin(1)
    apart = np.sqrt(_distances(index.centres, index.centres))[own]
    border = (squares - squares.min(1, keepdims=True)) / np.maximum(2 * apart, 1e-12)
    border[np.arange(len(x)), own] = 0
    return border <= reach + 1e-6


def decode(near: np.ndarray, codes: np.ndarray, index: Index) -> np.ndarray:
    """The coded vectors."""
    return index.centres[near] + np.concatenate([book[code] for book, code in zip(index.codebooks, codes.T, strict=True)], axis=1)


def _search(queries: np.ndarray, stored: np.ndarray, coded: np.ndarray, least: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which stored vectors have at least ``min_cosine`` with which queries. ``least`` is the product with
    the coded vector below which the quantisation error rules that out."""
    linked = queries.astype(np.float32) @ coded.T >= least
    q, s = np.nonzero(linked)
    for at in range(0, len(q), 1 << 16):
        a, b = q[at : at + (1 << 16)], s[at : at + (1 << 16)]
        linked[a, b] = np.einsum("ij,ij->i", queries[a], stored[b]) >= min_cosine
    return linked


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``min_cosine``.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest ``vec_id`` reachable by links, itself included) and ``kept``
    (whether that is its own). A null label, and a vector that is null, empty, zero or holds nulls or
    non-finite numbers, links with nothing, and so do vectors of different lengths with each other. Repeated
    rows are linked like other copies. An empty table gives no rows; other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    # single precision stays as it is until cosines are computed, which halves what is stored and sent
    number = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>").alias("v"), F.col("label").cast("string").alias("label"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("label", F.when(fine & F.col("label").isNotNull(), F.col("label")))
    # two hashes of 64 bits stand for label and vector, so that vectors need not be sent again to find their copies
    rows = rows.withColumn("h1", F.when(F.col("label").isNotNull(), F.xxhash64("label", "v"))).withColumn("h2", F.xxhash64(F.reverse("v"), "label"))
    classes = rows.where("label is not null").groupBy("h1", "h2").agg(
        F.first("label").alias("label"), F.first("v").alias("v"), F.min("vec_id").alias("node"), F.count("*").alias("copies")
    ).checkpoint()
    linked = []
    for size, n in classes.groupBy(F.size("v").alias("size")).count().orderBy("size").collect():
        own = classes.where(F.size("v") == size)
        sample = own.orderBy(F.xxhash64("node"), "node").limit(TRAINING_VECTORS).select("v").toPandas()
        linked.append(_compare_lists(own, fit_index(_unit(np.array(sample["v"].tolist(), float)), n), min_cosine))
    schema = "node long, linked_to long, n_links long"
    found = linked[0] if linked else vectors.sparkSession.createDataFrame([], schema)
    for more in linked[1:]:
        found = found.union(more)
    found = found.checkpoint()
    components = connected_components(found.select("node", "linked_to")).withColumnRenamed("component", "component_id")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    placed = classes.join(components, "node", "left").join(counts, "node", "left").select(
        "h1", "h2", F.coalesce("component_id", "node").alias("component_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = rows.join(placed, ["h1", "h2"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _compare_lists(classes: DataFrame, index: Index, min_cosine: float) -> DataFrame:
    """Search every list with all queries that probe it: links of each vector and one that it is connected to."""
    reach = float(np.sqrt(2 - 2 * min_cosine))
    # only labels of more than one tile are listed, which are few
    large = classes.groupBy("label").count().where(F.col("count") > TILE_VECTORS).select("label", F.ceil(F.col("count") / TILE_VECTORS).alias("n_tiles"))
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    dealt = classes.join(F.broadcast(large), "label", "left").select(
        "label", "node", "copies", "v", F.pmod(F.xxhash64("node"), n_tiles).alias("tile"), F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1)).alias("other")
    )
    pairs = dealt.select("label", F.least("tile", "other").alias("asking"), F.greatest("tile", "other").alias("asked"), "tile", "node", "copies", "v")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, copies, tile = (group[c].to_numpy() for c in ("node", "copies", "tile"))
        x = _unit(pa.compute.list_flatten(group["v"]).to_numpy().astype(float).reshape(len(node), -1))
        asking, asked = (np.flatnonzero(tile == group[c][0].as_py()) for c in ("asking", "asked"))
        near, coded, least = np.empty(len(asked), int), np.empty((len(asked), x.shape[1]), np.float32), np.empty(len(asked), np.float32)
        for at in range(0, len(asked), QUERIES):
            part = slice(at, at + QUERIES)
            near[part], codes, error = encode(x[asked[part]], index)
            found = decode(near[part], codes, index)
            coded[part], least[part] = found, (1 + (found * found).sum(1) - (reach + error + 1e-3) ** 2) / 2
        order = np.argsort(near, kind="stable")
        starts = np.searchsorted(near[order], np.arange(len(index.centres) + 1))
        links = [np.empty((3, 0), np.int64)]
        for at in range(0, len(asking), QUERIES):
            queries = asking[at : at + QUERIES]
            probes = sufficient_probes(x[queries], index, reach)
            for k in np.flatnonzero(np.diff(starts)):
                q = queries[probes[:, k]]
                for first in range(starts[k], starts[k + 1], STORED):
                    members = order[first : min(first + STORED, starts[k + 1])]
                    s = asked[members]
                    linked = _search(x[q], x[s], coded[members], least[members], min_cosine) & (node[q][:, None] != node[s])
                    links.append(_connect(linked, node[q], node[s], copies[q], copies[s], both=len(asking) < len(node)))
        return pa.table(dict(zip(("node", "linked_to", "n_links"), np.concatenate(links, axis=1), strict=True)))

    return pairs.groupBy("label", "asking", "asked").applyInArrow(compare, "node long, linked_to long, n_links long")


def _connect(linked: np.ndarray, q_node: np.ndarray, s_node: np.ndarray, q_copies: np.ndarray, s_copies: np.ndarray, both: bool) -> np.ndarray:
    """For each linked query and stored vector: its name, one that it is connected to, and its number of links.
    Stored vectors only have their links counted with ``both``; otherwise they are queries too."""
    q_on, s_on = linked.any(1), linked.any(0)
    linked, q_node, s_node = linked[q_on][:, s_on], q_node[q_on], s_node[s_on]
    # each query to its smallest stored neighbour, and each stored vector to its smallest query, name
    # the same groups as all links do once smallest names have spread within the block
    q_root, s_root, before = q_node, s_node, None
    far = np.iinfo(np.int64).max
    while before is None or (before != s_root).any():
        before = s_root
        q_root = np.minimum(q_root, np.where(linked, s_root, far).min(1, initial=far))
        s_root = np.minimum(s_root, np.where(linked.T, q_root, far).min(1, initial=far))
    s_links = linked.T @ q_copies[q_on] if both else np.zeros(len(s_node), np.int64)
    return np.stack([np.concatenate([q_node, s_node]), np.concatenate([q_root, s_root]), np.concatenate([linked @ s_copies[s_on], s_links])])
