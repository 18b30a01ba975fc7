"""Join documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

Candidates come from prefixes under several global orders of all shingles. An order is a random permutation;
a document's prefix is its first shingle. Two sets share the prefix of one order with a probability equal to
their similarity. Candidates must share it under all three orders of a group, for any of 48 groups: a pair of
similarity 0.75 is missed once in 2.7e11 cases, while sets with little in common seldom meet. All documents
that candidates connect form a cluster; within clusters every pair is compared exactly, block by block, so
that neither pairs nor large groups are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from editlake.llm.components import connected_components
from editlake.llm.words import hash_words, mix, runs_hash, slices
from editlake.session import checkpoint_root

SHINGLE = 5
SIMILAR_PERCENT = 75
ORDERS, GROUPS = 3, 48
#: Documents compared with each other in one task are at most about two blocks.
BLOCK_DOCS = 512
_COLUMNS = 2048
_FACTORS = np.random.default_rng(11).integers(1, 2**63, ORDERS * GROUPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROW_BITS = 12


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as 52-bit codes one text after another, and how many each has.

    A text with fewer than five words has its whole sequence as one shingle, one without words has none.
    ``texts`` holds at most 4096 rows.
    """
    words = hash_words(texts, lower=True)
    n_words = np.diff(words.rows)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    runs = runs_hash(words.hashes, SHINGLE)
    inside = row[: len(runs)] == row[SHINGLE - 1 :]
    codes, rows = [runs[inside]], [row[: len(runs)][inside]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(n_words == length)
        if len(short):
            at = words.rows[short][:, None] + np.arange(length)
            codes.append(mix((words.hashes[at] * _FACTORS[:length]).sum(1, dtype=np.uint64)))
            rows.append(short.astype(np.uint64))
    keys = np.unique((np.concatenate(rows) << np.uint64(64 - _ROW_BITS)) | (np.concatenate(codes) >> np.uint64(_ROW_BITS)))
    sizes = np.bincount((keys >> np.uint64(64 - _ROW_BITS)).astype(np.int64), minlength=len(texts))
    return keys & np.uint64((1 << (64 - _ROW_BITS)) - 1), sizes


def _prefix_keys(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each non-empty set, one key for each group of orders: its first shingles under all of them."""
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    keys = np.zeros((len(full), GROUPS), np.uint64)
    scrambled = mix(codes)
    for i, factor in enumerate(_FACTORS):
        group = i % GROUPS
        keys[:, group] = mix(keys[:, group] + np.minimum.reduceat(scrambled * factor, starts) + np.uint64(group))
    return keys


def _sketches(docs: DataFrame) -> DataFrame:
    names = ["doc_id", "n_shingles", "set_hash", "keys"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, sizes = shingle_sets(part.column("text"))
            full = np.flatnonzero(sizes)
            hashes = np.zeros(len(sizes), np.uint64)
            offsets = np.zeros(len(sizes) + 1, np.int32)
            keys = np.empty(0, np.uint64)
            if len(full):
                starts = (np.cumsum(sizes) - sizes)[full]
                hashes[full] = mix(np.add.reduceat(mix(codes + np.uint64(1)), starts) + sizes[full].astype(np.uint64))
                offsets[1:] = np.cumsum(np.where(sizes > 0, GROUPS, 0))
                keys = _prefix_keys(codes, sizes).ravel()
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes.view(np.int64)), lists], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_hash long, keys array<long>")


def _links(codes: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which sets of ``left`` (row numbers) are similar to which of ``right``."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    new = np.diff(codes, prepend=codes[:1] + np.uint64(1)) != 0
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owners, column = owners[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((len(left), len(right)), np.float32)
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + _COLUMNS + 1, _COLUMNS))
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        has = np.zeros((len(sizes), _COLUMNS), np.float32)
        has[owners[begin:end], column[begin:end] % _COLUMNS] = 1
        common += has[left] @ has[right].T
    union = sizes[left][:, None] + sizes[right] - common
    return 100 * common >= SIMILAR_PERCENT * union


def _compare(group: pa.Table) -> pa.Table:
    """Compare two blocks of a cluster, or one with itself: each set's links and one set it is connected to."""
    # rows that repeat a document bring its set several times
    group = group.take(np.unique(group["set_hash"].to_numpy(), return_index=True)[1]).combine_chunks()
    node, block = group["set_hash"].to_numpy(), group["block"].to_numpy()
    copies = group["copies"].to_numpy()
    codes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]])
    sizes = group["n_shingles"].to_numpy()
    left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    if group["low"][0].as_py() != group["high"][0].as_py() and block.min() == block.max():
        left = left[:0]  # the other block is empty; this one is compared with itself elsewhere
    linked = _links(codes, sizes, left, right) & (node[left][:, None] != node[right])
    n_links = np.zeros(len(node), np.int64)
    n_links[left] = linked @ copies[right]
    if block.min() != block.max():
        n_links[right] = linked.T @ copies[left]
    root, before = np.arange(len(node)), None
    far = len(node)
    while before is None or (root != before).any():
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(linked, root[right], far).min(1, initial=far))
        root[right] = np.minimum(root[right], np.where(linked.T, root[left], far).min(1, initial=far))
    return pa.table({"set_hash": node, "linked_to": node[root], "n_links": n_links})


def join_similar(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` reachable by links, itself included) and ``n_links`` (other rows that
    are linked to it directly).

    Texts are lower-cased (A-Z). A null or empty text has no shingles and no links. Repeated rows are linked
    like any other copies, an empty table gives no rows, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    sketches = _sketches(docs).checkpoint()
    classes = sketches.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("keys").alias("keys"))
    meeting = classes.select("set_hash", F.explode("keys").alias("key"))
    meeting = meeting.withColumn("first", F.min("set_hash").over(Window.partitionBy("key")))
    clusters = connected_components(meeting.where("first < set_hash").select("first", "set_hash").distinct())
    clusters = clusters.withColumnsRenamed({"node": "set_hash", "component": "cluster"})
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("n_blocks"))
    members = clusters.join(blocks, "cluster").join(classes.drop("keys"), "set_hash")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, sizes = shingle_sets(part.column("text"))
            ends = np.cumsum(sizes)
            sets = [codes[end - n : end].tobytes() for n, end in zip(sizes, ends, strict=True)]
            yield part.drop_columns("text").append_column("n_shingles", pa.array(sizes, pa.int64())).append_column("shingles", pa.array(sets, pa.binary()))

    texts = docs.select(F.col("doc_id").cast("long").alias("first_doc"), "text")
    sets = members.join(texts, "first_doc").select("set_hash", "cluster", "n_blocks", "copies", "text").mapInArrow(
        collect_sets, "set_hash long, cluster long, n_blocks long, copies long, n_shingles long, shingles binary"
    )
    sets = sets.withColumn("block", F.pmod(F.xxhash64("set_hash"), "n_blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    sets = sets.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "n_blocks")
    compared = sets.groupBy("cluster", "low", "high").applyInArrow(_compare, "set_hash long, linked_to long, n_links long").checkpoint()
    components = connected_components(compared.select("set_hash", "linked_to")).withColumnRenamed("node", "set_hash")
    counts = compared.groupBy("set_hash").agg(F.sum("n_links").alias("n_links"))
    # name each component by its smallest document instead of its smallest set
    placed = classes.drop("keys").join(components, "set_hash", "left").withColumn("component", F.coalesce("component", "set_hash"))
    names = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    placed = placed.join(names, "component").join(counts, "set_hash", "left")
    placed = placed.select("set_hash", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_hash")).alias("set_hash")).join(placed, "set_hash", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
