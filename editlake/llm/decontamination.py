"""Find benchmark passages in documents, with small differences, by counting shared q-grams.

A passage of ``m`` bytes that occurs with at most ``e`` edits shares at least ``m - q + 1 - q * e`` q-grams with
the text, all on diagonals (place in the text less place in the passage) at most ``e`` apart. Shared q-grams
are counted in overlapping bands of diagonals; only bands that reach that number are aligned. Letters A-Z
count as a-z and any white space as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from editlake.llm.words import mix, slices, text_bytes

Q = 12
EDIT_SHARE = 0.05
#: Passages are sent to the tasks in blocks of about this many bytes; each block is one pass over the texts.
BLOCK_BYTES = 1 << 24
_FILTER_BITS = 22
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


class Passages(NamedTuple):
    """Passages and the sorted codes of their q-grams, with the passage and place of each."""

    ids: list[int]
    texts: list[bytes]
    budgets: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    seen: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """A code for the ``Q`` bytes from each place on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    data = np.ascontiguousarray(data)
    first = np.ndarray(n, "<u8", data, 0, (1,))
    rest = np.ndarray(n, "<u4", data, 8, (1,))
    return (first * np.uint64(0x9E3779B97F4A7C15)) ^ ((rest + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))


def index_passages(ids: list[int], texts: list[str | None]) -> Passages:
    """Prepare passages of at least ``2 * Q`` bytes; shorter ones are no evidence of a leak and are left out."""
    folded = [_FOLD[np.frombuffer((t or "").strip().encode(), np.uint8)] for t in texts]
    kept = [(i, f) for i, f in zip(ids, folded, strict=True) if len(f) >= 2 * Q]
    sizes = np.array([len(f) for _, f in kept], np.int64)
    budgets = np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - Q) // Q)
    codes = [mix(_grams(f)) for _, f in kept]
    owners = np.repeat(np.arange(len(kept)), [len(c) for c in codes])
    places = np.concatenate([np.arange(len(c)) for c in codes]) if codes else np.empty(0, np.int64)
    every = np.concatenate(codes) if codes else np.empty(0, np.uint64)
    order = np.argsort(every, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[every >> np.uint64(64 - _FILTER_BITS)] = True
    return Passages([i for i, _ in kept], [f.tobytes() for _, f in kept], budgets, every[order], owners[order], places[order], seen)


def _last_row(passage: np.ndarray, region: np.ndarray, free_start: bool) -> np.ndarray:
    """Edits between the whole passage and the best stretch of ``region`` that ends at each place."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(steps), np.int64) if free_start else steps.copy()
    for i, byte in enumerate(passage, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (region != byte), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return row


def align(passage: bytes, region: bytes, budget: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best occurrence of ``passage`` in ``region``, if within ``budget``."""
    at = region.find(passage)
    if at >= 0:
        return at, at + len(passage), 0
    wanted, data = np.frombuffer(passage, np.uint8), np.frombuffer(region, np.uint8)
    row = _last_row(wanted, data, True)
    end = int(np.argmin(row))
    edits = int(row[end])
    if edits > budget:
        return None
    begin = max(0, end - len(passage) - edits)
    back = _last_row(wanted[::-1], data[begin:end][::-1], False)
    return end - int(np.argmin(back)), end, edits


def _matches(texts: pa.Array, index: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, passage, start and end (bytes in the row's text) and edits of each occurrence."""
    data, offsets = text_bytes(texts)
    if len(data) < Q or not index.ids:
        return
    data = _FOLD[data]
    codes = mix(_grams(data))
    places = np.flatnonzero(index.seen[codes >> np.uint64(64 - _FILTER_BITS)])
    codes = codes[places]
    low, high = np.searchsorted(index.codes, codes), np.searchsorted(index.codes, codes, "right")
    counts = high - low
    hit = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = np.repeat(places, counts)
    rows = np.searchsorted(offsets, places, "right") - 1
    inside = places + Q <= offsets[rows + 1]
    places, rows, hit = places[inside], rows[inside], hit[inside]
    owner, diagonal = index.owners[hit], places - index.places[hit] + (1 << 20)
    width = index.budgets[owner] + 1
    band = np.concatenate([diagonal // width, diagonal // width - 1])
    keys = np.stack([np.tile(rows, 2), np.tile(owner, 2), band], 1)
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    new = np.flatnonzero(np.any(np.diff(keys, axis=0, prepend=keys[:1] - 1), axis=1))
    sizes = np.diff(new, append=len(keys))
    lengths = np.array([len(t) for t in index.texts])
    owners = keys[new, 1]
    enough = sizes >= lengths[owners] - Q + 1 - Q * index.budgets[owners]
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for row, passage, number in keys[new[enough]].tolist():
        budget, length = int(index.budgets[passage]), len(index.texts[passage])
        first = number * (budget + 1) - (1 << 20)
        begin = max(int(offsets[row]), first - budget)
        end = min(int(offsets[row + 1]), first + 2 * (budget + 1) + length + budget)
        known = found.setdefault((row, passage), [])
        match = align(index.texts[passage], data[begin:end].tobytes(), budget)
        if match:
            start, stop = begin + match[0] - int(offsets[row]), begin + match[1] - int(offsets[row])
            if all(stop <= s or start >= e for s, e, _ in known):
                known.append((start, stop, match[2]))
    for (row, passage), spans in found.items():
        for span in spans:
            yield row, passage, *span


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a text of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (characters) and ``edits``: at most 5 % of the
    passage's bytes may be inserted, deleted or replaced. Null and empty texts match nothing, nor do passages
    under 24 bytes. Repeated documents or passages are each reported; other columns are ignored. The benchmark
    is read in blocks of bounded size, each in one pass over ``docs``.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.octet_length("text") >= 2 * Q).distinct()
    n_blocks = 1 + int(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // BLOCK_BYTES
    source = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        index = index_passages([r["item_id"] for r in rows], [r["text"] for r in rows])

        def search(batches: Iterator[pa.RecordBatch], index: Passages = index) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                ids, texts = part.column("doc_id"), part.column("text")
                out = []
                for row, passage, start, end, edits in _matches(texts, index):
                    raw = texts[row].as_py().encode()
                    before = len(raw[:start].decode(errors="ignore"))
                    out.append((ids[row].as_py(), index.ids[passage], before, before + len(raw[start:end].decode(errors="ignore")), edits))
                if out:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["doc_id", "item_id", "start", "end", "edits"])

        matches = source.mapInArrow(search, "doc_id long, item_id long, start long, end long, edits long")
        found = matches if found is None else found.union(matches)
    return found
