"""Hash every word of a column of texts with NumPy, without a Python loop over words.

A word is a longest run of bytes other than space and the control characters 9 to 13. These are single
bytes in UTF-8, so the work is done on the column's bytes, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1

_rng = np.random.Generator(np.random.PCG64(7))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """The words of consecutive rows: ``starts`` and ``ends`` are byte positions in ``data``; the words
    of row ``i`` are those from ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of them."""
    size = max(2 * BLOCK_BYTES, 1 << int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        tables = np.empty((2, size), np.uint64)
        tables[0], tables[1], tables[:, 0] = _BASE, pow(_BASE, -1, 1 << 64), 1
        _POWERS[size] = tuple(np.multiply.accumulate(tables, axis=1))
    return _POWERS[size]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash the bytes of each span; spans are in order and don't overlap. Works in blocks of spans that
    together cover about ``BLOCK_BYTES``, or one longer span."""
    codes = _LOWER_CODES if lower else _BYTE_CODES
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        block = codes[data[first : ends[to - 1]]]
        up, down = _powers(len(block) + 1)
        block *= up[: len(block)]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block, out=sums[1:])
        begin = starts[at:to] - first
        out[at:to] = mix((sums[ends[at:to] - first] - sums[begin]) * down[begin])
        at = to
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the offset of each text in them; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, lower: bool) -> Words:
    """Hash the words of all ``texts``; ``lower`` treats A-Z as a-z. Pass slices of a column (see ``slices``):
    memory is a few times the texts' size."""
    data, offsets = text_bytes(texts)
    apart = np.ones(len(data) + 1, bool)  # no word reaches over these positions
    apart[1:-1] = False
    apart[offsets] = True
    word = ~_SPACE[data]
    gap = np.concatenate([[True], ~word, [True]])
    starts = np.flatnonzero(word & (gap[:-2] | apart[:-1]))
    ends = np.flatnonzero(word & (gap[2:] | apart[1:])) + 1
    return Words(hash_spans(data, starts, ends, lower), starts, ends, np.searchsorted(starts, offsets), data)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of at most 4096 rows whose texts have about ``size`` bytes, or one
    longer text."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < batch.num_rows:
            end = min(at + 4096, max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1))
            yield batch.slice(at, end - at)
            at = end


def runs_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive entries; entry ``i`` stands for ``hashes[i : i + length]``."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down[:n] + np.uint64(length))
