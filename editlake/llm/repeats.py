"""Remove passages of 50 words or more that an earlier document already has, by recompression.

Recompression names ever longer pieces of a word sequence. Each round first names runs of one symbol, then
pairs of neighbours whose first symbol falls in one half of the alphabet and whose second falls in the other.
A name is a hash of what it stands for, so all tasks give equal pieces the same name without exchanging a
dictionary. Inside two equal passages the pieces are the same, up to their edges.

Every window of 50 words is represented by its highest, last symbol that depends on words of that window
alone; equal windows so have equal representatives. A first Spark round finds the representatives that occur
in several documents, and only windows with one of these are compared in a second one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from editlake.llm.words import Words, hash_words, mix, runs_hash, slices

WINDOW = 50
ROUNDS = 12
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def window_symbols(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie in one text, and the symbol that represents each window."""
    n = len(words.hashes)
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    firsts = np.flatnonzero(row[: max(0, n - window + 1)] == row[window - 1 :])
    if not len(firsts):
        return firsts, np.empty(0, np.uint64)
    chosen = mix(words.hashes[firsts + window - 1])
    row_start, row_end = words.rows[row], words.rows[row + 1]
    # a symbol covers the words from begin to end; it depends on those from low to high
    symbol, begin, end = words.hashes, np.arange(n), np.arange(n) + 1
    low, high = begin, end
    for level in range(1, ROUNDS + 1):
        # runs: neighbours with the same symbol become one, and every symbol now depends on its neighbours
        together = (symbol[1:] == symbol[:-1]) & (row[begin[1:]] == row[begin[:-1]])
        head = np.flatnonzero(np.concatenate([[True], ~together]))
        tail = np.append(head[1:], len(symbol)) - 1
        length = (tail - head + 1).astype(np.uint64)
        before, after = np.maximum(head - 1, 0), np.minimum(tail + 1, len(symbol) - 1)
        left, right = begin[head] - 1, end[tail]
        alike = words.hashes[np.maximum(left, 0)] == words.hashes[right - 1]
        new_low = np.where(alike, np.minimum(low[before], left), np.minimum(low[head], left))
        alike = words.hashes[np.minimum(right, n - 1)] == words.hashes[left + 1]
        new_high = np.where(alike, np.maximum(high[after], right + 1), np.maximum(high[tail], right + 1))
        symbol = np.where(length > 1, mix(symbol[head] * _FIRST + length), symbol[head])
        begin, end, low, high = begin[head], end[tail], new_low, new_high
        # pairs: a symbol of the one half of the alphabet joins a following one of the other half
        half = (mix(symbol + np.uint64(level)) & np.uint64(1)).astype(bool)
        near = row[begin[1:]] == row[begin[:-1]]
        joined = near & ~half[:-1] & half[1:]
        to_next, to_last = np.append(joined, False), np.concatenate([[False], joined])
        next_high, last_low = np.append(high[1:], 0), np.concatenate([[0], low[:-1]])
        near_next, near_last = np.append(near, False), np.concatenate([[False], near])
        # one that stays alone depends on the neighbour that it could have joined
        grown_high = np.where(~half & ~to_next, np.where(near_next, np.maximum(high, next_high), row_end[begin] + 1), high)
        grown_low = np.where(half & ~to_last, np.where(near_last, np.minimum(low, last_low), row_start[begin] - 1), low)
        pair = np.flatnonzero(to_next)
        named = symbol.copy()
        named[pair] = mix(symbol[pair] * _FIRST + symbol[pair + 1] * _SECOND + np.uint64(level))
        end, grown_high = end.copy(), grown_high.copy()
        end[pair], grown_high[pair] = end[pair + 1], high[pair + 1]
        left_over = ~to_last
        symbol, begin, end, low, high = (x[left_over] for x in (named, begin, end, grown_low, grown_high))
        # the last symbol that ends in each window, if it also begins there
        whole = np.flatnonzero((low >= row_start[begin]) & (high <= row_end[begin]))
        if not len(whole):
            break
        last = np.cumsum(np.bincount(high[whole], minlength=n + 1))[firsts + window] - 1
        fits = (last >= 0) & (low[whole][last] >= firsts)
        if not fits.any():
            break
        chosen[fits] = mix(symbol[whole][last[fits]] + np.uint64(level))
    return firsts, chosen


def _symbols(docs: DataFrame) -> DataFrame:
    """The distinct symbols that represent windows of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = hash_words(part.column("text"), lower=False)
            firsts, symbols = window_symbols(words)
            row = np.searchsorted(words.rows, firsts, "right") - 1
            new = np.flatnonzero((np.diff(symbols, prepend=np.uint64(0)) != 0) | (np.diff(row, prepend=-1) != 0))
            yield pa.record_batch([part.column("doc_id").take(pa.array(row[new])), pa.array(symbols[new].view(np.int64))], ["doc_id", "symbol"])

    return docs.mapInArrow(find, "doc_id long, symbol long")


def _windows(docs: DataFrame) -> DataFrame:
    """Stretches of windows with one of the document's shared ``symbols``, with a hash of each window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = hash_words(part.column("text"), lower=False)
            firsts, symbols = window_symbols(words)
            hashes = runs_hash(words.hashes, WINDOW)[firsts]
            row = np.searchsorted(words.rows, firsts, "right") - 1
            new = np.flatnonzero((np.diff(symbols, prepend=np.uint64(0)) != 0) | (np.diff(row, prepend=-1) != 0))
            ends = np.append(new[1:], len(firsts))
            shared = part.column("symbols")
            owner = np.repeat(np.arange(part.num_rows), shared.value_lengths().to_numpy())
            wanted = mix(shared.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64))
            kept = np.flatnonzero(np.isin(mix(symbols[new] + row[new].astype(np.uint64)), wanted))
            at = firsts[new[kept]] - words.rows[row[new[kept]]]
            packed = [hashes[new[i] : ends[i]].tobytes() for i in kept]
            ids = part.column("doc_id").take(pa.array(row[new[kept]]))
            yield pa.record_batch([pa.array(symbols[new[kept]].view(np.int64)), ids, pa.array(at, pa.int64()), pa.array(packed, pa.binary())], ["symbol", "doc_id", "at", "windows"])

    return docs.mapInArrow(find, "symbol long, doc_id long, at long, windows binary")


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges of windows that a smaller document has; rows come by symbol, then document.

    Only the windows of the last symbol, each with its first document, are kept from batch to batch.
    """
    symbol, known, known_docs = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << 14):
            part = batch.slice(start, 1 << 14)
            symbols, docs, at = (part.column(c).to_numpy() for c in ("symbol", "doc_id", "at"))
            packed = part.column("windows")
            sizes = np.array([len(x.as_buffer()) for x in packed], np.int64) // 8
            hashes = np.frombuffer(b"".join(x.as_buffer() for x in packed), np.uint64)
            if symbols[0] != symbol:
                known, known_docs = known[:0], known_docs[:0]
            stretch = np.repeat(np.arange(len(sizes)), sizes)
            every, owners = np.concatenate([known, hashes]), np.concatenate([known_docs, docs[stretch]])
            _, first, inverse = np.unique(every, return_index=True, return_inverse=True)
            repeated = (owners[first][inverse] < owners)[len(known) :]
            place = at[stretch] + np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = np.flatnonzero(repeated)
            if len(found):
                apart = (np.diff(stretch[found], prepend=-1) != 0) | (np.diff(place[found], prepend=-2) != 1)
                begin = found[apart]
                end = found[np.append(np.flatnonzero(apart)[1:], len(found)) - 1]
                yield pa.record_batch([pa.array(docs[stretch[begin]]), pa.array(place[begin]), pa.array(place[end] + WINDOW)], ["doc_id", "begin", "end"])
            symbol = symbols[-1]
            same = np.concatenate([np.full(len(known), symbols[0] == symbol), symbols[stretch] == symbol])
            firsts = first[same[first]]
            known, known_docs = every[firsts], owners[firsts]


def _cut(texts: pa.Array, ranges: pa.Array) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """Texts without the words in their ranges, and how many words each had and lost."""
    words = hash_words(texts, lower=False)
    n_words = np.diff(words.rows)
    n_removed = np.zeros(len(texts), np.int64)
    out = texts.to_pylist()
    for row, spans in enumerate(ranges.to_pylist()):
        if not spans:
            continue
        first, last = int(words.rows[row]), int(words.rows[row + 1])
        change = np.zeros(last - first + 1, np.int64)
        np.add.at(change, [s["begin"] for s in spans], 1)
        np.add.at(change, [s["end"] for s in spans], -1)
        gone = np.cumsum(change)[:-1] > 0
        n_removed[row] = gone.sum()
        turns = np.flatnonzero(np.diff(gone, prepend=True, append=True))
        raw = words.data[: words.ends[last - 1]].tobytes()
        # a kept stretch reaches to the next removed word, or to the end of the last word
        kept = [raw[words.starts[first + a] : words.starts[first + b] if b < last - first else None] for a, b in zip(turns[::2], turns[1::2], strict=True)]
        out[row] = b"".join(kept).decode().rstrip(" \t\n\v\f\r")
    return out, n_words, n_removed


def remove_repeats(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove every word that lies in a window of 50 words which also starts in a document with a smaller
    ``doc_id``; windows are those of the texts as given.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, the columns in ``keep``, ``text`` (what
    is left of it), ``n_words`` and ``n_removed``. White space between kept words stays. A null text stays
    null and has no words. Rows that repeat a ``doc_id`` must repeat its text; they are treated alike. An empty
    table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    over = Window.partitionBy("symbol")
    symbols = _symbols(texts).withColumn("first", F.min("doc_id").over(over)).withColumn("last", F.max("doc_id").over(over))
    shared = symbols.where("first < last").groupBy("doc_id").agg(F.collect_set("symbol").alias("symbols"))
    windows = _windows(texts.join(shared, "doc_id")).repartition("symbol").sortWithinPartitions("symbol", "doc_id")
    found = windows.mapInArrow(_repeated, "doc_id long, begin long, end long")
    ranges = found.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    names = ["doc_id", *keep, "text", "n_words", "n_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            out, n_words, n_removed = _cut(part.column("text"), part.column("ranges"))
            kept = [part.column(c) for c in ("doc_id", *keep)]
            yield pa.record_batch([*kept, pa.array(out, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed)], names)

    source = docs.select(F.col("doc_id").cast("long"), *keep, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return source.join(ranges, "doc_id", "left").mapInArrow(cut, f"{fields}, n_words long, n_removed long")


def text_digests(cleaned: DataFrame) -> DataFrame:
    """The output of ``remove_repeats`` with a digest of the kept words, joined by single spaces."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
