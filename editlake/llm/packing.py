"""Pack tokenised documents into training sequences of equal length and balanced attention cost.

A document of ``n`` tokens costs about ``n + n * n / length``: a linear and a quadratic part. Documents are
taken in descending order, and each goes to the cheapest sequence that still has room for it. Documents
longer than a sequence fill whole sequences first; what fits nowhere whole is cut, so that sequences are
full. Packing needs no shuffle: each task packs the documents it tokenises, a bounded group at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from editlake.llm.words import slices

SEQUENCE_LENGTH = 1024
GROUP_TOKENS = 1 << 21
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as an encoding that gives the same ids several times faster."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # byte-level vocabularies write printable bytes as themselves and the others from U+0100 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def assign(sizes: np.ndarray, length: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Places of documents with ``sizes`` tokens (each at least 1): document, start, length, sequence and
    offset of each piece. All sequences but one are full."""
    places, taken = [], 0
    for doc in np.flatnonzero(sizes >= length):
        full = int(sizes[doc]) // length
        places += [(int(doc), i * length, length, taken + i, 0) for i in range(full)]
        taken += full
    rest = sizes % length
    room = np.full(-(-int(rest.sum()) // length), length)
    if len(room):
        room[-1] -= len(room) * length - int(rest.sum())  # the last one is as long as what is left
    capacity, cost = room.copy(), np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable"):
        left, start = int(rest[doc]), int(sizes[doc]) - int(rest[doc])
        while left:
            fits = room >= left
            to = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            part = min(left, int(room[to]))
            places.append((int(doc), start, part, taken + to, int(capacity[to] - room[to])))
            room[to] -= part
            cost[to] += part + part * part / length
            start, left = start + part, left - part
    return places


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) and return one row per piece.

    A document's ids are those of the tokenizer file without added tokens, then ``end_id``. ``start`` is the
    number of its ids before the piece, ``ids`` the piece as little-endian unsigned 32-bit numbers,
    ``doc_tokens`` the document's ids in all, ``offset`` the piece's place in its sequence. Every id is in
    exactly one piece and no sequence has gaps; one sequence of each group of about two million tokens may
    be shorter than ``length``. A null or empty text gives the end id alone. Repeated rows are packed
    each for itself, an empty table gives no rows, and other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 32
        group: list[tuple[int, np.ndarray]] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            places = assign(np.array([len(ids) for _, ids in group], np.int64), length)
            for at in range(0, len(places), 4096):
                rows = [
                    (group[doc][0], start, n, group[doc][1][start : start + n].tobytes(), len(group[doc][1]), sequence + to, offset)
                    for doc, start, n, to, offset in places[at : at + 4096]
                ]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
            sequence += max((to for *_, to, _ in places), default=-1) + 1

        for part in slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = encoding.encode_to_numpy(text or "", allowed_special="all")
                group.append((doc_id, np.append(ids, end_id).astype("<u4")))
                size += len(ids) + 1
                if size >= GROUP_TOKENS:
                    yield from flush()
                    group, size = [], 0
        yield from flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
