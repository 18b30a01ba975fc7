"""Count the tokens of whole texts, however long, with a SentencePiece model.

A text longer than one chunk is encoded as overlapping chunks. Two chunks are joined at a token boundary
that both of them have inside their overlap and that no token can span: before a space that follows
another character. Merges never cross such a place, so the spliced tokens are exactly those of the whole
text. Where an overlap holds no such place, it is widened, over whole chunks if need be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from editlake.llm.words import slices

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8
_BEFORE_SPACE = re.compile("(?<=[^ ▁]) ")


@lru_cache(maxsize=2)
def load_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The model, and whether every place before a space is a boundary in its vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model, not any(re.search("[^▁]▁", piece) for piece in pieces)


def _token_starts(model: sentencepiece.SentencePieceProcessor, text: str, at: int) -> list[int]:
    return [at + start for start, _ in model.encode(text, return_type="offset_mapping")["offsets"]]


def _shared_boundary(text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
    """A place strictly inside ``text[begin:end]`` where both chunks start a token and none can span it."""
    both = set(left).intersection(right)
    return next((m.start() for m in _BEFORE_SPACE.finditer(text, begin + 1, end) if m.start() in both), None)


def count_long(model: sentencepiece.SentencePieceProcessor, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total, counted, begin, end = 0, 0, 0, chunk
    starts = _token_starts(model, text[:end], 0)
    while end < len(text):
        width, place = overlap, None
        while place is None and end - width > counted:
            following = end - width
            next_starts = _token_starts(model, text[following : following + chunk + width], following)
            place = _shared_boundary(text, starts, next_starts, following, end)
            width *= 4
        if place is None:  # no boundary since the last one: take a longer chunk from there
            end = min(len(text), end + (end - begin))
            starts = _token_starts(model, text[begin:end], begin)
            continue
        total += sum(counted <= s < place for s in starts)
        begin, counted, starts, end = following, place, next_starts, min(len(text), following + chunk + width // 4)
    return total + sum(s >= counted for s in starts)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    Tokens are those of the library's plain encoding, without begin or end tokens; control strings in a
    text are ordinary text. A null text counts as empty: 0 bytes, 0 tokens. Repeated rows give repeated
    results, an empty table an empty one, and other columns are ignored. ``model_path`` must be readable
    on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, splits = load_model(model_path)
        for part in slices(batches, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            long = [splits and len(text) > CHUNK_CHARS for text in texts]
            short = iter(model.encode([t for t, is_long in zip(texts, long, strict=True) if not is_long], return_type="numpy", num_threads=1))
            counts = [count_long(model, t) if is_long else len(next(short)) for t, is_long in zip(texts, long, strict=True)]
            yield pa.record_batch([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    source = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = source.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
