"""Format conversations for chat training and read them back.

A conversation is written turn by turn, so that its length doesn't matter: a very long one becomes several
parts, cut between turns. Spans mark what a model should learn to write.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from editlake.llm.templates import compile_template

TURNS_TEMPLATE = (
    "{% for m in messages %}<|turn|>{{ m.role }}<|text|>"
    '{% if m.role == "assistant" %}{% generation %}{{ m.text }}{% endgeneration %}{% else %}{{ m.text }}{% endif %}'
    "<|end|>\n{% endfor %}"
)
PART_CHARS = 1 << 20
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
# marks of this template and of other common chat formats
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """Put a backslash into every control string, so that a text can't end its turn or start another."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from batch.slice(at, 1024).to_pylist()


def format_chats(conversations: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """Render every conversation (``conv_id``, ``turn``, ``role``, ``text``), its rows by ``turn``.

    Returns ``conv_id``, ``part`` (from 0), ``text`` and ``learn``, the spans of ``text`` (``start``, ``end`` in
    characters) to learn. A null role or text counts as empty; rows with the same turn go by role, then text,
    and repeated rows are repeated turns. An empty table gives no rows; other columns are ignored. Parts of a
    conversation are neighbours in one partition.
    """
    names = ["conv_id", "part", "text", "learn"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compile_template(template, escape)
        done: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            columns = zip(*done, strict=True)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), spans), strict=True)], names)

        for conv_id, messages in groupby(_rows(batches), lambda row: row["conv_id"]):
            part, size, texts, learn = 0, 0, [], []
            for piece in pieces(messages):
                if piece is not None:
                    text, learnt = piece
                    if learnt and text:
                        learn.append({"start": size, "end": size + len(text)})
                    texts.append(text)
                    size += len(text)
                elif size >= PART_CHARS:
                    done.append((conv_id, part, "".join(texts), learn))
                    yield flush()
                    part, size, texts, learn, done, held = part + 1, 0, [], [], [], 0
            if texts or not part:
                done.append((conv_id, part, "".join(texts), learn))
                held += size
            if held >= PART_CHARS or len(done) >= 4096:
                yield flush()
                done, held = [], 0
        if done:
            yield flush()

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = conversations.select(F.col("conv_id").cast("long"), "turn", *text).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, "conv_id long, part long, text string, learn array<struct<start: long, end: long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Read the output of ``format_chats`` (with its own template) and digest each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline of each turn),
    ``loss_chars`` and ``loss_sha256`` (the unescaped text to learn) and ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, parts in groupby(_rows(batches), lambda row: row["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for part in parts:
                text = part["text"]
                chars += len(text)
                for role, said in _TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n_turns += 1
                for span in part["learn"]:
                    learnt = unescape(text[span["start"] : span["end"]])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
            found.append({
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars,
            })
            if len(found) >= 4096:
                yield pa.RecordBatch.from_pylist(found)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found)

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
