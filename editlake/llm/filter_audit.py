"""Show how text filters interact: what each one removes in every order in which they can run.

Every combination of failed filters (a mask) stands for one wide integer. It has a field of 64 bits for each
counter of each step of each order, and holds 1 where a document with that mask is counted. Adding these
integers for all documents of a part counts all steps of all orders at once. No field can overflow into the
next, since no table has 2**64 rows.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
FIELD_BYTES = 8
#: What is counted at each step of an order.
KEPT, REMOVED, REDUNDANT, UNIQUE = range(4)

RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails: A too short, B repetitive, C too many capitals, D holds symbols of markup.

    Words are longest runs without space and the control characters 9 to 13; a null text is empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


@cache
def packed_outcomes(filters: str) -> tuple[tuple[str, ...], list[int]]:
    """All orders of ``filters``, and for each mask the wide integer of its outcomes.

    Bit ``i`` of a mask says that filter ``i`` fails. Fields run by order, then step, then counter.
    """
    orders = tuple("".join(order) for order in permutations(filters))
    packed = []
    for mask in range(1 << len(filters)):
        fields = np.zeros((len(orders), len(filters), 4), f"<u{FIELD_BYTES}")
        for at, order in enumerate(orders):
            gone = False
            for step, name in enumerate(order):
                bit = 1 << filters.index(name)
                if mask & bit:
                    fields[at, step, REDUNDANT if gone else REMOVED] = 1
                    fields[at, step, UNIQUE] = mask == bit
                    gone = True
                fields[at, step, KEPT] = not gone
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return orders, packed


def unpack(total: int, n_orders: int, n_steps: int) -> np.ndarray:
    """The counters of a sum of wide integers, by order, step and counter."""
    data = total.to_bytes(n_orders * n_steps * 4 * FIELD_BYTES, "little")
    return np.frombuffer(data, f"<u{FIELD_BYTES}").reshape(n_orders, n_steps, 4).astype(np.int64)


def count_steps(masks: DataFrame, filters: str) -> DataFrame:
    """Counters of every step of every order, from ``part``, ``mask``, ``rows``, ``good`` and ``toxic``.

    Each row of ``masks`` stands for ``rows`` documents. They are summed by mask first, so that a part is at
    most ``2 ** len(filters)`` rows when its integers are added.
    """
    sums = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", "good", "toxic")])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        orders, packed = packed_outcomes(filters)
        shape = len(orders), len(filters)

        def counters(weight: str) -> np.ndarray:
            return unpack(sum(int(n) * packed[mask] for n, mask in zip(part[weight], part["mask"], strict=True)), *shape)

        rows, good, toxic = counters("rows"), counters("good"), counters("toxic")
        names = np.array([list(order) for order in orders])
        shares = {name: int(rows[..., REMOVED][names == name].sum()) for name in filters}
        return pd.DataFrame(
            {
                "part": part["part"].iloc[0],
                "filter_order": np.repeat(orders, len(filters)),
                "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
                "kept": rows[..., KEPT].ravel(),
                "removed": rows[..., REMOVED].ravel(),
                "redundant": rows[..., REDUNDANT].ravel(),
                "unique_fails": rows[..., UNIQUE].ravel(),
                "good_lost": good[..., REMOVED].ravel(),
                "toxic_lost": toxic[..., REMOVED].ravel(),
                "shapley": [shares[name] for name in names.ravel()],
            }
        )

    return sums.groupBy("part").applyInPandas(add, RESULT)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters of ``text_failures`` and E, exact copies, on ``documents`` by ``lang``.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Other columns are
    ignored. Returns one row per ``part`` (a language; null: empty), ``filter_order`` and ``step``: the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, removed earlier), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed here with such a label), and ``shapley`` (what
    its filter removes, summed over all orders).

    Of equal texts, in whatever language, one row with the smallest ``doc_id`` is the original and all others fail E;
    null ids come last. So rows that repeat an id and its text count as copies. A document is good or toxic if any of its
    label rows says so. No documents give no rows.
    """
    fails = text_failures(F.col("text"))
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(fails.values())]
    rows = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask")
    )
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    marked = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # copies are counted before they meet, so that a text with many copies is a few rows
    same = marked.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count("*").alias("rows"), F.min("doc_id").alias("first"))
    copy = 1 << len(fails)
    order = "row_number() OVER (PARTITION BY digest ORDER BY first ASC NULLS LAST, part, good, toxic) = 1"
    split = same.withColumn("original", F.expr(order).cast("long")).select(
        "part", "good", "toxic", F.inline(F.array(F.struct("mask", F.col("original").alias("rows")), F.struct((F.col("mask") + copy).alias("mask"), (F.col("rows") - F.col("original")).alias("rows"))))
    )
    weighted = split.where("rows > 0").select("part", "mask", "rows", *[(F.col(m) * F.col("rows")).alias(m) for m in ("good", "toxic")])
    return count_steps(weighted, "".join(fails) + "E")
