"""Score documents for quality with a Bradley-Terry model learnt from preference pairs.

Every pair of a good and a bad labelled document says that the first beats the second. The model gives a
document the strength ``w . x`` and is fitted by logistic loss on the differences of the features of all such
pairs. Features are shares and lengths that mean the same in any language. The cut between good and bad is
the quantile of the training scores that leaves as many documents below it as are labelled bad.

The loss of a pair depends on two strengths only. So documents of one label and nearly the same strength are
summed up in Spark, and their mean stands for all of them in the pairs: work grows with the documents, not
with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from editlake.llm.words import hash_words, slices
from editlake.operators.ranking import global_ranked
from editlake.session import new_work_dir

#: Documents whose strengths lie in the same step are summed up.
STEP = 1 / 32
THRESHOLD = 0.3
_CLASSES = ["upper", "lower", "digit", "end", "comma", "quote", "symbol", "newline", "high"]


def _byte_classes() -> np.ndarray:
    table = np.full(256, 6)
    table[128:] = 8
    for low, high, kind in ((65, 91, 0), (97, 123, 1), (48, 58, 2)):
        table[low:high] = kind
    for chars, kind in ((b".?!", 3), (b",;:", 4), (b"'\"()-", 5), (b"\n\r", 7), (b" \t\x0b\x0c", 9)):
        table[list(chars)] = kind
    return table


_CLASS = _byte_classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; a text without words has zeros but for its flag."""
    words = hash_words(texts, lower=True)
    n_words = np.diff(words.rows)
    rows = len(texts)
    row = np.repeat(np.arange(rows), n_words)
    known = max(len(words.hashes), 1)
    texts_end = np.cumsum(np.asarray([len(t.encode()) if t else 0 for t in texts.to_pylist()]))
    byte_row = np.repeat(np.arange(rows), np.diff(texts_end, prepend=0))
    kinds = np.bincount(byte_row * 10 + _CLASS[words.data], minlength=rows * 10).reshape(rows, 10)
    share = kinds[:, :9] / np.maximum(kinds[:, :9].sum(1), 1)[:, None]

    def mean(x: np.ndarray, of: np.ndarray = row) -> np.ndarray:
        return np.bincount(of, x, rows)[:rows] / np.maximum(n_words, 1)

    same = np.zeros(known, bool)[: len(row)]
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((words.hashes, row))
    first = np.ones(len(row), bool)
    first[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    last = _CLASS[words.data[words.ends - 1]] if len(row) else np.empty(0, int)
    lengths = words.ends - words.starts
    distinct = np.bincount(row[order], first, rows)[:rows]
    columns = [
        np.sqrt(share),
        np.stack([
            np.log1p(n_words) / 5,
            mean(lengths) / 10,
            mean(lengths == 1),
            np.sqrt(mean(same)),
            mean(last == 6),
            mean(last == 3),
            np.log((distinct + 1) / (np.sqrt(n_words) + 1)),
            distinct / np.maximum(n_words, 1),
            n_words == 0,
        ], axis=1),
    ]
    return np.concatenate(columns, axis=1)


N_FEATURES = len(_CLASSES) + 9


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """Rows kept out of training: one in five by a checksum of the id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % 5 == 0


def _features(docs: DataFrame, columns: list[str]) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = pa.array(text_features(part.column("text")).ravel())
            yield pa.record_batch([*(part.column(c) for c in columns), pa.FixedSizeListArray.from_arrays(values, N_FEATURES).cast(pa.list_(pa.float64()))], [*columns, "features"])

    kept = docs.select(*columns, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    return kept.mapInArrow(extract, f"{fields}, features array<double>")


def _strength(weights: np.ndarray) -> Column:
    return reduce(add, (F.col(f"x{k}") * float(w) for k, w in enumerate(weights)))


def _steps(rows: DataFrame, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For bad and good rows: how many there are in each step of strength, and their mean features."""
    names, keys = [f"x{k}" for k in range(len(weights))], ["quality", "step"]

    def sum_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = []
        for part in parts:
            step = np.floor(part[names].to_numpy() @ weights / STEP).astype(np.int64)
            total = [pd.concat([*total, part.assign(step=step, n=1)]).groupby(keys, as_index=False).sum()]
        yield from total

    sums = rows.select("quality", *names).mapInPandas(sum_up, f"quality int, {', '.join(f'{x} double' for x in names)}, step long, n long")
    found = sums.toPandas().groupby(keys, as_index=False).sum()
    sides = [found[found["quality"] == label] for label in (0, 1)]
    return [(side["n"].to_numpy(float), side[names].to_numpy() / side[["n"]].to_numpy()) for side in sides]


def _products(rows: DataFrame) -> np.ndarray:
    """The sums of the products of every two features of bad and of good rows."""
    names = [f"x{k}" for k in range(N_FEATURES)]

    def multiply(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, N_FEATURES, N_FEATURES))
        for part in parts:
            for label in (0, 1):
                x = part.loc[part["quality"] == label, names].to_numpy()
                total[label] += x.T @ x
        yield pd.DataFrame({"products": [total.ravel()]})

    found = rows.select("quality", *names).mapInPandas(multiply, "products array<double>").toPandas()
    return np.sum(found["products"].tolist(), axis=0).reshape(2, N_FEATURES, N_FEATURES)


def fit_ranking(rows: DataFrame, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights of the features ``x0``, ``x1``, ... and an offset, such that the logistic function of
    ``x . w + offset`` is ``THRESHOLD`` at the cut. All pairs of rows with ``quality`` 1 and 0 count alike.
    Without both good and bad rows, the weights are zero and every text is good. ``rows`` are read many times."""
    w = np.zeros(N_FEATURES)
    (n_bad, bad), (n_good, good) = _steps(rows, w)
    all_bad, all_good = int(n_bad.sum()), int(n_good.sum())
    if not all_bad or not all_good:
        return w, 0.0
    products = _products(rows)
    for _ in range(50):  # Newton's method on the logistic loss of the differences
        share = np.outer(n_good / all_good, n_bad / all_bad)
        p = 1 / (1 + np.exp(np.clip((good @ w)[:, None] - bad @ w, -30, 30)))
        lost, bend = share * p, share * p * (1 - p)
        gradient = lost.sum(1) @ good - lost.sum(0) @ bad - ridge * w
        # rows differ from the mean of their step about as much in every step
        within = (products[0] - (bad.T * n_bad) @ bad) / all_bad + (products[1] - (good.T * n_good) @ good) / all_good
        across = good.T @ bend @ bad
        curvature = (good.T * bend.sum(1)) @ good + (bad.T * bend.sum(0)) @ bad - across - across.T + bend.sum() * within
        change = np.linalg.solve(curvature + ridge * np.eye(len(w)), gradient)
        w = w + change
        if np.abs(change).max() < 1e-3 * np.abs(w).max():
            break
        (n_bad, bad), (n_good, good) = _steps(rows, w)
    strengths = rows.select(_strength(w).alias("strength"))
    cut = global_ranked(strengths, [F.col("strength")]).where(F.col("rank") == all_bad + 1).first()["strength"]
    # half-way to the next lower strength, so that documents at the quantile stay above the cut
    below = strengths.where(F.col("strength") < cut).agg(F.max("strength")).first()[0]
    cut = cut if below is None else (cut + below) / 2
    return w, float(np.log(THRESHOLD / (1 - THRESHOLD)) - cut)


def score_quality(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, the columns in ``keep``, ``held_out``,
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is at least 0.3).

    ``labels`` (``doc_id``, ``quality`` 1 or 0) teach the model, all but those of held-out documents and
    nulls. A null text counts as empty. A document labelled twice counts twice. Other columns are ignored.
    """
    spark = docs.sparkSession
    usable = labels.where(~is_held_out() & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    # features are joined instead of texts, as they are much shorter
    learnt = _features(docs.select(F.col("doc_id").cast("long"), "text").where(~is_held_out()), ["doc_id"]).join(usable, "doc_id")
    path = f"{new_work_dir(spark, 'quality')}/features"
    learnt.select("quality", *(F.col("features")[k].alias(f"x{k}") for k in range(N_FEATURES))).write.parquet(path)
    weights, offset = fit_ranking(spark.read.parquet(path))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            strength = text_features(part.column("text")) @ weights + offset
            values = pa.array(1 / (1 + np.exp(-np.clip(strength, -500, 500))))
            yield pa.record_batch([*(part.column(c) for c in names), values], [*names, "score"])

    names = ["doc_id", *keep]
    source = docs.select(F.col("doc_id").cast("long"), *keep, *({"text"} - {*keep}))
    fields = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in names)
    scored = source.mapInArrow(score, f"{fields}, score double")
    return scored.select(*names, is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
