"""Score texts with a language model that mixes predictions of single bits.

A text is told as a series of bits. For each word, the first bit says whether it follows the word before it as it
did earlier in the text, the next whether the text has used it at all. Repeated words are then chosen by their
counts in the text so far. A new word is named by the bits of its rank among the most common words. The rest
share one name: they are told apart by how many texts use them, and a word that no training text has is spelt, bit by
bit. Several predictors guess each bit from what was seen after the same context, hashed into a table: the word
before, the latest outcomes, how far the text is; for spelling, the last one to four letters or the whole word so far.
A gate picks the weights that add the guesses up in the logistic domain, and a last table corrects the sum by how such
sums turned out. All of it is learnt online, in one pass: each block of bits is guessed before the weights
and tables learn from it.

The vocabulary grows with the corpus. It is kept in Spark and dealt into shelves of bounded size by hash, and each shelf
learns spelling from its own words, so that the tables grow in number, not in size. The most frequent words are
also sent to the tasks that read texts, which saves joining them and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from editlake.llm.words import Words, hash_words, mix, slices
from editlake.session import checkpoint_root

PREDICTORS = 5
#: Words of one shelf, about.
SHELF_WORDS = 1 << 16
#: Each predictor's table of spellings has 2 to this power slots; that of uses has fewer contexts.
SPELLING_SLOT_BITS = 17
USE_SLOT_BITS = 12
NAME_SLOT_BITS = 16
#: Common words have names of up to this many bits after the four that tell how many.
NAME_BITS = 11
#: Words that are sent to every task, the most frequent ones; the others are joined.
FREQUENT_WORDS = 200_000
#: Longer words are spelt in pieces of so many letters; each piece goes on from the letters before it.
PIECE = 64
_SPELLING_GATES = 8 * 9
_USE_GATES = 2 * 3
_NAME_GATES = 4 + NAME_BITS
_END = 32
#: Small letters, the end and some signs take six bits, other bytes nine.
_SHORT = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz .,-'1", np.uint8)
_CODES, _CODE_BITS = np.arange(256, 512), np.full(256, 9)
_CODES[_SHORT], _CODE_BITS[_SHORT] = np.arange(32), 6
#: Stands for the end of a text among the hashes of words.
_END_HASH = np.uint64(0x5851F42D4C957F2D)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Mixer:
    """Predictors of bits, and how their guesses are mixed. Slots count the zeros and ones that followed a context."""

    def __init__(self, gates: int, slot_bits: int, predictors: int = PREDICTORS) -> None:
        self.seen = np.zeros((predictors << slot_bits, 2))
        self.guesses = None
        self.weights = np.full((gates, predictors), 1.5 / predictors)
        self.outcomes = np.zeros((gates, 33, 2))
        self.learnt = np.zeros((gates, 1))

    def _mix(self, slots: np.ndarray, gate: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # a slot's two counts are fetched at once, as a complex number
        inputs = self._guess(self.seen.view(np.complex128)[:, 0].take(slots)) if self.guesses is None else self.guesses.take(slots)
        mixed = np.minimum(np.maximum(self.weights[gate].astype(np.float32) @ inputs, -12), 12)
        return inputs, mixed, np.minimum(np.maximum((mixed + 8) * 2, 0), 32).astype(np.int64)

    @staticmethod
    def _guess(seen: np.ndarray) -> np.ndarray:
        return np.log(((seen.imag + 0.4) / (seen.real + 0.4)).astype(np.float32))

    def settle(self) -> None:
        """End learning: keep the guess of each slot instead of its counts."""
        self.guesses, self.seen = self._guess(self.seen.view(np.complex128)[:, 0]), None

    def learn(self, slots: np.ndarray, bits: np.ndarray, gate: int, amount: np.ndarray | float = 1.0) -> None:
        """Guess the bits, move the weights towards what would have been better, then count the bits. The step is
        bounded by the curvature of the cost, so it doesn't overshoot, and is smaller for few bits."""
        inputs, mixed, bucket = self._mix(slots, gate)
        slope = inputs @ (bits - 1 / (1 + np.exp(-mixed)))
        self.weights[gate] += slope / (np.vdot(inputs, inputs) / 4 + 100)
        self.outcomes[gate] += np.bincount(bucket * 2 + bits, minlength=66).reshape(33, 2)
        self.learnt[gate] += len(bits)
        np.add.at(self.seen.reshape(-1), (slots * 2 + bits).ravel(), amount if np.isscalar(amount) else np.tile(amount, len(slots)))

    def cost(self, slots: np.ndarray, bits: np.ndarray, gate: int) -> np.ndarray:
        """What each bit takes, as a natural logarithm."""
        _, mixed, bucket = self._mix(slots, gate)
        middle = 8 / (1 + np.exp(7.75 - np.arange(33) / 2))
        hits = self.outcomes[gate]
        corrected = np.log((hits[:, 1] + middle) / (hits[:, 0] + 8 - middle))
        refined = (mixed + corrected[bucket]) / 2
        return np.log1p(np.exp(np.where(bits == 1, -refined, refined)))


class Pieces(NamedTuple):
    """A row of letters for each piece, their numbers, the word of each piece and the last letters before it."""

    letters: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    recent: np.ndarray


def _pieces(words: pa.Array, size: int = 8192) -> Iterator[Pieces]:
    """All letters of the words, each word ended by a space, in blocks of at most ``size`` pieces."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b" ", np.uint8)
    lengths = np.diff(offsets)
    counts = lengths // PIECE + 1
    every = np.repeat(np.arange(len(words)), counts)
    starts = PIECE * (np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts))
    for at in range(0, len(every), size):
        owners, start = every[at : at + size], starts[at : at + size]
        left, first = lengths[owners] - start, offsets[owners] + start
        sizes = np.minimum(left + 1, PIECE)
        places = np.arange(sizes.max())
        letters = np.where(places < left[:, None], data[np.minimum(first[:, None] + places, len(data) - 1)], _END).astype(np.uint64)
        recent = np.zeros(len(owners), np.uint64)
        for back in range(1, PREDICTORS):
            recent |= np.where(start > 0, data[np.maximum(first - back, 0)], 0).astype(np.uint64) << np.uint64(8 * back - 8)
        yield Pieces(letters, sizes, owners, recent)


def _steps(pieces: Pieces, slot_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each bit of each place: the pieces that reach it, their slots in all tables, the bit and the gate."""
    table = np.arange(PREDICTORS)[:, None] << slot_bits
    letters, sizes, _, recent = pieces
    whole, recent = recent.copy(), recent.copy()
    for place in range(letters.shape[1]):
        on = np.flatnonzero(sizes > place)
        contexts = [mix((recent[on] & np.uint64((1 << 8 * n) - 1)) * np.uint64(8) + np.uint64(n)) for n in range(1, PREDICTORS)]
        contexts = np.stack([*contexts, mix(whole[on] + np.uint64(99))])
        letter = letters[on, place]
        code, size = _CODES[letter.view(np.int64)], _CODE_BITS[letter.view(np.int64)]
        told, node = on, np.ones(len(on), np.uint64)
        for step in range(9):
            if step == 6:
                keep = np.flatnonzero(size == 9)
                told, contexts, code, size, node = told[keep], contexts[:, keep], code[keep], size[keep], node[keep]
                if not len(keep):
                    break
            slots = ((contexts + node * _ODD) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - slot_bits)).view(np.int64)
            value = (code >> (size - 1 - step)) & 1
            yield told, slots + table, value, min(place, 7) * 9 + step
            node = node * np.uint64(2) + value.view(np.uint64)
        whole[on] = mix(whole[on] * np.uint64(0xC2B2AE3D27D4EB4F) + letter + np.uint64(1))
        recent[on] = (recent[on] << np.uint64(8)) | letter


def spell_words(words: pa.Array, n: np.ndarray) -> np.ndarray:
    """What the letters and the end of each word with ``n = 0`` take, as a natural logarithm, after the other words
    have been learnt in their order; 0 for those. What a word teaches grows slowly with its number, so that frequent
    words don't hide how others are spelt."""
    mixer, amount = Mixer(_SPELLING_GATES, SPELLING_SLOT_BITS), np.log2(1 + n)
    known, new = np.flatnonzero(n > 0), np.flatnonzero(n == 0)
    for pieces in _pieces(words.take(pa.array(known)), 4096):
        for on, slots, bit, gate in _steps(pieces, SPELLING_SLOT_BITS):
            mixer.learn(slots, bit, gate, amount[known[pieces.owners[on]]])
    mixer.settle()
    total = np.zeros(len(words))
    for pieces in _pieces(words.take(pa.array(new))):
        cost = np.zeros(len(pieces.sizes))
        for on, slots, bit, gate in _steps(pieces, SPELLING_SLOT_BITS):
            cost[on] += mixer.cost(slots, bit, gate)
        total[new] += np.bincount(pieces.owners, cost, len(new))
    return total


class Uses(NamedTuple):
    """The words of some texts, each text closed by an end: their rows and hashes, which of them their text has not used
    before, what choosing a repeated word takes (natural logarithm), and the decisions: mixer, slots, bits, gate, rows."""

    rows: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    choice: np.ndarray
    decisions: list[tuple[int, np.ndarray, np.ndarray, int, np.ndarray]]


def _earlier(keys: np.ndarray) -> np.ndarray:
    """How many earlier entries equal each entry. Places take the keys' last bits, since sorting values is much faster
    than sorting places by them; of a million keys, the other 44 bits mix up a pair in 30 such texts."""
    places, bits = np.arange(len(keys)), np.uint64(len(keys).bit_length())
    ranked = np.sort(keys >> bits << bits | places.view(np.uint64))
    order = (ranked & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
    ranked >>= bits
    starts = np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1]), places, 0))
    found = np.empty(len(keys), np.int64)
    found[order] = places - starts
    return found


def _scatter(contexts: list[np.ndarray]) -> np.ndarray:
    """A row of 64-bit keys for each kind of context."""
    keys = np.stack(contexts).view(np.uint64)
    keys *= np.uint64(0xC2B2AE3D27D4EB4F)
    keys ^= keys >> np.uint64(32)
    return keys


def _mixers() -> list[Mixer]:
    """For decisions about repeated words, and for names of common ones."""
    return [Mixer(_USE_GATES, USE_SLOT_BITS), Mixer(_NAME_GATES, NAME_SLOT_BITS, 3)]


def word_uses(words: Words, common: np.ndarray, ranks: np.ndarray) -> Uses:
    """How each text uses its words, seen from what it has said before. ``common`` are the sorted hashes of the
    words with names, ``ranks`` their ranks from 1."""
    sizes = np.diff(words.rows) + 1
    rows = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    own = np.insert(words.hashes, words.rows[1:], _END_HASH)
    before = np.append(_END_HASH, own[:-1])
    text = mix(rows.astype(np.uint64) + np.uint64(1))
    keys = mix(own + text)
    used = np.minimum(_earlier(keys), place)
    followed = np.where(place > 0, np.append(0, used[:-1]), 0)  # how often the word before was followed
    paired = np.minimum(_earlier(mix(np.append(_END_HASH, keys[:-1]) * _ODD + own)), followed)
    outcome = np.where(paired > 0, 2, np.minimum(used, 1))
    again, choice = np.flatnonzero(outcome), np.zeros(len(rows))
    choice[again] = np.log(np.where(paired[again] > 0, followed[again] / np.maximum(paired[again], 1), place[again] / used[again]))
    last = [np.where(place >= back, np.append(np.zeros(back, np.int64), outcome)[: len(rows)], 0) for back in (1, 2, 3)]
    level = [np.frexp(x.astype(np.float32))[1].astype(np.int64) for x in (place, followed, np.where(place > 0, np.append(0, paired[:-1]), 0))]
    repeats = np.cumsum(outcome > 0) - (outcome > 0)
    share = 16 * (repeats - repeats[np.arange(len(rows)) - place]) // np.maximum(place, 1)
    contexts = [last[0] + 3 * last[1] + 9 * last[2], level[0] * 64 + level[1], before.view(np.int64), share * 64 + level[0], (level[1] * 64 + level[2]) * 3 + last[0]]
    contexts = _scatter(contexts)
    table, decisions = np.arange(PREDICTORS)[:, None] << USE_SLOT_BITS, []
    for decision, asked in enumerate((followed > 0, (paired == 0) & (place > 0))):
        for state in range(3):
            on = np.flatnonzero(asked & (last[0] == state))
            slots = ((contexts[:, on] + np.uint64(decision)) * _ODD >> np.uint64(64 - USE_SLOT_BITS)).view(np.int64)
            decisions.append((0, slots + table, (outcome[on] == 2 - decision).astype(np.int64), decision * 3 + state, rows[on]))
    at = _find(common, own.view(np.int64))
    rank = np.where(at >= 0, ranks[at], 0) if len(ranks) else np.zeros(len(own), np.int64)
    size = np.where(rank > 0, np.frexp(rank.astype(np.float32))[1] - 1, 15).astype(np.int64)  # bits after the leading one; 15 for all other words
    last = [np.where(place >= back, np.append(np.full(back, 14), size)[: len(rows)], 14) for back in (1, 2)]
    on = np.flatnonzero(used == 0)
    on = on[np.argsort(-(size[on] % 15).astype(np.int8), kind="stable")]  # long names first, so that each step needs the first ones only
    contexts = _scatter([c[on] for c in (level[0], before.view(np.int64), last[0] * 16 + last[1])])
    size, rank, named = size[on], rank[on], rows[on]
    table, node = np.arange(3)[:, None] << NAME_SLOT_BITS, np.ones(len(on), np.uint64)
    for step in range(_NAME_GATES):
        if step >= 4:
            ends = np.count_nonzero(size % 15 > step - 4)
            contexts, node, size, rank, named = contexts[:, :ends], node[:ends], size[:ends], rank[:ends], named[:ends]
        bits = (size >> (3 - step) if step < 4 else rank >> (size - (step - 3))) & 1
        slots = ((contexts + node * _ODD) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - NAME_SLOT_BITS)).view(np.int64)
        decisions.append((1, slots + table, bits, step, named))
        node = node * np.uint64(2) + bits.view(np.uint64)
    return Uses(rows, own, used == 0, choice, decisions)


def learn_uses(texts: DataFrame, common: np.ndarray, ranks: np.ndarray) -> list[Mixer]:
    """Learn from all training texts how words are repeated and named. Tasks learn alone, one for each core; then
    their counts are added up and their weights averaged."""

    def parts(mixers: list[Mixer]) -> list[np.ndarray]:
        return [x for m in mixers for x in (m.seen, m.weights, m.outcomes, m.learnt)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixers = _mixers()
        for part in slices(batches, "text"):
            for which, slots, bits, gate, _ in word_uses(hash_words(part.column("text"), lower=True), common, ranks).decisions:
                blocks = len(bits) // 4096 + 1  # each a fair share, since the bits of names are sorted by length
                for at in range(blocks):
                    mixers[which].learn(slots[:, at::blocks], bits[at::blocks], gate)
        for mixer in mixers:
            mixer.weights *= mixer.learnt
        values = np.concatenate([x.ravel() for x in parts(mixers)])
        used = np.flatnonzero(values)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(values[used])], ["place", "value"])

    learnt = texts.where("not held_out").select("text").coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    found = learnt.mapInArrow(gather, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    mixers = _mixers()
    values = np.zeros(sum(x.size for x in parts(mixers)))
    values[found["place"].to_numpy()] = found["value"].to_numpy()
    starts = [m.weights.copy() for m in mixers]
    for x in parts(mixers):
        x.ravel()[:], values = values[: x.size], values[x.size :]
    for mixer, start in zip(mixers, starts, strict=True):
        mixer.weights = np.where(mixer.learnt > 0, mixer.weights / np.maximum(mixer.learnt, 1), start)
        mixer.settle()
    return mixers


def _word_texts(words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words, lower-cased, copied without a loop over words."""
    starts, sizes = words.starts[chosen], (words.ends - words.starts)[chosen]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    data = words.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def is_held_out(doc_id: Column) -> Column:
    """Rows that the model doesn't learn from: one in seven by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 7 == 2


def _vocabulary(docs: DataFrame) -> DataFrame:
    """All different words with their number in training documents, and the number of those documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 22):
            words = hash_words(part.column("text"), lower=True)
            order = np.argsort(words.hashes)
            ranked = words.hashes[order]
            starts = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
            hashes, first, inverse = ranked[starts], order[starts], np.empty(len(order), np.int64)
            inverse[order] = np.cumsum(starts) - 1
            rows = np.repeat(np.arange(part.num_rows), np.diff(words.rows))
            learnt = ~part.column("held_out").to_numpy(zero_copy_only=False)[rows]
            counts = np.bincount(inverse, learnt, len(hashes)).astype(np.int64)
            used = np.unique((rows * len(hashes) + inverse)[learnt]) % max(len(hashes), 1)
            texts = np.bincount(used, minlength=len(hashes))
            yield pa.record_batch([pa.array(hashes.view(np.int64)), _word_texts(words, first), pa.array(counts), pa.array(texts)], ["hash", "word", "n", "texts"])

    return docs.mapInArrow(count, "hash long, word binary, n long, texts long").groupBy("hash", "word").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _most_frequent(counted: DataFrame, size: int) -> DataFrame:
    """The rows with the highest ``n``, at most ``size`` of them, found without a sort: ``n`` is cut where a
    histogram of it says."""
    level = F.floor(8 * F.log2(F.col("n") + 1))
    levels = counted.groupBy(level.alias("level")).count().toArrow().sort_by([("level", "descending")])
    fits = np.cumsum(levels["count"].to_numpy()) <= size
    return counted.where(level >= (levels["level"][int(fits.sum()) - 1].as_py() if fits.any() else 1 << 10))


def _find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in the sorted ``values``, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def score_texts(docs: DataFrame) -> DataFrame:
    """The log10 probability of every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per row: ``doc_id``, ``held_out`` (not learnt from), ``n_tokens`` (words and one end),
    ``n_known`` (those that training texts have), ``train_tokens``, ``base_score`` (add-one word frequencies),
    ``score`` (the mixed model) and ``bits_per_byte`` (of the model; null for an empty text). Words are
    lower-cased (A-Z). A null text counts as empty; repeated rows are scored, and learnt from, each for
    itself; an empty table gives no rows; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text", is_held_out(F.col("doc_id")).alias("held_out"))
    vocabulary = _vocabulary(texts).checkpoint()
    ends = texts.where("not held_out").count()
    # the end of a text has a name, like a common word
    ending = spark.range(1).select(F.lit(int(_END_HASH)).alias("hash"), F.lit(ends).cast("long").alias("texts"))
    named = vocabulary.where("n > 0").select("hash", "texts").union(ending).orderBy(F.desc("texts"), "hash").limit((2 << NAME_BITS) - 1).toArrow()
    common = named["hash"].to_numpy()
    order = np.argsort(common)
    common, ranks = common[order], order + 1
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "texts")]
    total, uses, distinct, once, words = vocabulary.agg(*sums, F.count_if(F.col("n") > 0), F.count_if(F.col("texts") == 1), F.count("*")).first()
    total, distinct = total + ends, distinct + bool(ends)
    uses += ends - int(named["texts"].to_numpy().sum())  # of words without names
    once -= int((named["texts"].to_numpy() == 1).sum())
    new_share = (max(once, 0) + 1) / (uses + 2)  # how often such a word is new to all training texts

    def price(shelf: pa.Table) -> pa.Table:
        shelf = shelf.sort_by([("hash", "ascending"), ("word", "ascending")]).combine_chunks()
        n, used = shelf["n"].to_numpy(), shelf["texts"].to_numpy()
        spelt = np.log(new_share) - spell_words(shelf["word"].combine_chunks() if shelf["word"].num_chunks != 1 else shelf["word"].chunk(0), n)
        score = np.where(n > 0, np.log(np.maximum(used, 1) * (1 - new_share) / max(uses, 1)), spelt)
        score[_find(common, shelf["hash"].to_numpy()) >= 0] = 0  # the name says it all
        return pa.table({"hash": shelf["hash"], "n": n, "base": np.log10((n + 1) / (total + distinct + 1)), "score": score / np.log(10)})

    shelves = vocabulary.groupBy(F.pmod("hash", F.lit(words // SHELF_WORDS + 1)).alias("shelf"))
    priced = shelves.applyInArrow(price, "hash long, n long, base double, score double").checkpoint()
    end = (int(ends > 0), float(np.log10((ends + 1) / (total + distinct + 1))), 0.0)
    top = _most_frequent(priced, FREQUENT_WORDS).toArrow().sort_by("hash")
    frequent = spark.sparkContext.broadcast([top["hash"].to_numpy(), top["n"].to_numpy() > 0, top["base"].to_numpy(), top["score"].to_numpy()])
    repeats = spark.sparkContext.broadcast(learn_uses(texts, common, ranks))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, *values = frequent.value
        row_id = TaskContext.get().partitionId() << 33
        for part in slices(batches, "text"):
            size = part.num_rows
            uses = word_uses(hash_words(part.column("text"), lower=True), common, ranks)
            cost = np.bincount(uses.rows, uses.choice, size)
            for which, slots, bits, gate, rows in uses.decisions:
                cost += np.bincount(rows, repeats.value[which].cost(slots, bits, gate), size)
            word = uses.hashes != _END_HASH
            rows, own, first = uses.rows[word], uses.hashes[word].view(np.int64), uses.first[word]
            at = _find(hashes, own)
            found = at >= 0
            known, base, score = (np.bincount(rows[on], x[at[on]], size) + e for x, e, on in zip(values, end, (found, found, found & first), strict=True))
            # the others: each different word of a text once, with its number there
            rows, own = rows[~found], own[~found]
            order = np.lexsort((own, rows))
            rows, own = rows[order], own[order]
            starts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (own[1:] != own[:-1]))[: len(rows)])
            times = np.diff(np.append(starts, len(rows)))
            offsets = np.append(0, np.cumsum(np.bincount(rows[starts], minlength=size))).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(own[starts]), pa.array(times.astype(np.int32))], ["hash", "times"])
            yield pa.record_batch(
                [
                    pa.array(row_id + np.arange(size)), part.column("doc_id"), part.column("held_out"), part.column("n_bytes"), pa.array(np.bincount(uses.rows, minlength=size)),
                    pa.array(known.astype(np.int64)), pa.array(base), pa.array(score - cost / np.log(10)), pa.ListArray.from_arrays(offsets, rest),
                ],
                ["row", "doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "base_score", "score", "rest"],
            )
            row_id += size

    sized = texts.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    schema = "row long, doc_id long, held_out boolean, n_bytes int, n_tokens long, n_known long, base_score double, score double, rest array<struct<hash: long, times: int>>"
    summed = sized.mapInArrow(add_up, schema).checkpoint()
    rare = summed.select("row", F.inline("rest")).join(priced, "hash")
    more = [F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"), F.sum(F.col("base") * F.col("times")).alias("more_base"), F.sum("score").alias("more_score")]
    joined = summed.drop("rest").join(rare.groupBy("row").agg(*more), "row", "left").na.fill(0, ["more_known", "more_base", "more_score"])
    score = F.col("score") + F.col("more_score")
    return joined.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("more_base")).alias("base_score"), score.alias("score"),
        F.when(F.col("n_bytes") > 0, -score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
