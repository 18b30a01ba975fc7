"""Text operators against plain-Python versions, on small texts made up for the tests."""

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from editlake.llm import decontamination, language_model, packing, quality, token_counts
from editlake.llm.language_model import score_texts
from editlake.llm.near_duplicates import join_similar
from editlake.llm.repeats import remove_repeats, text_digests

SCHEMA = "doc_id long, text string"
ODD = [(9000, None), (9001, ""), (9002, " \n\t"), (9003, "one"), (9004, "ONE")]


def words_of(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def copies():
    """Documents that are exact, near or loose copies of each other, odd texts and repeated rows."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[draw.choice(vocabulary) for _ in range(draw.choice([3, 5, 8, 40, 120]))] for _ in range(12)]
    rows = list(ODD)
    for i in range(250):
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        rows.append((i, "  ".join(words)))
    return rows + rows[10:13]


def similar_by_force(rows):
    def shingles(text):
        words = words_of(text, lower=True)
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets, parent, links = [shingles(t) for _, t in rows], {d: d for d, _ in rows}, [0] * len(rows)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((root(rows[i][0]), root(rows[j][0])))
                parent[high] = low
    return sorted((d, len(s), root(d), n) for (d, _), s, n in zip(rows, sets, links, strict=True))


def test_similar_documents_match_brute_force(spark, copies):
    found = join_similar(spark.createDataFrame(copies, SCHEMA))
    assert sorted(map(tuple, found.collect())) == similar_by_force(copies)


def test_repeats_match_brute_force(spark):
    draw = random.Random(5)
    vocabulary = ["a", "b", "c", *(f"w{i}" for i in range(30))]
    passages = [[draw.choice(vocabulary[: draw.choice([2, 3, 33])]) for _ in range(draw.choice([49, 50, 51, 60, 90]))] for _ in range(15)]
    passages += [["a"] * 80, ["a", "b"] * 50]
    rows = list(ODD)
    for i in range(150):
        words = []
        for _ in range(draw.randint(0, 5)):
            words += draw.choice(passages) if draw.random() < 0.6 else [draw.choice(vocabulary) for _ in range(draw.randint(1, 80))]
        rows.append((i, " ".join(words)))
    rows += rows[7:9]
    first, expected = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = words_of(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 49):
            gone[i : i + 50] |= first[tuple(words[i : i + 50])] < doc_id
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected.append((doc_id, len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(e[2] for e in expected)
    assert sorted(map(tuple, text_digests(remove_repeats(spark.createDataFrame(rows, SCHEMA))).collect())) == sorted(expected)


def test_spliced_token_counts_equal_whole_encoding():
    model, splits = token_counts.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert splits
    draw = random.Random(1)
    for _ in range(200):
        text = "".join(draw.choice(["the", " ", "  ", "\n", "a", "é", "stion", "▁", "漢", "</s>", "x" * 30]) for _ in range(draw.randint(0, 600)))
        assert token_counts.count_long(model, text, draw.choice([20, 64, 200]), draw.choice([2, 8, 16])) == len(model.encode(text))


def test_packing_keeps_every_id_once(spark, copies):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [*ODD, *copies[5:60], (8000, "long text " * 3000), (8001, "a<|endoftext|> b")]
    whole = {d: [*tokenizers.Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0] for d, t in rows}
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), path).collect()
    sequences, found = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert p["start"] == len(found.setdefault(p["doc_id"], [])) and p["length"] == len(ids) and p["doc_tokens"] == len(whole[p["doc_id"]])
        found[p["doc_id"]] += ids
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert found == whole
    used = []
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.append(0, np.cumsum([n for _, n in places])[:-1]).tolist()
        used.append(sum(n for _, n in places))
    assert max(used) <= 1024 and sum(u < 1024 for u in used) <= 1


def test_corpus_pipeline_returns_the_tokens(spark):
    pieces = corpus_pipeline.pack(spark, spark.createDataFrame([(1, "Some text."), (2, "another " * 2000)], SCHEMA), "").collect()
    encoding, found = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), {1: [], 2: []}
    for p in sorted(pieces, key=lambda p: p["start"]):
        found[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert {i: encoding.decode(ids[:-1]) for i, ids in found.items()} == {1: "Some text.", 2: "another " * 2000}


def test_quality_is_learnt_from_labels_not_held_out(spark):
    draw = random.Random(2)
    # good texts are sentences, bad ones carry marks after every word
    rows = [(i, " ".join(draw.choice(["tree", "house", "the", "runs"]) + ("###" if i % 4 == 0 else "") for _ in range(60)) + ".") for i in range(400)]
    docs, labels = spark.createDataFrame(rows + ODD, SCHEMA), spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in rows], "doc_id long, quality int")
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == 405 and all(0 <= r["score"] <= 1 and r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found)
    assert all(r["predicted"] == (r["doc_id"] % 4 != 0) for r in found if r["doc_id"] < 400)
    assert quality.score_quality(docs, labels.limit(0)).count() == 405


def test_quality_is_learnt_from_every_label(spark):
    ids = spark.range(27_000).where(~quality.is_held_out("id")).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    rows = [(i, "a house ###" if place >= 20_000 else "a small house.", int(place < 20_000)) for place, i in enumerate(ids)]
    table = spark.createDataFrame(pd.DataFrame(rows, columns=["doc_id", "text", "quality"]))
    found = quality.score_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"), keep=("text",))
    assert {(r["text"], r["predicted"]) for r in found.distinct().collect()} == {("a house ###", 0), ("a small house.", 1)}


def test_quality_weights_fit_all_pairs(spark):
    draw = np.random.default_rng(3)
    good = draw.random(300) < 0.7
    x = draw.normal(size=(300, quality.N_FEATURES)) + good[:, None] * 0.3
    rows = pd.DataFrame(x, columns=[f"x{k}" for k in range(x.shape[1])]).assign(quality=good.astype(int))
    w, _ = quality.fit_ranking(spark.createDataFrame(rows))
    apart = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    slope = (apart / (1 + np.exp(apart @ w))[:, None]).mean(0) - 1e-4 * w
    assert np.abs(slope).max() < 5e-4


def test_edited_passages_are_found_and_clean_texts_left(spark):
    draw = random.Random(4)
    passage = lambda: " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(30))
    items = {i: passage() for i in range(20)}
    docs = [(i, f"Start {passage()} {text[:40] + 'X' + text[41:90] + text[92:]} end") for i, text in items.items()] + [(100 + i, passage()) for i in range(20)] + ODD
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, SCHEMA), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(i, i, 3) for i in range(20)]
    assert all(dict(docs)[r["doc_id"]][r["start"] : r["end"]].startswith(items[r["item_id"]][:40]) for r in found)


def test_base_scores_are_word_frequencies(spark, copies):
    rows = copies[:80]
    counts, tokens = Counter(), {d: [*words_of(t, lower=True), "\n"] for d, t in rows}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in tokens}
    for doc_id, found in tokens.items():
        counts.update([] if held[doc_id] else found)
    total = sum(counts.values())
    for row in score_texts(spark.createDataFrame(rows, SCHEMA)).collect():
        own = tokens[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held[row["doc_id"]], len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row["score"] < 0


def test_model_learns_which_words_follow_each_other(spark):
    draw = random.Random(6)
    pairs = [(f"first{i}", f"second{i}") for i in range(40)]
    rows = [(i, " ".join(" ".join(draw.choice(pairs)) for _ in range(50))) for i in range(300)]
    found = [r for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect() if r["held_out"]]
    # every other word is certain; a model of single words pays for it like for any other
    assert found and all(r["score"] > 0.65 * r["base_score"] for r in found)


def test_scores_do_not_depend_on_what_is_sent_to_tasks(spark, copies, monkeypatch):
    docs = spark.createDataFrame(copies, SCHEMA)
    whole = sorted(map(tuple, score_texts(docs).drop("bits_per_byte").collect()))
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    joined = sorted(map(tuple, score_texts(docs).drop("bits_per_byte").collect()))
    assert np.allclose(np.array(joined, float), np.array(whole, float), rtol=1e-9)


def test_words_without_names_are_sent_or_joined_alike(spark, copies, monkeypatch):
    docs = spark.createDataFrame(copies, SCHEMA)
    monkeypatch.setattr(language_model, "NAME_BITS", 4)
    whole = sorted(map(tuple, score_texts(docs).drop("bits_per_byte").collect()))
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 0)
    joined = sorted(map(tuple, score_texts(docs).drop("bits_per_byte").collect()))
    assert np.allclose(np.array(joined, float), np.array(whole, float), rtol=1e-9)


def test_mixer_equals_a_plain_one():
    """One bit at a time, against the same rules with dictionaries and loops."""
    draw = random.Random(12)
    mixer, seen, weights, hits = language_model.Mixer(1, 3, 2), {}, [0.75, 0.75], {}
    sigmoid = lambda x: 1 / (1 + math.exp(-x))
    for _ in range(300):
        slots = [draw.randrange(8), 8 + draw.randrange(8)]
        bit = int(draw.random() < (0.9 if slots[0] < 4 else 0.2))
        inputs = [math.log((seen.get((s, 1), 0) + 0.4) / (seen.get((s, 0), 0) + 0.4)) for s in slots]
        mixed = sum(w * x for w, x in zip(weights, inputs, strict=True))
        bucket = int(min(max((mixed + 8) * 2, 0), 32))
        middle = 8 * sigmoid(bucket / 2 - 7.75)
        refined = (mixed + math.log((hits.get((bucket, 1), 0) + middle) / (hits.get((bucket, 0), 0) + 8 - middle))) / 2
        cost = -math.log(sigmoid(refined if bit else -refined))
        assert math.isclose(mixer.cost(np.array(slots)[:, None], np.array([bit]), 0)[0], cost, rel_tol=1e-3)  # guesses have single precision
        step = sum(x * x for x in inputs) / 4 + 100
        weights = [w + x * (bit - sigmoid(mixed)) / step for w, x in zip(weights, inputs, strict=True)]
        hits[bucket, bit] = hits.get((bucket, bit), 0) + 1
        for s in slots:
            seen[s, bit] = seen.get((s, bit), 0) + 1
        mixer.learn(np.array(slots)[:, None], np.array([bit]), 0)


def test_probabilities_of_all_next_words_add_up_to_one_at_most(spark):
    """Held-out texts that differ in their last word only: what they add to the text before it is a probability."""
    held_out = [i for i in range(1000, 3000) if zlib.crc32(str(i).encode()) % 7 == 2]
    learnt = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 7 != 2]
    draw = random.Random(13)
    rows = [(i, " ".join(draw.choice("abcdefgh") for _ in range(20))) for i in learnt]
    rows += [(i, " ".join(["a b c a", *word])) for i, word in zip(held_out, ["", *"abcdefghijklmnopqrstuvwxyz"], strict=False)]
    found = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(10 ** found[i] for i in held_out[:27]) < 1
    assert max(found[i] for i in held_out[9:27]) < min(found[i] for i in held_out[1:9])


def test_every_letter_of_a_long_word_costs(spark):
    draw = random.Random(8)
    held_out = [i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 7 == 2][:3]
    letters = lambda n: "".join(draw.choice("abcdefghijklmnop") for _ in range(n))
    rows = [(i, " ".join(letters(6) for _ in range(50))) for i in range(40)] + [(i, letters(n)) for i, n in zip(held_out, (60, 3000, 30000), strict=True)]
    found = {r["doc_id"]: r["bits_per_byte"] for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    # drawn from 16 letters, so no model can do with much less than 4 bits; a random byte has 8
    assert all(3.8 < found[i] < 7 for i in held_out)


def test_empty_tables_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n_words string, score int, symbol int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.environ["TOKENIZER_DIR"]
    for result in (
        join_similar(empty), remove_repeats(empty), score_texts(empty), decontamination.find_leaks(empty, benchmark),
        token_counts.count_tokens(empty, f"{path}/piece_bpe_32k.model"), packing.pack_documents(empty, f"{path}/byte_bpe_50k.json"),
        quality.score_quality(empty, spark.createDataFrame([], "doc_id long, quality int")),
    ):
        assert result.collect() == []
