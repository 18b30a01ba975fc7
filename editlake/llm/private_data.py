"""Find personal data in texts by votes of simple labelers whose reliability is estimated, not given.

Strict patterns find e-mail and IP addresses, card and phone numbers. Looser ones add candidates: keys and passwords,
phone numbers without a country code, spelt-out addresses, and numbers that fail a check. Five labelers look at
each candidate and vote for or against it, or abstain: its shape, its check digits or parts, word lists, the words before
it, and what it touches. Expectation-maximisation estimates from the votes alone how reliable each labeler is
and how likely each candidate is personal. These likelihoods train a logistic classifier, which also
sees the kind and the company of a candidate and decides about all that the strict patterns don't settle.

Everything runs on built-in functions. Models are fitted on counts of equal candidates, whose number is bounded by the
number of labelers and kinds, not by the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from editlake.session import checkpoint_root

#: Each kind of personal data in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
#: Possessive forms and look-behinds keep the first match at the same place and make long runs of letters cheap.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![A-Za-z0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{16,}+",
}
#: Every candidate holds one of these, and most texts none.
WORTH_A_LOOK = r"[0-9@]|[\[(]at[\])]"
#: Words before a candidate that speak for its kind.
CUES = {
    "email": "mail|contact|write to|reach",
    "ip": r"\bip\b|address|host|server|login",
    "card": "card|visa|mastercard|amex|credit|payment",
    "phone": r"phone|\btel\b|call|mobile|fax|whatsapp",
    "secret": "token|passwor[dt]|passwd|secret|api.?key|access.?key|credential|bearer",
}
#: Words before a candidate that speak against any kind.
DOUBTS = r"version|invoice|isbn|issn|order|commit|checksum|\bsha[0-9]*\b|\bmd5\b|uuid|serial|article|\bpage\b"
#: Endings of common mail domains, and prefixes of common access keys.
KNOWN = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "phone": r"^\+(1|33|34|44|49)\b",
    "card": "^[3-6]",
    "secret": "^(AKIA|ASIA|ghp_|xoxb|sk_live_)",
}
LABELERS = ("shape", "check", "known", "words_before", "borders")
CONTEXT_CHARS = 40
EM_ROUNDS, TRAINING_ROUNDS, STEP = 10, 200, 0.5
#: Before any data, a labeler is held to vote for four in five personal candidates and one in five others; this counts
#: as much as a tenth of all candidates.
PRIOR, PRIOR_SHARE = {"right": 0.8, "wrong": 0.2}, 0.1


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches of ``pattern``, each with the length and the end of the text since the one before."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    return F.transform(
        F.filter(found, lambda m, i: m["hit"].isNotNull() | (i > 0)),
        lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.lit(strict).alias("strict"),
            i.alias("at"),
            F.length(m["gap"]).alias("skipped"),
            F.right(m["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(m["gap"], F.lit(1)).alias("first"),
            m["hit"].alias("hit"),
        ),
    )


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _is(kind: str) -> Column:
    return F.col("kind") == KINDS.index(kind)


def _by_kind(patterns: dict[str, str], text: Column) -> Column:
    """Whether the pattern of the candidate's kind is found in ``text``; null for kinds without one."""
    result = F.lit(None).cast("boolean")
    for kind, pattern in patterns.items():
        result = F.when(_is(kind), text.rlike(pattern)).otherwise(result)
    return result


def find_candidates(documents: DataFrame) -> DataFrame:
    """Candidate spans with the votes of all labelers; a document without any has one row without ``kind``.

    Returns ``row`` (a number for each row of ``documents``), ``doc_id``, ``kind`` (its place in ``KINDS``), ``start`` and ``end`` in code
    points, ``base`` (found by a strict pattern and valid) and a boolean or null for each of ``LABELERS``.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_matches(text, k, p, True) for k, p in STRICT.items()] + [_matches(text, k, p, False) for k, p in LOOSE.items()]
    hits = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.when(text.rlike(WORTH_A_LOOK), F.flatten(F.array(*found))).alias("m"))
    hits = hits.select("row", "doc_id", F.explode_outer("m").alias("m")).select("row", "doc_id", "m.*").repartition("row")

    own = Window.partitionBy("row", "kind", "strict").orderBy("at")
    end = F.sum(F.col("skipped") + F.coalesce(F.length("hit"), F.lit(0))).over(own)
    placed = hits.withColumn("end", end).withColumn("after", F.lead("first").over(own)).where("hit is not null or kind is null")
    placed = placed.withColumn("start", F.col("end") - F.length("hit"))

    digits = F.regexp_replace("hit", "[^0-9]+", "")
    n_digits = F.length(digits)
    valid = (
        F.when(_is("ip"), F.forall(F.split("hit", r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3) & (F.right(part, F.lit(3)).try_cast("int") <= 255)))
        .when(_is("card"), F.when(n_digits.between(13, 19), _luhn(digits)).otherwise(False))
        .when(_is("phone"), n_digits.between(9, 15))
        .when(_is("secret"), n_digits.between(2, F.length("hit") - 1))
        .otherwise(True)
    )
    before = F.lower("before")
    doubt = before.rlike(rf"({DOUBTS})[^a-z]*$")
    known = _by_kind(KNOWN, F.col("hit"))
    shape = F.when(F.col("strict"), True).when(_is("secret"), F.col("hit").rlike("^([0-9a-f]+|[0-9A-Z]+)$"))
    votes = {
        "shape": shape,
        "check": valid,
        "known": F.when(known, True),
        "words_before": F.when(doubt, False).when(_by_kind(CUES, before), True),
        "borders": ~(F.right("before", F.lit(1)).rlike(r"[\w/#]") | F.coalesce("after", F.lit("")).rlike(r"[\w/]")),
    }
    judged = placed.select("row", "doc_id", "kind", "start", "end", (F.col("strict") & valid).alias("base"), n_digits.alias("n_digits"), *[v.alias(name) for name, v in votes.items()])
    # what fails its check is a candidate only after a word that speaks for it; what overlaps a base span or an earlier candidate is none
    worth = F.col("check") | (F.col("words_before") & ~_is("secret") & F.col("n_digits").between(7, 19))
    judged = judged.withColumn("worth", F.coalesce(worth, F.lit(False)))
    by_place = Window.partitionBy("row").orderBy("start", F.desc("base"), "kind")
    earlier, later = by_place.rowsBetween(Window.unboundedPreceding, -1), by_place.rowsBetween(1, Window.unboundedFollowing)
    overlaps = F.coalesce(F.max(F.when(F.col("worth"), F.col("end"))).over(earlier) > F.col("start"), F.lit(False)) | F.coalesce(
        F.min(F.when(F.col("base"), F.col("start"))).over(later) < F.col("end"), F.lit(False)
    )
    keep = F.col("base") | (F.col("worth") & ~overlaps)
    # a document whose candidates all go keeps its row
    kept = judged.withColumn("keep", F.coalesce(keep, F.lit(False))).withColumn("n_kept", F.count_if("keep").over(Window.partitionBy("row")))
    kept = kept.withColumn("nth", F.row_number().over(by_place)).where("keep or (n_kept = 0 and nth = 1)")
    return kept.select("row", "doc_id", *[F.when(F.col("keep"), F.col(c)).alias(c) for c in ("kind", "start", "end", "base", *LABELERS)])


def _votes() -> Column:
    """All votes as 1, -1 or 0."""
    return F.array(*[F.when(F.col(name), 1.0).when(~F.col(name), -1.0).otherwise(0.0) for name in LABELERS])


def _likely(votes: Column, believed: Column) -> Column:
    """How likely a candidate with these votes is personal, for labelers as reliable as ``believed``."""
    right, wrong, personal = believed["right"], believed["wrong"], believed["personal"]
    odds = F.log(personal / (1 - personal))
    for i in range(len(LABELERS)):
        for_it, against_it = F.log(right[i] / wrong[i]), F.log((1 - right[i]) / (1 - wrong[i]))
        odds = odds + F.when(votes[i] > 0, for_it).when(votes[i] < 0, against_it).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def _fit(patterns: DataFrame, row: Column, rounds: int, start: Column, step: Callable[[Column], Column]) -> Column:
    """What ``step`` makes of ``start`` in ``rounds`` rounds over ``rows``, the list of all ``patterns``, as a literal."""
    fitted = patterns.agg(F.array_sort(F.collect_list(row)).alias("rows")).select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, lambda state, _: step(state)).alias("fitted"))
    return F.from_json(F.lit(fitted.select(F.to_json(F.struct("fitted"))).first()[0]), fitted.schema)["fitted"]


def estimate_reliability(patterns: DataFrame) -> Column:
    """The share of ``personal`` candidates, and how often each labeler votes for such (``right``) and for others (``wrong``).

    ``patterns`` has the votes, and ``n``, the number of candidates with them.
    """

    def total(weight: Callable[[Column], Column]) -> Column:
        return F.aggregate("rows", F.lit(0.0), lambda so_far, row: so_far + weight(row))

    def step(believed: Column) -> Column:
        sides = {"right": lambda row: row["n"] * _likely(row["votes"], believed), "wrong": lambda row: row["n"] * (1 - _likely(row["votes"], believed))}
        n = total(lambda row: row["n"])
        held = 1 + PRIOR_SHARE * n

        def share(side: str, at: int) -> Column:
            given = total(lambda row: F.when(row["votes"][at] != 0, sides[side](row)).otherwise(0.0))
            in_favour = total(lambda row: F.when(row["votes"][at] > 0, sides[side](row)).otherwise(0.0))
            return (in_favour + PRIOR[side] * held) / (given + held)

        shares = [F.array(*[share(side, at) for at in range(len(LABELERS))]).alias(side) for side in sides]
        return F.struct(((total(sides["right"]) + held / 2) / (n + held)).alias("personal"), *shares)

    start = F.struct(F.lit(0.5).alias("personal"), *[F.array(*[F.lit(p)] * len(LABELERS)).alias(side) for side, p in PRIOR.items()])
    return _fit(patterns, F.struct(_votes().alias("votes"), F.col("n").cast("double").alias("n")), EM_ROUNDS, start, step)


def _features() -> Column:
    """What the classifier sees: the kind, the votes, and whether the document has a base span."""
    return F.concat(F.array(*[_is(kind).cast("double") for kind in KINDS], F.col("company").cast("double")), _votes())


def _score(features: Column, weights: Column) -> Column:
    margin = F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda total, v: total + v)
    return 1 / (1 + F.exp(-margin))


def train_classifier(patterns: DataFrame) -> Column:
    """Weights of a logistic classifier of candidates, by gradient steps.

    ``patterns`` has ``kind``, ``company``, the votes, ``n`` and ``p``, the likelihood to learn.
    """

    def step(weights: Column) -> Column:
        errors = F.transform("rows", lambda row: F.struct(row["x"].alias("x"), (row["share"] * (row["p"] - _score(row["x"], weights))).alias("error")))
        return F.aggregate(errors, weights, lambda moved, row: F.zip_with(moved, row["x"], lambda w, x: w + STEP * row["error"] * x))

    n = patterns.agg(F.sum("n")).first()[0]
    row = F.struct(_features().alias("x"), "p", (F.col("n") / n).alias("share"))
    return _fit(patterns, row, TRAINING_ROUNDS, F.array(*[F.lit(0.0)] * (len(KINDS) + 1 + len(LABELERS))), step)


def find_private_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row of ``documents``: ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``base``, by kind in the order of ``KINDS``, then start. Base spans are what the strict patterns find from left to right and
    their checks accept; they are always kept. The classifier adds others that overlap none of them. A null or empty text has no spans.
    """
    checkpoint_root(documents.sparkSession)
    candidates = find_candidates(documents).checkpoint()
    company = F.coalesce(F.max(F.col("base")).over(Window.partitionBy("row")), F.lit(False))
    candidates = candidates.withColumn("company", company)
    patterns = candidates.where("kind is not null").groupBy("kind", "company", *LABELERS).agg(F.count("*").alias("n")).repartition(1).checkpoint()
    wanted = F.col("base")
    if not patterns.isEmpty():
        learnt = patterns.withColumn("p", _likely(_votes(), estimate_reliability(patterns)))
        wanted = wanted | (_score(_features(), train_classifier(learnt)) >= 0.5)
    span = F.struct("kind", "start", "end", "base")
    return candidates.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.when(wanted, span))).alias("spans")).drop("row")


def span_digests(found: DataFrame) -> DataFrame:
    """The result of ``find_private_data`` as counts and text: ``n_<kind>`` and ``base_sha256`` of base spans, and ``spans``, all of them.

    A span is written as kind:start:end; spans are joined by commas.
    """

    def listed(spans: Column) -> Column:
        names = F.array(*[F.lit(kind) for kind in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, at))).cast("long").alias(f"n_{kind}") for at, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
