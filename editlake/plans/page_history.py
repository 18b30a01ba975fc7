"""How single articles and editors went on over time: chains of reverts, feuds, repairs, sessions and fastest spans.

A busy article or editor can hold a large share of all edits. Their edits are therefore split by time: each task gets
one hour of one of them, and only one small row per hour is put in order over the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editlake.operators.dedupe import dedupe_latest
from editlake.session import checkpoint_root

#: As many edits of an average kind are added to each kind when its risk is learnt.
RISK_PRIOR = 5
EDIT_ORDER = ("event_timestamp", "revision_id", "event_id")


def _by_hour():
    return Window.partitionBy("page").orderBy("hour")


def _within_hour():
    return Window.partitionBy("page", "hour").orderBy(*EDIT_ORDER)


def _article_edits(edits: DataFrame) -> DataFrame:
    """The latest row per event of articles; ``page`` is a key that is never null, even for a null title.

    The rows are read several times, so they are reduced once and written to the checkpoint folder.
    """
    checkpoint_root(edits.sparkSession)
    return (dedupe_latest(edits).filter((F.col("namespace") == 0) & F.col("event_timestamp").isNotNull())
            .select(F.struct("title").alias("page"), *EDIT_ORDER, "user", "byte_delta").checkpoint())


def _undoes(delta: Column, before: Column) -> Column:
    return F.coalesce((delta != 0) & (F.try_add(delta, before) == 0), F.lit(False))


def _with_neighbours(rows: DataFrame, *fields: str) -> DataFrame:
    """Add ``before`` and ``after``: ``fields`` of the edits directly before and after on the same ``page``, or null.

    ``page`` is what an edit belongs to, an article or an editor.
    """
    rows, value = rows.withColumn("hour", F.date_trunc("hour", "event_timestamp")), F.struct(*fields)
    place = F.struct(*EDIT_ORDER)
    hours = rows.groupBy("page", "hour").agg(F.min_by(value, place).alias("first"), F.max_by(value, place).alias("last"))
    hours = hours.select("page", "hour", F.lag("last").over(_by_hour()).alias("hour_before"), F.lead("first").over(_by_hour()).alias("hour_after"))
    return (rows.join(hours, ["page", "hour"])
            .withColumn("before", F.coalesce(F.lag(value).over(_within_hour()), "hour_before"))
            .withColumn("after", F.coalesce(F.lead(value).over(_within_hour()), "hour_after"))
            .drop("hour_before", "hour_after"))


def _number_runs(rows: DataFrame, starts: Column, name: str) -> DataFrame:
    """Number the runs of edits of each page: 1, 2, ... in time order. A run begins where ``starts`` is true."""
    rows = rows.withColumn("_starts", starts.cast("int"))
    begun = F.sum("_runs").over(_by_hour().rowsBetween(Window.unboundedPreceding, -1))
    hours = (rows.groupBy("page", "hour").agg(F.sum("_starts").alias("_runs"))
             .select("page", "hour", F.coalesce(begun, F.lit(0)).alias("_begun")))
    so_far = F.sum("_starts").over(_within_hour().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(hours, ["page", "hour"]).withColumn(name, F.col("_begun") + so_far).drop("_starts", "_begun")


def page_revert_chains(edits: DataFrame) -> DataFrame:
    """Runs of consecutive edits of an article, each of which undoes the size change of the one before.

    Per chain: ``title``, ``chain_no`` (1, 2, ... in time order), ``edits``, ``editors``, ``bytes`` (the size
    that goes back and forth), ``started_at`` and ``ended_at``. Edits without a size or with an unchanged
    size are in no chain.
    """
    delta = F.col("byte_delta")
    rows = (_with_neighbours(_article_edits(edits), "byte_delta")
            .withColumn("undoes", _undoes(delta, F.col("before.byte_delta")))
            .withColumn("undone", _undoes(F.col("after.byte_delta"), delta))
            .filter("undoes or undone"))
    rows = _number_runs(rows, ~F.col("undoes"), "chain_no")
    return (rows
            .groupBy("page", "chain_no")
            .agg(F.count(F.lit(1)).alias("edits"), F.count_distinct("user").alias("editors"),
                 F.max(F.abs(delta)).alias("bytes"), F.min("event_timestamp").alias("started_at"),
                 F.max("event_timestamp").alias("ended_at"))
            .select("page.title", "chain_no", "edits", "editors", "bytes", "started_at", "ended_at"))


def article_velocity(edits: DataFrame, hours: int = 24, min_edits: int = 3) -> DataFrame:
    """When each article with at least ``min_edits`` edits was edited fastest.

    A span starts at an edit and lasts ``hours``, its end excluded. Per article: ``title``, ``total_edits``,
    and of the span with most edits (the earliest of equals) ``peak_start``, ``peak_edits``, ``peak_editors``
    and ``peak_churn`` (bytes added and removed).
    """
    span = hours * 3_600_000_000
    rows = _article_edits(edits).withColumn("at", F.unix_micros("event_timestamp"))
    rows = rows.withColumn("block", F.col("at") - F.pmod("at", F.lit(span)))
    # a span that starts in one block ends in the next one at the latest
    ahead = Window.partitionBy("page", "block").orderBy("at").rangeBetween(0, span - 1)
    opened = (rows.select("page", "at", F.explode(F.array("block", F.col("block") - span)).alias("block"))
              .withColumn("in_span", F.count(F.lit(1)).over(ahead))
              .filter(F.col("at") < F.col("block") + span))
    peaks = (opened.groupBy("page")
             .agg(F.count(F.lit(1)).alias("total_edits"),
                  F.max(F.struct("in_span", (-F.col("at")).alias("earliest"))).alias("peak"))
             .filter(F.col("total_edits") >= min_edits)
             .select("page", "total_edits", F.col("peak.in_span").alias("peak_edits"),
                     (-F.col("peak.earliest")).alias("start")))
    first = F.col("start") - F.pmod("start", F.lit(span))
    peaks = peaks.withColumn("block", F.explode(F.array(first, first + span)))
    inside = (F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + span)
    return (rows.join(peaks, ["page", "block"]).filter(inside)
            .groupBy("page", "total_edits", "start", "peak_edits")
            .agg(F.count_distinct("user").alias("peak_editors"),
                 F.sum(F.abs(F.coalesce("byte_delta", F.lit(0)))).alias("peak_churn"))
            .select("page.title", "total_edits", F.timestamp_micros("start").alias("peak_start"), "peak_edits",
                    "peak_editors", "peak_churn"))


def editor_conflicts(edits: DataFrame) -> DataFrame:
    """Pairs of editors who undo each other's article edits.

    An undo counts when it directly follows the undone edit and both have different, known editors. Per pair, named in order:
    ``editor_a``, ``editor_b``, ``a_undid_b``, ``b_undid_a``, ``articles`` with such an undo, and ``first_at`` and ``last_at``, the times of
    the first and last one.
    """
    by, of = F.col("user"), F.col("before.user")
    undone = (_with_neighbours(_article_edits(edits), "byte_delta", "user")
              .filter(_undoes(F.col("byte_delta"), F.col("before.byte_delta")) & (by != of))
              .select("page", "event_timestamp", F.least(by, of).alias("editor_a"), F.greatest(by, of).alias("editor_b"), (by < of).alias("by_a")))
    return (undone.groupBy("editor_a", "editor_b")
            .agg(F.count_if("by_a").alias("a_undid_b"), F.count_if(~F.col("by_a")).alias("b_undid_a"),
                 F.count_distinct("page").alias("articles"), F.min("event_timestamp").alias("first_at"),
                 F.max("event_timestamp").alias("last_at")))


def editor_sessions(edits: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Working sessions of registered editors: edits with at most ``gap_minutes`` between one and the next.

    Per session: ``user``, ``started_at`` and ``ended_at`` (its first and last edit), ``edits``, ``pages`` and ``bytes_touched``.
    """
    checkpoint_root(edits.sparkSession)
    rows = (dedupe_latest(edits).filter(F.col("user").isNotNull() & ~F.col("user_is_anon") & F.col("event_timestamp").isNotNull())
            .select(F.struct("user").alias("page"), *EDIT_ORDER, "title", "byte_delta").checkpoint())
    rows = _with_neighbours(rows, "event_timestamp")
    pause = F.unix_micros("event_timestamp") - F.unix_micros("before.event_timestamp")
    rows = _number_runs(rows, F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)), "session")
    return (rows.groupBy("page", "session")
            .agg(F.min("event_timestamp").alias("started_at"), F.max("event_timestamp").alias("ended_at"),
                 F.count(F.lit(1)).alias("edits"), F.count_distinct("title").alias("pages"),
                 F.sum(F.abs(F.coalesce("byte_delta", F.lit(0)))).alias("bytes_touched"))
            .select("page.user", "started_at", "ended_at", "edits", "pages", "bytes_touched"))


def deletion_repairs(edits: DataFrame, min_bytes: int = 500) -> DataFrame:
    """Deletions of more than ``min_bytes``, and the first later edit of the page that puts back as much.

    Per deletion: ``event_id``, ``title``, ``user``, ``byte_delta``, ``deleted_at``, ``repaired_at``, ``repaired_by`` and ``minutes_open``, the whole minutes
    in between; the last three are null while nobody has repaired it. A repair has the same size as its deletion, so the edits of a busy
    page are split by size.
    """
    delta = F.col("byte_delta")
    loss = F.when(delta > 0, -delta).otherwise(delta)
    rows = dedupe_latest(edits).filter((loss < -min_bytes) & F.col("event_timestamp").isNotNull())
    # from the latest edit to the earliest, so that the nearest repair is the last one seen
    back = Window.partitionBy("title", "_loss").orderBy(*[F.col(c).desc_nulls_last() for c in EDIT_ORDER])
    repair = F.last(F.when(delta > 0, F.struct("event_timestamp", "user")), ignorenulls=True)
    rows = (rows.withColumn("_loss", loss)
            .withColumn("repair", repair.over(back.rowsBetween(Window.unboundedPreceding, -1))).filter(delta < 0))
    minutes = F.floor((F.unix_micros("repair.event_timestamp") - F.unix_micros("event_timestamp")) / 60_000_000)
    return rows.select("event_id", "title", "user", "byte_delta", F.col("event_timestamp").alias("deleted_at"),
                       F.col("repair.event_timestamp").alias("repaired_at"), F.col("repair.user").alias("repaired_by"),
                       minutes.alias("minutes_open"))


def revert_risk(edits: DataFrame, cutoff=None, days: int = 7) -> DataFrame:
    """How likely each article edit since ``cutoff`` is to be undone by the next one, learnt from the edits before it.

    By default ``cutoff`` is ``days`` before the latest edit. Edits are told apart by whether they undo the one before, by size,
    direction, and how often edits of the page undid others until then. The risk is how many such edits were undone
    before ``cutoff``; for rare sorts it leans on those alike in the first two points. Per edit: ``event_id``, ``title``,
    ``event_timestamp``, ``undone`` and ``risk``, which rests on nothing later than the edit.
    """
    rows, delta = _with_neighbours(_article_edits(edits), "byte_delta", "event_timestamp"), F.col("byte_delta")
    rows = rows.withColumn("undoes", _undoes(delta, F.col("before.byte_delta"))).withColumn("undone", _undoes(F.col("after.byte_delta"), delta))
    rows = _number_runs(_number_runs(rows, F.lit(True), "place"), F.col("undoes"), "undos")
    earlier, undos = F.col("place") - 1, F.col("undos") - F.col("undoes").cast("int")
    size = F.abs(F.coalesce(delta, F.lit(0)).cast("double"))
    rows = rows.select("event_id", "page.title", "event_timestamp", "undone", "after", "undoes",
                       F.least(F.floor(F.log2(size + 1)), F.lit(12)).alias("size"), F.signum(F.coalesce(delta, F.lit(0))).alias("direction"),
                       F.when(earlier == 0, -1).when(undos == 0, 0).otherwise(1 + F.least(F.floor(3 * undos / earlier), F.lit(2))).alias("history"))
    if cutoff is None:
        cutoff = rows.agg(F.max("event_timestamp") - F.make_dt_interval(days=F.lit(days))).first()[0]
    alike, sort = ["undoes", "size"], ["undoes", "size", "direction", "history"]
    known = rows.filter(F.col("event_timestamp") < F.lit(cutoff)).withColumn("hit", F.col("undone") & (F.col("after.event_timestamp") < F.lit(cutoff)))
    sorts = known.groupBy(*sort).agg(F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits")).checkpoint()

    def rate(hits: str, n: str, otherwise: Column) -> Column:
        return (F.coalesce(hits, F.lit(0)) + RISK_PRIOR * otherwise) / (F.coalesce(n, F.lit(0)) + RISK_PRIOR)

    hits, n = sorts.agg(F.coalesce(F.sum("hits"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    broad = sorts.groupBy(*alike).agg(F.sum("n").alias("broad_n"), F.sum("hits").alias("broad_hits"))
    risk = rate("hits", "n", rate("broad_hits", "broad_n", F.lit((hits + 1) / (n + 2))))
    # a few hundred sorts of edits at most
    return (rows.filter(F.col("event_timestamp") >= F.lit(cutoff)).join(F.broadcast(sorts), sort, "left").join(F.broadcast(broad), alike, "left")
            .select("event_id", "title", "event_timestamp", "undone", risk.alias("risk")))
