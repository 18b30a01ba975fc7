"""Reports over the human, bot and dead-letter tables.

Each report is a lazy ``DataFrame -> DataFrame`` function.  Counts, sums and
distinct counts are grouped aggregates (partial aggregation map-side, so hot
keys are pre-combined before the shuffle).  Windows without a partition key
are only applied to already-aggregated frames whose size is bounded by the
number of groups (hours, namespaces, error texts), never to raw rows.
Top-k cuts use ``orderBy().limit()``, which Spark runs as a distributed
top-k.  Ties are broken on a stated key so every result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from editlake.functions.labels import (DEFAULT_PROJECT_LABEL, namespace_label, quartile_label,
                                       risk_level, war_status)
from editlake.functions.numeric import percent, ratio, round_half_away
from editlake.functions.text import is_blank
from editlake.operators.ranking import global_ranked, ntile_of, top_ranked

#: Precision (log2 of the sketch size) of approximate distinct counts:
#: about 0.3% relative standard error, exact for small counts.
HLL_LG_K = 17


def _distinct(col: Column, approx: bool) -> Column:
    """Distinct non-null values: exact, or from an HLL sketch when ``approx``."""
    if not approx:
        return F.count_distinct(col)
    # sketches skip empty strings, so hashes of the values are counted
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), HLL_LG_K))


def _whole_frame() -> Window:
    # Used only on aggregated frames (one row per group of a small key).
    return Window.partitionBy()


# --------------------------------------------------------------------- health

def load_health(human: DataFrame, bots: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Rows, first and last load time and days loaded of each table, even an empty one."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("total_rows"),
            F.max("ingested_at").alias("last_ingested"),
            F.min("ingested_at").alias("first_ingested"),
            F.count_distinct(F.to_date("ingested_at")).alias("days_loaded"),
        )
    return (one(human, "human_edits").unionByName(one(bots, "bot_edits"))
            .unionByName(one(dead_letters, "dead_letters")))


def hourly_ingestion(edits: DataFrame, limit: int | None = 48, digits: int = 2,
                     with_bytes: bool = True) -> DataFrame:
    """Volume and edit mix per load window, newest windows first."""
    aggs = [
        F.count(F.lit(1)).alias("events_ingested"),
        F.count_if(F.col("user_is_anon") == F.lit(True)).alias("anon_edits"),
        F.count_if(F.col("user_is_anon") == F.lit(False)).alias("registered_edits"),
        F.count_if(F.col("is_minor") == F.lit(True)).alias("minor_edits"),
        round_half_away(F.avg("byte_delta"), digits).alias("avg_byte_delta"),
    ]
    if with_bytes:
        aggs.append(F.sum(F.abs("byte_delta")).alias("total_bytes_changed"))
    out = (edits.filter(F.col("window_start").isNotNull())
           .groupBy("window_start").agg(*aggs)
           .orderBy(F.col("window_start").desc()))
    return out if limit is None else out.limit(limit)


def hourly_ingestion_brief(edits: DataFrame) -> DataFrame:
    return hourly_ingestion(edits, limit=24, digits=1, with_bytes=False)


# ------------------------------------------------------------------- editors

def editor_activity(edits: DataFrame) -> DataFrame:
    """Per registered editor: edits, distinct articles, net bytes and edit sizes."""
    d = F.col("byte_delta")
    return (edits.filter(F.col("user").isNotNull() & (F.col("user_is_anon") == F.lit(False)))
            .groupBy("user")
            .agg(F.count(F.lit(1)).alias("total_edits"),
                 F.count_distinct("title").alias("unique_articles"),
                 F.sum(d).alias("net_bytes_contributed"),
                 F.count_if(F.col("is_minor") == F.lit(True)).alias("minor_edits"),
                 F.count_if(d < -1000).alias("large_deletions"),
                 F.count_if(d > 1000).alias("large_additions")))


def editor_order() -> list[Column]:
    """Most edits first, then user name by code point."""
    return [F.col("total_edits").desc(), F.col("user").asc()]


def editor_segments(edits: DataFrame, limit: int | None = 50) -> DataFrame:
    """Registered editors ranked by edits, with their activity quartile."""
    return segment_editors(editor_activity(edits), limit)


def segment_editors(editors: DataFrame, limit: int | None = 50) -> DataFrame:
    """Rank the rows of ``editor_activity``, in order of rank.

    Quartiles are taken over all editors; the rank cut comes after.  ``editors`` is read twice with a ``limit``.
    """
    if limit is None:
        ranked = global_ranked(editors, editor_order())
        n_editors = ranked.count()
    else:
        # The editor count is one number, computed once and used as a literal
        # (a scalar subquery would be planned once for each use).
        n_editors = editors.count()
        ranked = top_ranked(editors, editor_order(), limit)
    out = ranked.withColumn("editor_segment", quartile_label(ntile_of(F.col("rank"), F.lit(n_editors))))
    out = out.select("rank", "user", "total_edits", "unique_articles", "net_bytes_contributed",
                     "minor_edits", "large_deletions", "large_additions", "editor_segment")
    return out if limit is None else out.orderBy("rank")


def editor_segments_brief(edits: DataFrame, limit: int = 20) -> DataFrame:
    full = editor_segments(edits, limit=limit)
    return full.select("rank", "user", "total_edits", "unique_articles",
                       F.col("net_bytes_contributed").alias("net_bytes"), "minor_edits",
                       F.col("editor_segment").alias("segment"))


# ------------------------------------------------------------------ articles

def article_scores(edits: DataFrame, min_edits: int = 3) -> DataFrame:
    """Edit-war figures of every namespace-0 title with at least ``min_edits`` rows."""
    d = F.col("byte_delta")
    g = (edits.filter(F.col("namespace") == 0)
         .groupBy("title")
         .agg(F.count(F.lit(1)).alias("total_edits"),
              F.count_distinct("user").alias("unique_editors"),
              F.sum(F.abs(d)).alias("total_churn"),
              F.count_if(d < 0).alias("reverts_approx"),
              F.sum(d + 1).alias("_growth"))
         .filter(F.col("total_edits") >= min_edits))
    per_editor = ratio(F.col("total_edits"), F.col("unique_editors"))
    score = round_half_away(F.try_divide(per_editor * F.col("total_churn").cast("double"),
                                         F.col("_growth").cast("double")), 2)
    return g.withColumn("edit_war_score", score) \
        .withColumn("article_status", war_status(F.col("edit_war_score"), F.col("unique_editors"))) \
        .drop("_growth")


def edit_wars(edits: DataFrame, min_edits: int = 3, limit: int | None = 25) -> DataFrame:
    """Articles scored for edit-war risk, highest score first (nulls last)."""
    out = article_scores(edits, min_edits).orderBy(
        F.col("edit_war_score").desc_nulls_last(), F.col("title").asc())
    out = out if limit is None else out.limit(limit)
    return out.select("title", "total_edits", "unique_editors", "total_churn", "reverts_approx",
                      "edit_war_score", "article_status")


def top_articles(edits: DataFrame, limit: int | None = 20) -> DataFrame:
    """Most edited namespace-0 titles with editors, churn and edit directions."""
    d = F.col("byte_delta")
    out = (edits.filter(F.col("namespace") == 0)
           .groupBy("title")
           .agg(F.count(F.lit(1)).alias("total_edits"),
                F.count_distinct("user").alias("unique_editors"),
                F.sum(F.abs(d)).alias("total_churn"),
                round_half_away(F.avg(d), 1).alias("avg_byte_delta"),
                F.count_if(d < 0).alias("deletion_edits"),
                F.count_if(d > 0).alias("addition_edits"))
           .orderBy(F.col("total_edits").desc(), F.col("title").asc()))
    return out if limit is None else out.limit(limit)


# ----------------------------------------------------------------- vandalism

def risk_score(null_comment_blank: bool = False) -> Column:
    """Sum of the four vandalism signals; a null condition adds nothing."""
    d = F.col("byte_delta")
    blank = is_blank(F.col("comment"))
    if null_comment_blank:
        blank = F.col("comment").isNull() | blank
    return (F.when(d < -5000, 3).otherwise(0)
            + F.when((F.col("is_minor") == F.lit(True)) & (d < -1000), 2).otherwise(0)
            + F.when(F.col("user_is_anon") == F.lit(True), 2).otherwise(0)
            + F.when(blank, 1).otherwise(0)).cast("bigint")


def scored_deletions(edits: DataFrame, min_score: int = 2, null_comment_blank: bool = False) -> DataFrame:
    """Rows deleting over 500 bytes that score at least ``min_score``."""
    return (edits.filter(F.col("byte_delta") < -500)
            .withColumn("risk_score", risk_score(null_comment_blank))
            .filter(F.col("risk_score") >= min_score)
            .withColumn("risk_level", risk_level(F.col("risk_score"))))


def risk_order() -> list[Column]:
    return [F.col("risk_score").desc(), F.col("byte_delta").asc(), F.col("event_id").asc_nulls_last()]
RISK_COLUMNS = ["event_id", "title", "user", "user_is_anon", "byte_delta", "comment",
                "event_timestamp", "risk_score", "risk_level"]


def vandalism_risk(edits: DataFrame, min_score: int = 2, limit: int | None = 50) -> DataFrame:
    """Riskiest large deletions, scored on four signals."""
    out = scored_deletions(edits, min_score).orderBy(*risk_order())
    out = out if limit is None else out.limit(limit)
    return out.select(*RISK_COLUMNS)


def vandalism_risk_brief(edits: DataFrame, min_score: int = 2, limit: int = 20) -> DataFrame:
    """Twenty riskiest deletions; a missing comment also counts as blank."""
    out = scored_deletions(edits, min_score, null_comment_blank=True).orderBy(*risk_order()).limit(limit)
    return out.select(*RISK_COLUMNS[1:])


# ------------------------------------------------------------ bot vs human

def bot_vs_human(human: DataFrame, bots: DataFrame, ratio_digits: int = 2,
                 approx: bool = False) -> DataFrame:
    """The same volume, editor, article, size and minor-edit measures for both populations."""
    def one(df: DataFrame, label: str) -> DataFrame:
        g = df.agg(_distinct(F.col("user"), approx).alias("total_editors"),
                   F.count(F.lit(1)).alias("total_edits"),
                   _distinct(F.col("title"), approx).alias("total_articles_touched"),
                   F.avg("byte_delta").alias("_avg"),
                   F.count_if(F.col("is_minor") == F.lit(True)).alias("total_minor_edits"))
        return g.select(
            F.lit(label).alias("editor_type"),
            F.col("total_editors").cast("bigint").alias("total_editors"),
            "total_edits",
            ratio(F.col("total_edits"), F.col("total_editors"), ratio_digits).alias("avg_edits_per_editor"),
            F.col("total_articles_touched").cast("bigint").alias("total_articles_touched"),
            round_half_away(F.col("_avg"), 2).alias("avg_byte_delta"),
            "total_minor_edits",
            percent(F.col("total_minor_edits"), F.col("total_edits"), ratio_digits).alias("minor_edit_pct"))
    return one(human, "Human").unionByName(one(bots, "Bot"))


def bot_vs_human_brief(human: DataFrame, bots: DataFrame) -> DataFrame:
    return bot_vs_human(human, bots, ratio_digits=1)


def daily_bot_share(human: DataFrame, bots: DataFrame) -> DataFrame:
    """Human and bot edits per event date and the bot share of each day."""
    def tagged(df: DataFrame, is_bot: bool) -> DataFrame:
        return (df.filter(F.col("event_timestamp").isNotNull())
                .select(F.to_date("event_timestamp").alias("event_date"),
                        F.lit(0 if is_bot else 1).alias("_h"), F.lit(1 if is_bot else 0).alias("_b")))
    g = (tagged(human, False).unionByName(tagged(bots, True))
         .groupBy("event_date")
         .agg(F.sum("_h").cast("bigint").alias("human_edits"), F.sum("_b").cast("bigint").alias("bot_edits")))
    return g.withColumn("bot_pct", percent(F.col("bot_edits"), F.col("human_edits") + F.col("bot_edits"), 2)) \
        .orderBy("event_date")


# --------------------------------------------------------------- namespaces

def namespace_breakdown(edits: DataFrame, project_label: str = DEFAULT_PROJECT_LABEL,
                        approx: bool = False) -> DataFrame:
    """Edits, editors, pages, mean change and share per namespace (null its own row)."""
    g = (edits.groupBy("namespace")
         .agg(F.count(F.lit(1)).alias("total_edits"),
              _distinct(F.col("user"), approx).cast("bigint").alias("unique_editors"),
              _distinct(F.col("title"), approx).cast("bigint").alias("unique_pages"),
              round_half_away(F.avg("byte_delta"), 2).alias("avg_byte_delta")))
    total = F.sum("total_edits").over(_whole_frame())
    return (g.select("namespace", namespace_label(F.col("namespace"), project_label).alias("namespace_name"),
                     "total_edits", "unique_editors", "unique_pages", "avg_byte_delta",
                     percent(F.col("total_edits"), total, 2).alias("pct_of_total"))
            .orderBy(F.col("total_edits").desc(), F.col("namespace").asc_nulls_first()))


def namespace_breakdown_brief(edits: DataFrame, project_label: str = DEFAULT_PROJECT_LABEL) -> DataFrame:
    g = (edits.groupBy("namespace")
         .agg(F.count(F.lit(1)).alias("total_edits"),
              F.count_distinct("user").alias("unique_editors")))
    total = F.sum("total_edits").over(_whole_frame())
    return (g.select("namespace", namespace_label(F.col("namespace"), project_label, brief=True)
                     .alias("namespace_name"),
                     "total_edits", "unique_editors",
                     percent(F.col("total_edits"), total, 2).alias("pct_of_total"))
            .orderBy(F.col("total_edits").desc(), F.col("namespace").asc_nulls_first()))


# ------------------------------------------------------------ duplicates

def dedup_audit(human: DataFrame, bots: DataFrame) -> DataFrame:
    """Per table: id groups, distinct ids, largest group, ids loaded more than once."""
    def one(df: DataFrame, name: str) -> DataFrame:
        per_id = df.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
        return per_id.agg(F.lit(name).alias("table_name"),
                          F.count(F.lit(1)).alias("total_rows"),
                          F.count("event_id").alias("unique_event_ids"),
                          F.max("n").alias("max_duplicates"),
                          F.count_if(F.col("n") > 1).alias("events_with_duplicates"))
    return one(human, "human_edits").unionByName(one(bots, "bot_edits"))


def duplicate_rate(human: DataFrame, bots: DataFrame, approx: bool = False) -> DataFrame:
    """Rows beyond one per distinct event id, as a count and a share (4 decimals)."""
    def one(df: DataFrame, name: str) -> DataFrame:
        g = df.agg(F.count(F.lit(1)).alias("total_rows"),
                   _distinct(F.col("event_id"), approx).cast("bigint").alias("unique_event_ids"))
        dup = F.col("total_rows") - F.col("unique_event_ids")
        return g.select(F.lit(name).alias("table_name"), "total_rows", "unique_event_ids",
                        dup.alias("duplicate_rows"),
                        percent(dup, F.col("total_rows"), 4).alias("duplicate_pct"))
    return one(human, "human_edits").unionByName(one(bots, "bot_edits"))


def cross_table_events(human: DataFrame, bots: DataFrame) -> DataFrame:
    """Event ids present in both tables, with row counts and editors on each side.

    The shared ids are found first: they are few, and only their editors are gathered.
    """
    def tagged(df: DataFrame, side: str) -> DataFrame:
        return df.filter(F.col("event_id").isNotNull()).select("event_id", "user", F.lit(side).alias("_side"))
    both = tagged(human, "h").unionByName(tagged(bots, "b"))
    is_h, is_b = F.col("_side") == "h", F.col("_side") == "b"
    shared = both.groupBy("event_id").agg(F.bool_or(is_h).alias("_h"), F.bool_or(is_b).alias("_b")).filter("_h and _b")
    both = both.join(shared.select("event_id"), "event_id", "left_semi")
    g = (both.groupBy("event_id")
         .agg(F.count_if(is_h).alias("human_rows"),
              F.count_if(is_b).alias("bot_rows"),
              F.array_sort(F.collect_set(F.when(is_h, F.col("user")))).alias("human_users"),
              F.array_sort(F.collect_set(F.when(is_b, F.col("user")))).alias("bot_users")))
    return g.orderBy("event_id")


# ---------------------------------------------------------------- quality

def null_profile(edits: DataFrame) -> DataFrame:
    """Nulls and empty values in the key columns, with the anonymous share."""
    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == F.lit(""))
    g = edits.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("event_id").isNull()).alias("null_event_id"),
        F.count_if(empty("title")).alias("null_or_empty_title"),
        F.count_if(empty("user")).alias("null_or_empty_user"),
        F.count_if(F.col("event_timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("ingested_at").isNull()).alias("null_ingested_at"),
        F.count_if(F.col("byte_delta").isNull()).alias("null_byte_delta"),
        F.count_if(F.col("user_is_anon") == F.lit(True)).alias("_anon"))
    return g.withColumn("anon_pct", percent(F.col("_anon"), F.col("total_rows"), 2)).drop("_anon")


def edit_summary(edits: DataFrame, approx: bool = False) -> DataFrame:
    """One row of headline figures for the human table."""
    g = edits.agg(
        F.count(F.lit(1)).alias("total_human_edits"),
        _distinct(F.col("user"), approx).cast("bigint").alias("unique_human_editors"),
        _distinct(F.col("title"), approx).cast("bigint").alias("unique_articles_touched"),
        F.count_if(F.col("user_is_anon") == F.lit(True)).alias("anonymous_edits"),
        F.count_if(F.col("is_minor") == F.lit(True)).alias("minor_edits"),
        F.avg("byte_delta").alias("_avg"),
        F.max(F.abs("byte_delta")).alias("largest_single_edit"))
    return g.select(
        "total_human_edits", "unique_human_editors", "unique_articles_touched", "anonymous_edits",
        percent(F.col("anonymous_edits"), F.col("total_human_edits"), 1).alias("anon_pct"),
        "minor_edits",
        percent(F.col("minor_edits"), F.col("total_human_edits"), 1).alias("minor_pct"),
        round_half_away(F.col("_avg"), 1).alias("avg_byte_delta"),
        "largest_single_edit")


# ----------------------------------------------------------------- volume

def hourly_counts(edits: DataFrame) -> DataFrame:
    """Human edits per event hour (hours with rows only)."""
    return (edits.filter(F.col("event_timestamp").isNotNull())
            .groupBy(F.date_trunc("hour", F.col("event_timestamp")).alias("hour_bucket"))
            .agg(F.count(F.lit(1)).alias("edits_in_hour")))


def rolling_volume(edits: DataFrame, hours: int = 6, limit: int | None = 48, frame: str = "rows") -> DataFrame:
    """Hourly counts with a rolling total and mean over the last ``hours``.

    ``frame='rows'`` spans this hour and the ``hours - 1`` hours with rows
    before it; ``frame='range'`` spans the true clock hours, empty ones
    counting as zero.  The window runs over the hourly counts (one row per
    hour of the span), then the newest ``limit`` hours are kept.
    """
    counts = hourly_counts(edits)
    if frame == "rows":
        w = Window.orderBy("hour_bucket").rowsBetween(-(hours - 1), 0)
        total = F.sum("edits_in_hour").over(w)
        avg = F.avg("edits_in_hour").over(w)
    elif frame == "range":
        w = Window.orderBy(F.unix_seconds(F.col("hour_bucket"))).rangeBetween(-(hours - 1) * 3600, 0)
        total = F.sum("edits_in_hour").over(w)
        avg = ratio(total, F.count(F.lit(1)).over(w))
    else:
        raise ValueError("frame must be 'rows' or 'range'")
    out = counts.select("hour_bucket", "edits_in_hour",
                        total.cast("bigint").alias("rolling_6hr_total"),
                        round_half_away(avg, 2).alias("rolling_6hr_avg"))
    out = out.orderBy(F.col("hour_bucket").desc())
    return out if limit is None else out.limit(limit)


def rolling_volume_range(edits: DataFrame, hours: int = 6, limit: int | None = 48) -> DataFrame:
    return rolling_volume(edits, hours=hours, limit=limit, frame="range")


def load_lag(edits: DataFrame) -> DataFrame:
    """How late after each load window closed its rows were first and last loaded."""
    g = (edits.filter(F.col("window_start").isNotNull())
         .groupBy("window_start")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.count_distinct("ingested_at").alias("runs"),
              F.min("ingested_at").alias("first_ingested"),
              F.max("ingested_at").alias("last_ingested")))
    closes = F.unix_micros(F.col("window_start")) + F.lit(3600 * 1_000_000)

    def lag(c: str) -> Column:
        return F.floor((F.unix_micros(F.col(c)) - closes) / F.lit(60_000_000)).cast("bigint")
    return g.select("window_start", "rows", "runs", "first_ingested", "last_ingested",
                    lag("first_ingested").alias("first_lag_minutes"),
                    lag("last_ingested").alias("last_lag_minutes")).orderBy("window_start")


def missing_windows(human: DataFrame, bots: DataFrame, raw: DataFrame) -> DataFrame:
    """Hours inside the loaded span that neither edit table has, with raw rows waiting.

    Everything here is at hour grain: the span expands to one row per day and then per hour, so that a
    wrong date far from the others makes no huge array, and the joins are between hour-level frames.
    """
    loaded = (human.select("window_start").unionByName(bots.select("window_start"))
              .filter(F.col("window_start").isNotNull())
              .groupBy("window_start").agg(F.count(F.lit(1)).alias("_n")))
    span = loaded.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.date_trunc("hour", "lo").alias("lo"), "hi",
        F.explode(F.sequence(F.date_trunc("day", "lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("day"))
    hours = (days.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"), "day")
             .select("lo", "hi", (F.col("day") + F.make_dt_interval(hours="h")).alias("window_start"))
             .filter(F.col("window_start").between(F.col("lo"), F.col("hi"))).select("window_start"))
    gaps = hours.join(loaded, "window_start", "left_anti")
    waiting = raw.groupBy("window_start").agg(F.count(F.lit(1)).alias("raw_rows"))
    return (gaps.join(waiting, "window_start", "left")
            .select("window_start", F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"))
            .orderBy("window_start"))


# ------------------------------------------------------------------ errors

def dlq_errors(dead_letters: DataFrame) -> DataFrame:
    """Dead-letter errors by frequency, with first and last sighting and share."""
    g = (dead_letters.groupBy("error")
         .agg(F.count(F.lit(1)).alias("occurrences"),
              F.min("ingested_at").alias("first_seen"),
              F.max("ingested_at").alias("last_seen")))
    total = dead_letters.agg(F.count(F.lit(1))).scalar()
    return (g.select("error", "occurrences", "first_seen", "last_seen",
                     percent(F.col("occurrences"), total, 2).alias("pct_of_errors"))
            .orderBy(F.col("occurrences").desc(), F.col("error").asc_nulls_last()))


# ------------------------------------------------------------- freshness

def load_latency(edits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long edits take to reach the table, per UTC event date.

    For rows with both times: rows, median and 95th-percentile minutes from
    ``event_timestamp`` to ``ingested_at`` (approximate percentiles, relative
    rank error ``1 / accuracy``), the longest delay, and rows loaded more than
    a day after the edit.
    """
    minutes = (F.unix_seconds(F.col("ingested_at")) - F.unix_seconds(F.col("event_timestamp"))) / F.lit(60.0)
    timed = edits.filter(F.col("event_timestamp").isNotNull() & F.col("ingested_at").isNotNull()) \
        .select(F.to_date("event_timestamp").alias("event_date"), minutes.alias("_m"))
    return (timed.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 round_half_away(F.percentile_approx("_m", 0.5, accuracy), 1).alias("median_minutes"),
                 round_half_away(F.percentile_approx("_m", 0.95, accuracy), 1).alias("p95_minutes"),
                 round_half_away(F.max("_m"), 1).alias("max_minutes"),
                 F.count_if(F.col("_m") > 24 * 60).alias("loaded_after_a_day"))
            .orderBy("event_date"))


def title_padding_audit(edits: DataFrame, project_label: str = DEFAULT_PROJECT_LABEL) -> DataFrame:
    """Per namespace: stored titles that carry outer whitespace, and how they split groupings.

    Reports group by the title as stored, so ``"\\tAlpha "`` and ``"Alpha"``
    count as two pages.  ``split_pages`` is how many more distinct titles
    there are than distinct normalised titles.
    """
    padded = F.col("title") != F.col("normalized_title")
    g = (edits.groupBy("namespace")
         .agg(F.count(F.lit(1)).alias("total_edits"),
              F.count_if(padded).alias("padded_edits"),
              F.count_distinct("title").alias("distinct_titles"),
              F.count_distinct("normalized_title").alias("distinct_normalized_titles")))
    return (g.select("namespace", namespace_label(F.col("namespace"), project_label).alias("namespace_name"),
                     "total_edits", "padded_edits", "distinct_titles", "distinct_normalized_titles",
                     (F.col("distinct_titles") - F.col("distinct_normalized_titles")).alias("split_pages"))
            .orderBy(F.col("padded_edits").desc(), F.col("namespace").asc_nulls_first()))


def editor_retention(edits: DataFrame) -> DataFrame:
    """Registered editors active in each ISO week, and how many of them were active the week before.

    An editor's weeks are gathered first: a short list, however many edits they made.
    """
    weeks = (edits.filter(F.col("user").isNotNull() & ~F.col("user_is_anon") & F.col("event_timestamp").isNotNull())
             .groupBy("user").agg(F.collect_set(F.to_date(F.date_trunc("week", "event_timestamp"))).alias("weeks"))
             .select("weeks", F.explode("weeks").alias("week_start")))
    returned = F.array_contains("weeks", F.date_sub("week_start", 7))
    return (weeks.groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("active_editors"), F.count_if(returned).alias("returning_editors"))
            .orderBy("week_start"))
