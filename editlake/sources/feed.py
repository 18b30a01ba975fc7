"""Landed feed pages: unpack them into change records and apply the page cap.

A page body is ``{"query": {"recentchanges": [change, ...]}, "continue": ...}``.
Each element of the list becomes one record whose payload is the element's
JSON text.  Pages are parsed as VARIANT; a page whose body repeats a key
somewhere is still valid JSON, so for it the element texts are taken from
``from_json`` with string-typed elements, which keeps each record's own text
(and its repeated key, for validation to reject).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions import variant as V

#: Changes per page and the feed's page cap per window fetch.
PAGE_SIZE = 500
MAX_PAGES = 20

_TEXT_SCHEMA = "struct<query: struct<recentchanges: array<string>>>"


def _json_text(element: Column) -> Column:
    """JSON text of a list element that was read as a string, which took the quotes off texts."""
    is_json = F.json_array_length(F.concat(F.lit("["), element, F.lit(",0]"))) == 2
    quoted = F.to_json(F.array(element))
    return (F.when(element.isNull(), F.lit("null")).when(is_json, element)
            .otherwise(F.substring(quoted, F.lit(2), F.length(quoted) - 2)))


def page_records(pages: DataFrame) -> DataFrame:
    """Per page: landing_id, window_start, page_no, fetched_at, payload texts, has_continue."""
    pages = V.with_json(pages, "body", "_v")
    v = F.col("_v")
    as_variant = F.transform(F.try_variant_get(v, "$.query.recentchanges", "array<variant>"),
                             lambda e: F.to_json(e))
    # a body that repeats a key is still one JSON value, and can be followed by another one in a list
    valid = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(",0]"))) == 2
    as_text = F.when(valid, F.transform(F.from_json(F.col("body"), _TEXT_SCHEMA)["query"]["recentchanges"], _json_text))
    records = F.when(v.isNotNull(), as_variant).otherwise(as_text)
    cont = F.when(v.isNotNull(), V.has_value(V.key(v, "continue"))) \
        .otherwise(F.get_json_object(F.col("body"), "$.continue").isNotNull())
    return pages.select("landing_id", "window_start", "page_no", "fetched_at",
                        records.alias("_records"), F.coalesce(cont, F.lit(False)).alias("has_continue"))


def _landings(pages: DataFrame, max_pages: int | None) -> DataFrame:
    """One row per landing: its load time and, with a cap, whether it was cut."""
    aggs = [F.min("fetched_at").alias("ingested_at")]
    if max_pages is not None:
        cut = (F.col("page_no") > max_pages) | ((F.col("page_no") == max_pages) & F.col("has_continue"))
        aggs.append(F.max(cut).alias("truncated"))
    return pages.groupBy("landing_id").agg(*aggs)


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per change: landing_id, window_start, page_no, position, payload, ingested_at.

    ``ingested_at`` is the earliest ``fetched_at`` of the landing (one clock
    reading per run).  Bodies without a change list give no rows.
    """
    per_page = page_records(pages)
    landings = _landings(per_page, None)
    rows = per_page.select("landing_id", "window_start", "page_no",
                           F.posexplode("_records").alias("position", "payload"))
    return rows.join(landings, "landing_id").select(
        "landing_id", "window_start", "page_no", F.col("position").cast("int").alias("position"),
        "payload", "ingested_at")


def cap_window(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Changes on pages 1..max_pages of each landing, flagged when the landing was cut.

    The feed sends the newest changes first, so the kept changes are the
    newest ``max_pages * PAGE_SIZE``.  Each landing is capped on its own.
    """
    per_page = page_records(pages)
    landings = _landings(per_page, max_pages)
    rows = (per_page.filter(F.col("page_no") <= max_pages)
            .select("landing_id", "window_start", "page_no",
                    F.posexplode("_records").alias("position", "payload")))
    return rows.join(landings, "landing_id").select(
        "landing_id", "window_start", "page_no", F.col("position").cast("int").alias("position"),
        "payload", "ingested_at", F.coalesce(F.col("truncated"), F.lit(False)).alias("truncated"))
