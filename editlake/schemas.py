"""Declared schemas of the stored tables and of intermediate rows."""

from __future__ import annotations

from pyspark.sql import types as T

#: The 17 columns of the human and bot edit tables, in table order.
EDIT_FIELDS = [
    ("event_id", T.StringType(), True),
    ("revision_id", T.LongType(), True),
    ("wiki", T.StringType(), False),
    ("title", T.StringType(), False),
    ("normalized_title", T.StringType(), True),
    ("namespace", T.LongType(), True),
    ("event_type", T.StringType(), True),
    ("user", T.StringType(), True),
    ("user_is_anon", T.BooleanType(), True),
    ("byte_delta", T.LongType(), True),
    ("is_minor", T.BooleanType(), True),
    ("comment", T.StringType(), True),
    ("server_name", T.StringType(), True),
    ("event_timestamp", T.TimestampType(), True),
    ("publisher_ts", T.TimestampType(), True),
    ("ingested_at", T.TimestampType(), False),
    ("window_start", T.TimestampType(), True),
]

EDIT_COLUMNS = [name for name, _, _ in EDIT_FIELDS]
EDIT_REQUIRED = [name for name, _, nullable in EDIT_FIELDS if not nullable]

#: Schema used to read edit tables (file reads are always nullable).
EDIT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in EDIT_FIELDS])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("raw_payload", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
])
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER_SCHEMA.fields]

RAW_CHANGE_SCHEMA = T.StructType([
    T.StructField("payload", T.StringType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
])

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("ds", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])

#: Columns of a routed change: the route, the 17 edit columns, then the
#: dead-letter payload and error.
ROUTED_COLUMNS = ["route"] + EDIT_COLUMNS + ["raw_payload", "error"]

#: The stored tables and their read schemas.
TABLE_SCHEMAS = {
    "human_edits": EDIT_SCHEMA,
    "bot_edits": EDIT_SCHEMA,
    "dead_letters": DEAD_LETTER_SCHEMA,
    "raw_changes": RAW_CHANGE_SCHEMA,
    "feed_pages": FEED_PAGE_SCHEMA,
    "archive_lines": ARCHIVE_LINE_SCHEMA,
    "legacy_lines": ARCHIVE_LINE_SCHEMA,
    "history_edits": EDIT_SCHEMA,
}

EDIT_TABLES = ("human_edits", "bot_edits")
