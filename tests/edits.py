"""Builders of small edit-table frames for tests (all rows are made up)."""

import datetime

from editlake.schemas import EDIT_COLUMNS, EDIT_SCHEMA

T0 = datetime.datetime(2026, 1, 1, 10, 0)


def edit(**values):
    row = {c: None for c in EDIT_COLUMNS}
    row.update(wiki="lorewiki", server_name="lore.wiki.example", namespace=0, is_minor=False, user_is_anon=False,
               comment="text", ingested_at=T0 + datetime.timedelta(minutes=65), window_start=T0,
               event_timestamp=T0 + datetime.timedelta(minutes=5), title="A", user="U", byte_delta=0)
    row.update(values)
    return tuple(row[c] for c in EDIT_COLUMNS)


def edits_frame(spark, rows):
    return spark.createDataFrame(rows, EDIT_SCHEMA)
