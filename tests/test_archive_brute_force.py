"""Replaying the archive agrees with a plain-Python replay of every line."""

import datetime
import json

import pytest

from editlake.plans import loads
from editlake.schemas import EDIT_COLUMNS
from editlake.sources.tables import Warehouse, read_table
from test_dedupe_ranking import brute_latest

TIMES = {"event_timestamp", "publisher_ts", "ingested_at", "window_start"}


def py_time(text):
    if not isinstance(text, str):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def py_replay(lines):
    tables, rejected = {"human_edits": [], "bot_edits": []}, 0
    for line in lines:
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejected += 1
            continue
        row = tuple(py_time(obj.get(c)) if c in TIMES else obj.get(c) for c in EDIT_COLUMNS)
        route = obj.get("route")
        user = obj.get("user")
        if route == "bot" or (route != "human" and isinstance(user, str) and "bot" in user.lower()):
            tables["bot_edits"].append(row)
        else:
            tables["human_edits"].append(row)
    out = [(name,) + row for name, rows in tables.items() for row in brute_latest(rows)]
    return sorted(out, key=repr), rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_python(spark, data_dir, work_dir, folder):
    lines = read_table(spark, f"{data_dir}/{folder}", "archive_lines")
    want, want_rejected = py_replay([r["line"] for r in lines.collect()])
    got, rejected = loads.replay_into(lines, Warehouse(spark, work_dir))
    assert rejected == want_rejected
    assert sorted(map(tuple, got.collect()), key=repr) == want
