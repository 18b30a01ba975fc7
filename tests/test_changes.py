"""Validation, enrichment, classification and routing of single change records.

Every record here is made up for the test: a base edit and one change to it.
"""

import datetime
import json

import pytest

from editlake.operators import changes as C

BASE = {"rcid": 1, "revid": 101, "type": "edit", "ns": 0, "title": "Alpha", "user": "Ada", "userid": 7,
        "oldlen": 100, "newlen": 160, "comment": "tidy", "timestamp": "2026-01-01T10:15:00Z"}
WINDOW = datetime.datetime(2026, 1, 1, 10, 0)
LOADED = datetime.datetime(2026, 1, 1, 11, 5)
MISSING = object()


def record(**changes):
    rec = dict(BASE)
    for key, value in changes.items():
        if value is MISSING:
            rec.pop(key, None)
        else:
            rec[key] = value
    return json.dumps(rec)


def raw_frame(spark, payloads):
    return spark.createDataFrame([(p, WINDOW, LOADED) for p in payloads],
                                 "payload string, window_start timestamp, ingested_at timestamp")


def route_one(spark, payload, **kw):
    return C.route_changes(raw_frame(spark, [payload]), **kw).collect()[0]


def error_of(spark, payload):
    return C.validate_changes(raw_frame(spark, [payload])).collect()[0]["error"]


def test_base_record_is_human(spark):
    r = route_one(spark, record())
    assert r["route"] == "human"
    assert r["event_id"] == "1" and r["byte_delta"] == 60
    assert r["is_minor"] is False and r["user_is_anon"] is False
    assert r["event_timestamp"] == datetime.datetime(2026, 1, 1, 10, 15)
    assert r["publisher_ts"] == LOADED and r["ingested_at"] == LOADED and r["window_start"] == WINDOW
    assert r["raw_payload"] is None and r["error"] is None
    assert r["wiki"] == C.DEFAULT_WIKI and r["server_name"] == C.DEFAULT_SERVER_NAME


@pytest.mark.parametrize("value", ["", False, None])
def test_minor_counts_by_presence(spark, value):
    assert route_one(spark, record(minor=value))["is_minor"] is True


@pytest.mark.parametrize("changes, route", [
    ({"bot": True}, "bot"),
    ({"bot": 1}, "bot"),
    ({"bot": "yes"}, "bot"),
    ({"bot": ""}, "human"),
    ({"bot": False}, "human"),
    ({"bot": 0}, "human"),
    ({"bot": []}, "human"),
    ({"user": "FixBOT"}, "bot"),
    ({"user": "Abbott"}, "bot"),
    ({"user": "RoBOTics"}, "bot"),
])
def test_bot_rules(spark, changes, route):
    assert route_one(spark, record(**changes))["route"] == route


def test_present_bot_flag_counts_when_asked(spark):
    assert route_one(spark, record(bot=""), bot_flag="present")["route"] == "bot"
    assert route_one(spark, record(bot=None), bot_flag="present")["route"] == "bot"
    assert route_one(spark, record(), bot_flag="present")["route"] == "human"


def test_bad_bot_flag_mode_rejected(spark):
    with pytest.raises(ValueError):
        C.route_changes(raw_frame(spark, [record()]), bot_flag="sometimes")


@pytest.mark.parametrize("changes, anon", [({"userid": 0}, True), ({"userid": MISSING}, False),
                                           ({"userid": None}, False)])
def test_anonymous(spark, changes, anon):
    assert route_one(spark, record(**changes))["user_is_anon"] is anon


@pytest.mark.parametrize("changes, delta", [({"oldlen": MISSING}, 160), ({"oldlen": None, "newlen": None}, 0),
                                            ({"newlen": MISSING}, -100)])
def test_byte_delta(spark, changes, delta):
    assert route_one(spark, record(**changes))["byte_delta"] == delta


def test_titles_keep_their_text_and_normalise(spark):
    r = route_one(spark, record(title="\t Alpha\n"))
    assert r["title"] == "\t Alpha\n" and r["normalized_title"] == "Alpha"
    r = route_one(spark, record(title=" "))
    assert r["route"] == "human" and r["normalized_title"] == ""
    r = route_one(spark, record(title=" Alpha \x1c"))
    assert r["normalized_title"] == "Alpha"
    r = route_one(spark, record(title="Al pha"))
    assert r["normalized_title"] == "Al pha"


def test_comment_default_and_cut(spark):
    assert route_one(spark, record(comment=None))["comment"] == ""
    assert route_one(spark, record(comment=MISSING))["comment"] == ""
    long = "\U0001F642" * 600
    assert route_one(spark, record(comment=long))["comment"] == "\U0001F642" * 500


def test_event_type(spark):
    assert route_one(spark, record(type=MISSING))["event_type"] == ""
    assert route_one(spark, record(type=None))["event_type"] is None
    assert route_one(spark, record(type="new"))["event_type"] == "new"


@pytest.mark.parametrize("payload, error", [
    (record(title=MISSING), "missing required fields"),
    (record(title=None), "missing required fields"),
    (record(title=""), "missing required fields"),
    (record(user=""), "missing required fields"),
    (record(timestamp=MISSING), "missing required fields"),
    (record(title=0), "missing required fields"),
    (record(title=False), "missing required fields"),
    (record(title=[]), "missing required fields"),
    (record(title={}), "missing required fields"),
    (record(title=0.0), "missing required fields"),
    (record(user=MISSING, newlen="n/a"), "missing required fields"),
    (record(newlen="160"), "invalid type: newlen"),
    (record(title=7), "invalid type: title"),
    (record(user=12345), "invalid type: user"),
    (record(comment=["a"]), "invalid type: comment"),
    (record(oldlen=""), "invalid type: oldlen"),
    (record(ns=1.5), "invalid type: ns"),
    (record(revid=True), "invalid type: revid"),
    (record(timestamp=1767225600), "invalid type: timestamp"),
    (record(title=7, newlen="x"), "invalid type: title"),
    ("7", "not a JSON object"),
    ("[1]", "not a JSON object"),
    ("null", "not a JSON object"),
    ('"edit"', "not a JSON object"),
    ('{"rcid": 1, "title": "A"', "not a JSON object"),
    ('{"rcid": 1, "rcid": 2, "title": "A", "user": "U", "timestamp": "2026-01-01T10:15:00Z"}', "not a JSON object"),
    ("{}", "missing required fields"),
    (record(rcid=MISSING), "missing event id"),
    (record(rcid=None), "missing event id"),
    (record(timestamp="nope"), "schema violation: event_timestamp"),
    (record(timestamp="2026-02-30T10:00:00Z"), "schema violation: event_timestamp"),
    (record(), None),
    (record(Title=5), None),
])
def test_validation_errors(spark, payload, error):
    assert error_of(spark, payload) == error


def test_dead_letter_keeps_payload_as_received(spark):
    payload = '{ "title" : "",\n "user": "U" }'
    r = route_one(spark, payload)
    assert r["route"] == "dead_letter"
    assert r["raw_payload"] == payload and r["error"] == "missing required fields"
    assert r["ingested_at"] == LOADED
    assert r["event_id"] is None and r["window_start"] is None and r["publisher_ts"] is None


def test_routes_add_up_and_ignore_partitioning(spark, sf001):
    from editlake.sources.tables import read_table
    raw = read_table(spark, sf001, "raw_changes")
    routed = C.route_changes(raw)
    assert routed.count() == raw.count()
    again = C.route_changes(raw.repartition(7).orderBy("ingested_at"))
    assert sorted(map(tuple, routed.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_route_counts_add_up(spark, sf001):
    from pyspark.sql import functions as F
    from editlake.sources.tables import read_table
    raw = read_table(spark, sf001, "raw_changes")
    counts = C.route_counts(raw)
    assert counts.filter(F.col("human") + F.col("bot") + F.col("dead_letter") != F.col("fetched")).count() == 0
    assert counts.agg(F.sum("fetched")).first()[0] == raw.count()


def test_classify_and_enrich_only_loadable_rows(spark):
    payloads = [record(), record(user="SweepBot", rcid=2), record(title=MISSING)]
    raw = raw_frame(spark, payloads)
    labels = {r["event_id"]: r["is_bot"] for r in C.classify_bots(raw).collect()}
    assert labels == {"1": False, "2": True}
    valid = C.validate_changes(raw).filter("error IS NULL").drop("error")
    assert C.enrich_changes(valid).count() == 2


def test_select_window_bounds(spark):
    on_hour = record(timestamp="2026-01-01T11:00:00Z")
    before = record(timestamp="2026-01-01T09:59:59Z")
    start = record(timestamp="2026-01-01T10:00:00Z")
    other_type = record(type="log")
    no_time = record(timestamp=MISSING)
    bad_time = record(timestamp="nope")
    raw = raw_frame(spark, [on_hour, before, start, other_type, no_time, bad_time, "7"])
    kept = [r["payload"] for r in C.select_window(raw).collect()]
    assert sorted(kept) == sorted([on_hour, start])
