"""Validation, enrichment and bot labels agree with a plain-Python version on every raw row."""

import datetime
import json
import re

import pytest

from editlake.operators import changes as C
from editlake.schemas import EDIT_COLUMNS
from editlake.sources.tables import read_table

STRING_KEYS = ("title", "user", "comment", "timestamp")
INTEGER_KEYS = ("rcid", "revid", "ns", "userid", "oldlen", "newlen")
ISO = re.compile(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(\.\d{1,6})?(Z|[+-]\d\d:\d\d)")


class Repeated(ValueError):
    pass


def no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated()
    return dict(pairs)


def parse(payload):
    try:
        obj = json.loads(payload, object_pairs_hook=no_repeats)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def event_time(text):
    m = ISO.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    try:
        t = datetime.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    if m.group(8) != "Z":
        sign = 1 if m.group(8)[0] == "+" else -1
        t -= sign * datetime.timedelta(hours=int(m.group(8)[1:3]), minutes=int(m.group(8)[4:6]))
    frac = m.group(7)
    return t + datetime.timedelta(microseconds=int(frac[1:].ljust(6, "0"))) if frac else t


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def py_error(payload):
    obj = parse(payload)
    if obj is None:
        return "not a JSON object"
    if not (obj.get("title") and obj.get("user") and obj.get("timestamp")):
        return "missing required fields"
    for k in STRING_KEYS:
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return f"invalid type: {k}"
    for k in INTEGER_KEYS:
        if obj.get(k) is not None and not is_int(obj[k]):
            return f"invalid type: {k}"
    if obj.get("rcid") is None:
        return "missing event id"
    if event_time(obj["timestamp"]) is None:
        return "schema violation: event_timestamp"
    return None


def py_enrich(obj):
    return {
        "event_id": str(obj["rcid"]),
        "revision_id": obj.get("revid"),
        "title": obj["title"],
        "normalized_title": obj["title"].strip(),
        "namespace": obj.get("ns"),
        "event_type": obj.get("type", ""),
        "user": obj["user"],
        "user_is_anon": obj.get("userid") == 0,
        "byte_delta": (obj.get("newlen") or 0) - (obj.get("oldlen") or 0),
        "is_minor": "minor" in obj,
        "comment": (obj.get("comment") or "")[:500],
        "event_timestamp": event_time(obj["timestamp"]),
    }


def py_bot(obj, mode):
    flag = ("bot" in obj) if mode == "present" else bool(obj.get("bot"))
    return "bot" in obj["user"].lower() or flag


@pytest.fixture(params=["sf0.01", "odd"])
def raw_rows(request, spark, data_dir):
    raw = read_table(spark, f"{data_dir}/{request.param}", "raw_changes")
    return raw, raw.collect()


def test_validation_matches_python(spark, raw_rows):
    raw, rows = raw_rows
    got = sorted(((r["payload"], r["ingested_at"], r["error"]) for r in C.validate_changes(raw).collect()),
                 key=repr)
    want = sorted(((r["payload"], r["ingested_at"], py_error(r["payload"])) for r in rows), key=repr)
    assert got == want


def test_enrichment_and_bots_match_python(spark, raw_rows):
    raw, rows = raw_rows
    routed = C.route_changes(raw).filter("route != 'dead_letter'").collect()
    got = sorted(((r["route"],) + tuple(r[c] for c in py_enrich({"rcid": 0, "title": "", "user": "",
                                                                  "timestamp": ""}).keys())
                  for r in routed), key=repr)
    want = []
    for r in rows:
        if py_error(r["payload"]) is None:
            obj = parse(r["payload"])
            e = py_enrich(obj)
            want.append((("bot" if py_bot(obj, "truthy") else "human"),) + tuple(e.values()))
    assert got == sorted(want, key=repr)


def test_present_flag_matches_python(spark, raw_rows):
    raw, rows = raw_rows
    got = sorted((r["event_id"], r["is_bot"]) for r in C.classify_bots(raw, "present").collect())
    want = sorted((str(parse(r["payload"])["rcid"]), py_bot(parse(r["payload"]), "present"))
                  for r in rows if py_error(r["payload"]) is None)
    assert got == want


def test_route_rule_impact_matches_python(spark, raw_rows):
    from editlake.plans.checks import route_rule_impact
    raw, rows = raw_rows
    moved = {}
    for r in rows:
        if py_error(r["payload"]) is not None:
            continue
        obj = parse(r["payload"])
        if not py_bot(obj, "truthy") and py_bot(obj, "present"):
            n, flags = moved.get(obj["user"], (0, set()))
            moved[obj["user"]] = (n + 1, flags | {json.dumps(obj["bot"])})
    want = sorted((u, n, sorted(f)) for u, (n, f) in moved.items())
    got = sorted((r["user"], r["moved"], list(r["flag_values"])) for r in route_rule_impact(raw).collect())
    assert got == want


def test_route_counts_match_python(spark, raw_rows):
    raw, rows = raw_rows
    want = {}
    for r in rows:
        key = (r["window_start"], r["ingested_at"])
        counts = want.setdefault(key, [0, 0, 0, 0])
        counts[0] += 1
        if py_error(r["payload"]) is not None:
            counts[3] += 1
        elif py_bot(parse(r["payload"]), "truthy"):
            counts[2] += 1
        else:
            counts[1] += 1
    got = {(r["window_start"], r["ingested_at"]): [r["fetched"], r["human"], r["bot"], r["dead_letter"]]
           for r in C.route_counts(raw).collect()}
    assert got == want


def test_window_select_matches_python(spark, raw_rows):
    raw, rows = raw_rows
    want = []
    for r in rows:
        obj = parse(r["payload"])
        if obj is None or obj.get("type") not in ("edit", "new") or not isinstance(obj.get("type"), str):
            continue
        t = event_time(obj.get("timestamp"))
        if t is not None and r["window_start"] <= t <= r["window_start"] + datetime.timedelta(hours=1):
            want.append((r["payload"], r["window_start"], r["ingested_at"]))
    got = [tuple(r) for r in C.select_window(raw).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_feed_vandalism_alerts_match_python(spark, raw_rows):
    from editlake.plans.checks import feed_vandalism_alerts
    from test_dedupe_ranking import brute_latest
    raw, rows = raw_rows
    human = []
    for r in rows:
        if py_error(r["payload"]) is not None:
            continue
        obj = parse(r["payload"])
        if py_bot(obj, "truthy"):
            continue
        e = py_enrich(obj)
        full = dict(e, wiki=C.DEFAULT_WIKI, server_name=C.DEFAULT_SERVER_NAME, publisher_ts=r["ingested_at"],
                    ingested_at=r["ingested_at"], window_start=r["window_start"])
        human.append(tuple(full[c] for c in EDIT_COLUMNS))
    want = []
    for row in brute_latest(human):
        d = dict(zip(EDIT_COLUMNS, row))
        delta = d["byte_delta"]
        if delta >= -500:
            continue
        score = (3 if delta < -5000 else 0) + (2 if d["is_minor"] and delta < -1000 else 0) \
            + (2 if d["user_is_anon"] else 0) + (1 if d["comment"].strip() == "" else 0)
        if score >= 2:
            want.append((d["window_start"], d["event_id"], delta, score))
    got = [(r["window_start"], r["event_id"], r["byte_delta"], r["risk_score"])
           for r in feed_vandalism_alerts(raw).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
