"""Unpacking landed feed pages and the page cap (pages are made up for the test)."""

import datetime
import json

import pytest

from editlake.schemas import FEED_PAGE_SCHEMA
from editlake.sources import feed
from editlake.sources.tables import read_table

W = datetime.datetime(2026, 2, 1, 10, 0)


def change(i, **extra):
    rec = {"rcid": i, "title": f"T{i}", "user": "Ada", "timestamp": "2026-02-01T10:30:00Z", "type": "edit"}
    rec.update(extra)
    return rec


def body(changes, token=None, query=True):
    doc = {"batchcomplete": ""}
    if token:
        doc["continue"] = {"rccontinue": token, "continue": "-||"}
    if query:
        doc["query"] = {"recentchanges": changes}
    return json.dumps(doc)


def pages_frame(spark, pages):
    rows = [(lid, W, no, W + datetime.timedelta(minutes=60 + no), text) for lid, no, text in pages]
    return spark.createDataFrame(rows, FEED_PAGE_SCHEMA)


def test_explode_follows_pages_and_keeps_positions(spark):
    pages = [(1, 1, body([change(1), change(2)], token="t1")), (1, 2, body([change(3)], token="t2")),
             (1, 3, body([change(4)]))]
    out = feed.explode_pages(pages_frame(spark, pages)).orderBy("page_no", "position").collect()
    assert [(r["page_no"], r["position"]) for r in out] == [(1, 0), (1, 1), (2, 0), (3, 0)]
    assert [json.loads(r["payload"])["rcid"] for r in out] == [1, 2, 3, 4]
    assert {r["ingested_at"] for r in out} == {W + datetime.timedelta(minutes=61)}


def test_pages_without_changes_give_nothing(spark):
    pages = [(1, 1, body([], query=False)), (2, 1, body([])), (3, 1, "{not json"),
             (4, 1, json.dumps({"query": {"recentchanges": {"a": 1}}}))]
    assert feed.explode_pages(pages_frame(spark, pages)).count() == 0


def test_element_text_round_trips(spark):
    odd = {"rcid": 5, "title": "Café – é", "user": "Zoë", "comment": "\U0001F642", "n": None}
    pages = [(1, 1, body([odd, "edit", 7, None, [1]]))]
    out = feed.explode_pages(pages_frame(spark, pages)).orderBy("position").collect()
    assert [json.loads(r["payload"]) for r in out] == [odd, "edit", 7, None, [1]]


def test_repeated_key_keeps_record_text(spark):
    text = '{"batchcomplete": "", "query": {"recentchanges": [{"rcid": 1, "rcid": 2, "title": "A"}, {"rcid": 3}]}}'
    out = feed.explode_pages(pages_frame(spark, [(1, 1, text)])).orderBy("position").collect()
    assert len(out) == 2
    assert out[0]["payload"].count('"rcid"') == 2


def test_window_cap_flags_cut_landings(spark):
    big = [(1, n, body([change(n * 10 + j) for j in range(3)], token=f"t{n}" if n < 4 else None))
           for n in range(1, 5)]
    exact = [(2, n, body([change(100 + n)], token="t" if n < 2 else None)) for n in (1, 2)]
    pending = [(3, n, body([change(200 + n)], token="t")) for n in (1, 2)]
    out = feed.cap_window(pages_frame(spark, big + exact + pending), max_pages=2).collect()
    by_landing = {}
    for r in out:
        by_landing.setdefault(r["landing_id"], []).append(r)
    assert len(by_landing[1]) == 6 and all(r["truncated"] for r in by_landing[1])
    assert len(by_landing[2]) == 2 and not any(r["truncated"] for r in by_landing[2])
    assert all(r["truncated"] for r in by_landing[3])
    assert max(r["page_no"] for r in out) == 2


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_explode_matches_python_on_landed_pages(spark, data_dir, folder):
    pages = read_table(spark, f"{data_dir}/{folder}", "feed_pages")
    rows = pages.collect()
    first_fetch = {}
    for r in rows:
        first_fetch[r["landing_id"]] = min(first_fetch.get(r["landing_id"], r["fetched_at"]), r["fetched_at"])
    want = []
    for r in rows:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        changes = doc.get("query", {}).get("recentchanges") if isinstance(doc, dict) else None
        if not isinstance(changes, list):
            continue
        for pos, element in enumerate(changes):
            want.append((r["landing_id"], r["page_no"], pos, json.dumps(element, sort_keys=True),
                         first_fetch[r["landing_id"]]))
    got = [(r["landing_id"], r["page_no"], r["position"], json.dumps(json.loads(r["payload"]), sort_keys=True),
            r["ingested_at"]) for r in feed.explode_pages(pages).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
