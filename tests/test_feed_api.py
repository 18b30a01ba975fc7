"""The paged fetch source with a scripted transport (all pages are made up)."""

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle

from editlake.sources.feed_api import continuation, read_feed

# The scripted transports below run inside Python workers, which cannot
# import this test module; ship its functions by value instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

H1 = dt.datetime(2026, 2, 1, 10)
H2 = dt.datetime(2026, 2, 1, 11)
CLOCK = dt.datetime(2026, 2, 1, 12, 3)


def page(n, token=None):
    doc = {"batchcomplete": "", "query": {"recentchanges": [{"rcid": n}]}}
    if token:
        doc["continue"] = {"rccontinue": token}
    return json.dumps(doc)


def scripted(pages_per_hour):
    def fetch(start, end, token):
        n = 1 if token is None else int(token.split("|")[1]) + 1
        total = pages_per_hour[start]
        return page(n, f"{start.hour}|{n}" if n < total else None)
    return fetch


def test_continuation_parsing():
    assert continuation(page(1, "a|1")) == "a|1"
    assert continuation(page(1)) is None
    assert continuation("not json") is None


def test_follows_tokens_per_hour(spark):
    df = read_feed(spark, scripted({H1: 3, H2: 1}), [H1, H2], clock=lambda: CLOCK)
    got = sorted((r["window_start"], r["page_no"], r["truncated"]) for r in df.collect())
    assert got == [(H1, 1, False), (H1, 2, False), (H1, 3, False), (H2, 1, False)]
    assert df.select("landing_id").distinct().count() == 2


def test_page_cap_flags_truncation(spark):
    df = read_feed(spark, scripted({H1: 25}), [H1], max_pages=20, clock=lambda: CLOCK)
    rows = df.collect()
    assert len(rows) == 20 and all(r["truncated"] for r in rows)


def test_failed_request_fails_the_job(spark):
    def broken(start, end, token):
        if token:
            raise ConnectionError("service unavailable")
        return page(1, "x|1")
    with pytest.raises(Exception, match="service unavailable"):
        read_feed(spark, broken, [H1], clock=lambda: CLOCK).collect()


def test_parallelism_groups_hours(spark):
    hours = [H1 + dt.timedelta(hours=i) for i in range(6)]
    df = read_feed(spark, scripted({h: 2 for h in hours}), hours, parallelism=2, clock=lambda: CLOCK)
    assert df.rdd.getNumPartitions() == 2 and df.count() == 12
