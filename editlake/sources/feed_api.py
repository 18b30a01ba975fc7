"""Fetch hours of changes from the feed service as a Spark data source.

The service answers one page (up to 500 changes, newest first) per request
and points to the next page with a continuation token.  Pages of one hour
must be fetched in order, so the source makes one input partition per group
of hours: hours run in parallel across tasks and page serially inside them.
``parallelism`` bounds how many hours are fetched at once, which keeps the
load on the service bounded however many hours are requested.

The transport is a callable ``fetch(window_start, window_end, token) -> str``
returning a page body; it is shipped to the tasks with the source.  A request
that fails raises, so the task fails and Spark retries it; no hour is cut
short silently.  A fetch that stops at ``max_pages`` while the service still
offers a continuation token marks its pages ``truncated``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


PAGE_SCHEMA = ("landing_id bigint, window_start timestamp, page_no int, fetched_at timestamp, body string, "
               "truncated boolean")

Transport = Callable[[dt.datetime, dt.datetime, "str | None"], str]


def continuation(body: str) -> str | None:
    """The continuation token of a page body, if the service offers one."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    cont = doc.get("continue") if isinstance(doc, dict) else None
    token = cont.get("rccontinue") if isinstance(cont, dict) else None
    return token if isinstance(token, str) else None


def landing_id(window_start: dt.datetime, fetched_at: dt.datetime) -> int:
    """A stable id for one fetch of one window, a positive 63-bit number."""
    key = f"{window_start.isoformat()}|{fetched_at.isoformat()}".encode()
    return int.from_bytes(hashlib.sha256(key).digest()[:8], "big") >> 1


def fetch_hour(fetch: Transport, window_start: dt.datetime, max_pages: int | None,
               clock: Callable[[], dt.datetime]) -> list[tuple]:
    """Every page of one hour, following continuation tokens to the last one, or up to ``max_pages``."""
    window_end = window_start + dt.timedelta(hours=1)
    first_fetch = clock()
    lid = landing_id(window_start, first_fetch)
    pages, token, page_no = [], None, 0
    while max_pages is None or page_no < max_pages:
        fetched_at = clock() if page_no else first_fetch
        body = fetch(window_start, window_end, token)
        page_no += 1
        pages.append([lid, window_start, page_no, fetched_at, body, False])
        token = continuation(body)
        if token is None:
            break
    cut = token is not None
    return [tuple(p[:5] + [cut]) for p in pages]


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def make_feed_source(fetch: Transport, clock: Callable[[], dt.datetime] = _utc_now) -> type[DataSource]:
    """A data source class bound to ``fetch``; register it, then read format ``edit_feed``.

    Options: ``hours`` (comma-separated ISO hour starts), ``max_pages``
    (default: all) and ``parallelism`` (hours fetched at once; default: one
    task per hour).
    """

    class HourGroup(InputPartition):
        def __init__(self, hours: list[str]):
            super().__init__(hours)
            self.hours = hours

    class FeedReader(DataSourceReader):
        def __init__(self, options: dict):
            self.hours = [h for h in options.get("hours", "").split(",") if h]
            self.max_pages = int(options["max_pages"]) if "max_pages" in options else None
            self.parallelism = int(options.get("parallelism", len(self.hours) or 1))

        def partitions(self):
            groups = [self.hours[i::self.parallelism] for i in range(min(self.parallelism, len(self.hours)))]
            return [HourGroup(g) for g in groups if g]

        def read(self, partition) -> Iterator[tuple]:
            for hour in partition.hours:
                start = dt.datetime.fromisoformat(hour.replace("Z", "+00:00")).replace(tzinfo=None)
                yield from fetch_hour(fetch, start, self.max_pages, clock)

    class FeedSource(DataSource):
        @classmethod
        def name(cls):
            return "edit_feed"

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return FeedReader(self.options)

    return FeedSource


def read_feed(spark: SparkSession, fetch: Transport, hours: list[dt.datetime], max_pages: int | None = None,
              parallelism: int | None = None, clock: Callable[[], dt.datetime] = _utc_now) -> DataFrame:
    """Landed pages of the given hours, fetched in parallel across hours."""
    spark.dataSource.register(make_feed_source(fetch, clock))
    reader = (spark.read.format("edit_feed")
              .option("hours", ",".join(h.strftime("%Y-%m-%dT%H:%M:%S") for h in hours)))
    if max_pages is not None:
        reader = reader.option("max_pages", str(max_pages))
    if parallelism:
        reader = reader.option("parallelism", str(parallelism))
    return reader.load()
