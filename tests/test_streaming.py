"""Streams resumed from their checkpoint end where the batch versions do."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from editlake.operators.changes import route_counts
from editlake.operators.dedupe import dedupe_latest
from editlake.plans import loads
from editlake.plans import reports as R
from editlake.schemas import DEAD_LETTER_SCHEMA, EDIT_SCHEMA, RAW_CHANGE_SCHEMA
from editlake.sources.tables import Warehouse, read_table
from editlake.streaming import loads as SL
from editlake.streaming import reports as SR
from editlake.streaming.core import stream_files


def rows(df, cols=None):
    return sorted(map(tuple, df.select(*(cols or df.columns)).collect()), key=repr)


def split_table(src, dest, parts):
    """Write ``src`` as ``parts`` files in ``dest``; return their paths."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(src, work, parts=3):
    """Split ``src`` into ``parts`` files, landing all but the last; returns (landing, last file)."""
    files = split_table(src, f"{work}/all", parts)
    landing = f"{work}/landing"
    os.makedirs(landing)
    for path in files[:-1]:
        os.link(path, f"{landing}/{os.path.basename(path)}")
    return landing, files[-1]


def land(path, landing):
    os.link(path, f"{landing}/{os.path.basename(path)}")


def test_change_ingest_resumes_and_equals_backfill(spark, sf001, work_dir):
    landing, last = staged(f"{sf001}/raw_changes.parquet", work_dir)
    wh = Warehouse(spark, f"{work_dir}/wh")
    SL.stream_change_ingest(wh, landing, f"{work_dir}/ckpt", max_files_per_trigger=1)
    land(last, landing)
    streamed = SL.stream_change_ingest(wh, landing, f"{work_dir}/ckpt", max_files_per_trigger=1)
    batch_wh = Warehouse(spark, f"{work_dir}/batch")
    expected = loads.backfill_ingest(read_table(spark, sf001, "raw_changes"), batch_wh)
    assert rows(streamed) == rows(expected)
    assert rows(wh.dead_letters()) == rows(batch_wh.dead_letters())


def test_running_reports_equal_batch(spark, sf001, work_dir):
    landing, last = staged(f"{sf001}/human_edits.parquet", work_dir)
    human = read_table(spark, sf001, "human_edits")
    names = ["hourly", "latest", "namespace", "wars", "alerts"]

    def run_all():
        s = lambda: stream_files(spark, landing, EDIT_SCHEMA, max_files_per_trigger=1)
        return {
            "hourly": SR.stream_hourly_ingestion(s(), f"{work_dir}/hourly"),
            "latest": SR.stream_latest_per_event(s(), f"{work_dir}/latest"),
            "namespace": SR.stream_namespace_counts(s(), f"{work_dir}/namespace"),
            "wars": SR.stream_edit_war_scores(s(), f"{work_dir}/wars"),
            "alerts": SR.stream_vandalism_alerts(s(), f"{work_dir}/alerts"),
        }
    run_all()
    land(last, landing)
    got = run_all()
    assert rows(got["hourly"]) == rows(R.hourly_ingestion(human, limit=None))
    assert rows(got["latest"]) == rows(dedupe_latest(human))
    ns = R.namespace_breakdown(human).select("namespace", "namespace_name", "total_edits", "avg_byte_delta",
                                             "pct_of_total")
    assert rows(got["namespace"]) == rows(ns)
    assert rows(got["wars"]) == rows(R.edit_wars(human, limit=None))
    alerts = R.scored_deletions(human).select(*got["alerts"].columns)
    assert rows(got["alerts"]) == rows(alerts)
    assert set(names) == set(got)


def test_stream_route_counts_and_errors(spark, sf001, work_dir):
    landing, last = staged(f"{sf001}/raw_changes.parquet", work_dir + "/raw")
    dlanding, dlast = staged(f"{sf001}/dead_letters.parquet", work_dir + "/dead")

    def run():
        raw = stream_files(spark, landing, RAW_CHANGE_SCHEMA, max_files_per_trigger=1)
        dead = stream_files(spark, dlanding, DEAD_LETTER_SCHEMA, max_files_per_trigger=1)
        return SR.stream_route_counts(raw, f"{work_dir}/rc"), SR.stream_dlq_errors(dead, f"{work_dir}/dlq")
    run()
    land(last, landing)
    land(dlast, dlanding)
    counts, errors = run()
    assert rows(counts) == rows(route_counts(read_table(spark, sf001, "raw_changes")))
    assert rows(errors) == rows(R.dlq_errors(read_table(spark, sf001, "dead_letters")))


@pytest.fixture()
def split_pages(spark, sf001, work_dir):
    """Feed pages with every landing's last page held back for a second run."""
    pages = pq.read_table(f"{sf001}/feed_pages.parquet").to_pandas()
    last = pages.groupby("landing_id")["page_no"].transform("max") == pages["page_no"]
    landing = f"{work_dir}/pages"
    os.makedirs(landing)
    import pyarrow as pa
    schema = pq.read_schema(f"{sf001}/feed_pages.parquet")
    pq.write_table(pa.Table.from_pandas(pages[~last], schema=schema, preserve_index=False), f"{landing}/a.parquet")
    later = f"{work_dir}/later.parquet"
    pq.write_table(pa.Table.from_pandas(pages[last], schema=schema, preserve_index=False), later)
    return landing, later


def test_page_ingest_waits_for_complete_landings(spark, sf001, work_dir, split_pages):
    landing, later = split_pages
    wh = Warehouse(spark, f"{work_dir}/wh")
    first = SL.stream_page_ingest(wh, landing, f"{work_dir}/ckpt")
    pages = read_table(spark, sf001, "feed_pages")
    # every landing lacks its last page
    assert first.count() == 0 and wh.edits("human_edits").count() == 0
    os.link(later, f"{landing}/b.parquet")
    got = SL.stream_page_ingest(wh, landing, f"{work_dir}/ckpt")
    expected = loads.feed_page_ingest(pages, Warehouse(spark, f"{work_dir}/batch"))
    assert rows(got) == rows(expected)
    exploded = SL.stream_page_explode(Warehouse(spark, f"{work_dir}/explode"), landing, f"{work_dir}/ckpt2")
    from editlake.sources.feed import explode_pages
    assert rows(exploded) == rows(explode_pages(pages))


def test_replayed_batch_writes_nothing_twice(spark, sf001, work_dir):
    from editlake.sources.archive import read_archive
    raw = read_table(spark, sf001, "raw_changes").limit(400)
    wh = Warehouse(spark, work_dir)
    loads.ingest_batch(raw, wh, "stream__0000000003")
    state = (rows(wh.dead_letters()), rows(loads.edit_tables(wh)), read_archive(spark, wh.path("archive")).count())
    loads.ingest_batch(raw, wh, "stream__0000000003")
    again = (rows(wh.dead_letters()), rows(loads.edit_tables(wh)), read_archive(spark, wh.path("archive")).count())
    assert state == again
    assert state[2] > 0 and len(state[0]) > 0


def test_landing_loads_once_when_its_pages_arrive_out_of_order(spark, work_dir):
    import datetime
    import json
    import pandas as pd
    import pyarrow as pa

    window = datetime.datetime(2026, 2, 1, 10)

    def page(no, token):
        # Made-up feed page: one change per page.
        doc = {"query": {"recentchanges": [{"rcid": 100 + no, "title": f"P{no}", "user": "Ada", "type": "edit",
                                             "timestamp": "2026-02-01T10:30:00Z"}]}}
        if token:
            doc["continue"] = {"rccontinue": token}
        return json.dumps(doc)

    pages = {n: (7, window, n, window + datetime.timedelta(minutes=60 + n), page(n, f"t{n}" if n < 3 else None))
             for n in (1, 2, 3)}
    landing = f"{work_dir}/pages"
    os.makedirs(landing)
    schema = pa.schema([("landing_id", pa.int64()), ("window_start", pa.timestamp("us", tz="UTC")),
                        ("page_no", pa.int32()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])

    def drop(n):
        frame = pd.DataFrame([pages[n]], columns=schema.names)
        for c in ("window_start", "fetched_at"):
            frame[c] = frame[c].dt.tz_localize("UTC")
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), f"{landing}/p{n}.parquet")

    wh = Warehouse(spark, f"{work_dir}/wh")
    loaded = []
    for n in (3, 1, 2):
        drop(n)
        out = SL.stream_page_ingest(wh, landing, f"{work_dir}/ckpt")
        loaded.append(out.count())
    assert loaded == [0, 0, 3]
    assert sorted(r["event_id"] for r in wh.edits("human_edits").collect()) == ["101", "102", "103"]
    assert {r["ingested_at"] for r in wh.edits("human_edits").collect()} == {window + datetime.timedelta(minutes=61)}
    SL.stream_page_ingest(wh, landing, f"{work_dir}/ckpt")
    assert wh.edits("human_edits").count() == 3


def test_landing_cut_at_the_last_allowed_page_is_unpacked(spark, work_dir):
    from editlake.schemas import FEED_PAGE_SCHEMA
    from editlake.sources.feed import MAX_PAGES, explode_pages
    # made-up pages: every one has a token, the last allowed one too
    body = '{"continue": {"rccontinue": "t"}, "query": {"recentchanges": [{"rcid": %d}]}}'
    time = "timestamp'2026-02-01 10:00:00'"
    pages = spark.range(1, MAX_PAGES + 1).selectExpr(
        "7L AS landing_id", f"{time} AS window_start", "int(id) AS page_no", f"{time} AS fetched_at",
        f"format_string('{body}', id) AS body").select(*FEED_PAGE_SCHEMA.fieldNames())
    pages.write.parquet(f"{work_dir}/pages")
    got = SL.stream_page_explode(Warehouse(spark, f"{work_dir}/wh"), f"{work_dir}/pages", f"{work_dir}/ckpt")
    assert got.count() == MAX_PAGES
    assert rows(got) == rows(explode_pages(pages))


def test_streams_with_their_own_checkpoints_keep_each_others_dead_letters(spark, sf001, work_dir):
    wh = Warehouse(spark, f"{work_dir}/wh")
    for name in ("a", "b"):
        bad = read_table(spark, sf001, "raw_changes").limit(3)
        bad.selectExpr(*[f"'not json {name}' AS payload" if c == "payload" else c for c in bad.columns]).write.parquet(f"{work_dir}/{name}")
        SL.stream_change_ingest(wh, f"{work_dir}/{name}", f"{work_dir}/ckpt_{name}")
    assert sorted(r["raw_payload"] for r in wh.dead_letters().collect()) == ["not json a"] * 3 + ["not json b"] * 3


def made_pages(spark, pages, landing=7):
    """Made-up feed pages of one landing, one change each; a page has a token unless it is negative."""
    from editlake.schemas import FEED_PAGE_SCHEMA
    import datetime
    import json
    hour = datetime.datetime(2026, 2, 1, 10)
    rows = []
    for page in pages:
        n = abs(page)
        body = {"query": {"recentchanges": [{"rcid": 100 * landing + n, "title": f"P{n}", "user": "Ada", "type": "edit", "timestamp": "2026-02-01T10:30:00Z"},
                                            {"rcid": n}]}}
        rows.append((landing, hour, n, hour + datetime.timedelta(minutes=60 + n), json.dumps(body | ({"continue": {"rccontinue": f"t{n}"}} if page > 0 else {}))))
    schema = "landing_id bigint, window_start timestamp, page_no int, fetched_at timestamp, body string"
    return spark.createDataFrame(rows, schema).select(*FEED_PAGE_SCHEMA.fieldNames())


def test_pages_after_a_cut_are_loaded_when_they_come(spark, work_dir):
    from editlake.schemas import FEED_PAGE_SCHEMA
    from editlake.sources.archive import read_archive
    from editlake.sources.feed import explode_pages
    landing, ckpt = f"{work_dir}/pages", f"{work_dir}/ckpt"
    wh, unpacked = Warehouse(spark, f"{work_dir}/wh"), Warehouse(spark, f"{work_dir}/unpacked")
    counts = []
    # pages 1 to 20 look like a fetch that was cut; page 22 has to wait for 21; page 3 comes twice
    for step in (list(range(1, 21)), [-22], [21, 3], [1]):
        made_pages(spark, step).repartition(1).write.mode("append").parquet(landing)
        counts.append((SL.stream_page_ingest(wh, landing, ckpt).count(), SL.stream_page_explode(unpacked, landing, f"{ckpt}2").count()))
    assert counts == [(40, 40), (40, 40), (44, 44), (44, 44)]
    pages = made_pages(spark, [*range(1, 22), -22])
    assert rows(SL.stream_page_explode(unpacked, landing, f"{ckpt}2")) == rows(explode_pages(pages))
    batch = Warehouse(spark, f"{work_dir}/batch")
    assert rows(SL.stream_page_ingest(wh, landing, ckpt)) == rows(loads.feed_page_ingest(pages, batch))
    assert rows(wh.dead_letters()) == rows(batch.dead_letters())
    assert rows(loads.edit_tables(wh)) == rows(loads.edit_tables(batch))
    assert rows(read_archive(spark, wh.path("archive"))) == rows(read_archive(spark, batch.path("archive")))
    # nothing waits any more
    assert spark.read.schema(FEED_PAGE_SCHEMA).parquet(f"{wh.path('waiting_pages')}/*/1").count() == 0


def test_a_replayed_page_batch_finds_what_it_read_before(spark, work_dir):
    wh, ckpt = Warehouse(spark, work_dir), f"{work_dir}/ckpt"

    def take(pages, batch_id, done):
        found = SL.newly_complete_pages(made_pages(spark, pages), wh, ckpt, batch_id)
        if found is not None and done:
            SL.mark_loaded(found, wh, SL.batch_key(ckpt, batch_id))
        return [] if found is None else sorted(r["page_no"] for r in found.collect())

    assert take([1, 2], 0, True) == []
    assert [take([-3], 1, done) for done in (False, True, True)] == [[1, 2, 3]] * 3
    assert take([2], 2, True) == []


def test_log_of_running_results_is_compacted(spark, sf001, work_dir):
    from editlake.streaming.core import current_groups, run_running_aggregate
    dead = read_table(spark, sf001, "dead_letters")
    dead.repartition(12).write.parquet(f"{work_dir}/dead")
    counted = stream_files(spark, f"{work_dir}/dead", DEAD_LETTER_SCHEMA, max_files_per_trigger=1).groupBy("error").agg(F.count("*").alias("n"))
    run_running_aggregate(counted, f"{work_dir}/log", f"{work_dir}/ckpt", ["error"], compact_every=3)
    expected = dead.groupBy("error").agg(F.count("*").alias("n"))
    assert rows(current_groups(spark, f"{work_dir}/log", ["error"], counted.schema)) == rows(expected)
    # the last two turns at most
    assert spark.read.parquet(f"{work_dir}/log").agg(F.min("_batch")).first()[0] >= 6
    assert spark.read.parquet(f"{work_dir}/log").count() <= 6 * expected.count()


def test_streamed_error_shares_need_no_window(spark, sf001, work_dir):
    errors = SR.stream_dlq_errors(stream_files(spark, f"{sf001}/dead_letters.parquet", DEAD_LETTER_SCHEMA), work_dir)
    assert "Window" not in errors._jdf.queryExecution().toString()
