"""Streaming entry points: ``job(spark, tables_dir) -> DataFrame``.

Each job streams one given table (``<tables_dir>/<name>.parquet``) with a
fresh checkpoint under the session's ``spark.checkpoint.dir``, processes
everything available, and returns the result the stream has built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editlake.schemas import DEAD_LETTER_SCHEMA, EDIT_SCHEMA, RAW_CHANGE_SCHEMA
from editlake.session import apply_job_conf, new_work_dir
from editlake.sources.tables import Warehouse
from editlake.streaming import loads, reports
from editlake.streaming.core import stream_files


def _source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _work(spark: SparkSession, purpose: str) -> str:
    apply_job_conf(spark)
    return new_work_dir(spark, purpose)


def stream_change_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _work(spark, "stream-change-ingest")
    wh = Warehouse(spark, f"{work}/warehouse", base=tables_dir)
    return loads.stream_change_ingest(wh, _source(tables_dir, "raw_changes"), f"{work}/checkpoint")


def stream_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _work(spark, "stream-page-ingest")
    wh = Warehouse(spark, f"{work}/warehouse", base=tables_dir)
    return loads.stream_page_ingest(wh, _source(tables_dir, "feed_pages"), f"{work}/checkpoint")


def stream_page_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _work(spark, "stream-page-explode")
    wh = Warehouse(spark, f"{work}/warehouse")
    return loads.stream_page_explode(wh, _source(tables_dir, "feed_pages"), f"{work}/checkpoint")


def _edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_files(spark, _source(tables_dir, "human_edits"), EDIT_SCHEMA)


def stream_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _work(spark, "stream-route-counts")
    raw = stream_files(spark, _source(tables_dir, "raw_changes"), RAW_CHANGE_SCHEMA)
    return reports.stream_route_counts(raw, work)


def stream_hourly_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_hourly_ingestion(_edits(spark, tables_dir), _work(spark, "stream-hourly-ingestion"))


def stream_dlq_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _work(spark, "stream-dlq-errors")
    dead = stream_files(spark, _source(tables_dir, "dead_letters"), DEAD_LETTER_SCHEMA)
    return reports.stream_dlq_errors(dead, work)


def stream_latest_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_latest_per_event(_edits(spark, tables_dir), _work(spark, "stream-latest-per-event"))


def stream_vandalism_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_vandalism_alerts(_edits(spark, tables_dir), _work(spark, "stream-vandalism-alerts"))


def stream_namespace_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_namespace_counts(_edits(spark, tables_dir), _work(spark, "stream-namespace-counts"))


def stream_edit_war_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_edit_war_scores(_edits(spark, tables_dir), _work(spark, "stream-edit-war-scores"))
