"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the given tables as ``<name>.parquet``.  Report jobs
read them and return a lazy DataFrame.  Load jobs lay a new warehouse under the session's
``spark.checkpoint.dir`` over the given tables, run the load there, and return its result.
The given tables are read in place; only what the load touches is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake.operators import changes as C
from editlake.operators.dedupe import dedupe_latest, dedupe_tables
from editlake.plans import checks, loads
from editlake.plans import reports as R
from editlake.plans import heavy_hitters, page_history
from editlake.session import apply_job_conf, checkpoint_root, new_work_dir
from editlake.sources import archive, feed
from editlake.sources.tables import Warehouse, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, name)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "raw_changes")


def _human(spark, d):
    return _t(spark, d, "human_edits")


def _bots(spark, d):
    return _t(spark, d, "bot_edits")


def _warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    apply_job_conf(spark)
    return Warehouse(spark, new_work_dir(spark, purpose), base=tables_dir)


# --------------------------------------------------------------- reports

def load_health(spark, d):
    return R.load_health(_human(spark, d), _bots(spark, d), _t(spark, d, "dead_letters"))


def hourly_ingestion(spark, d):
    return R.hourly_ingestion(_human(spark, d))


def hourly_ingestion_brief(spark, d):
    return R.hourly_ingestion_brief(_human(spark, d))


def editor_segments(spark, d):
    return R.editor_segments(_human(spark, d))


def editor_segments_brief(spark, d):
    return R.editor_segments_brief(_human(spark, d))


def editor_segments_all(spark, d):
    return R.editor_segments(_human(spark, d), limit=None)


def edit_wars(spark, d):
    return R.edit_wars(_human(spark, d))


def vandalism_risk(spark, d):
    return R.vandalism_risk(_human(spark, d))


def vandalism_risk_brief(spark, d):
    return R.vandalism_risk_brief(_human(spark, d))


def bot_vs_human(spark, d):
    return R.bot_vs_human(_human(spark, d), _bots(spark, d))


def bot_vs_human_brief(spark, d):
    return R.bot_vs_human_brief(_human(spark, d), _bots(spark, d))


def namespace_breakdown(spark, d):
    return R.namespace_breakdown(_human(spark, d))


def namespace_breakdown_brief(spark, d):
    return R.namespace_breakdown_brief(_human(spark, d))


def dedup_audit(spark, d):
    return R.dedup_audit(_human(spark, d), _bots(spark, d))


def rolling_volume(spark, d):
    return R.rolling_volume(_human(spark, d))


def rolling_volume_range(spark, d):
    return R.rolling_volume_range(_human(spark, d))


def dlq_errors(spark, d):
    return R.dlq_errors(_t(spark, d, "dead_letters"))


def null_profile(spark, d):
    return R.null_profile(_human(spark, d))


def duplicate_rate(spark, d):
    return R.duplicate_rate(_human(spark, d), _bots(spark, d))


def top_articles(spark, d):
    return R.top_articles(_human(spark, d))


def edit_summary(spark, d):
    return R.edit_summary(_human(spark, d))


def load_lag(spark, d):
    return R.load_lag(_human(spark, d))


def daily_bot_share(spark, d):
    return R.daily_bot_share(_human(spark, d), _bots(spark, d))


def cross_table_events(spark, d):
    return R.cross_table_events(_human(spark, d), _bots(spark, d))


def missing_windows(spark, d):
    return R.missing_windows(_human(spark, d), _bots(spark, d), _t(spark, d, "raw_changes"))


def load_latency(spark, d):
    return R.load_latency(_human(spark, d))


def title_padding_audit(spark, d):
    return R.title_padding_audit(_human(spark, d))


# ------------------------------------------------------- approximate reports

def approx_bot_vs_human(spark, d):
    return R.bot_vs_human(_human(spark, d), _bots(spark, d), approx=True)


def approx_namespace_breakdown(spark, d):
    return R.namespace_breakdown(_human(spark, d), approx=True)


def approx_edit_summary(spark, d):
    return R.edit_summary(_human(spark, d), approx=True)


def approx_duplicate_rate(spark, d):
    return R.duplicate_rate(_human(spark, d), _bots(spark, d), approx=True)


def approx_top_articles(spark, d):
    return heavy_hitters.approx_top_articles(_human(spark, d))


# ----------------------------------------------------- deduplicated reports

def edit_dedupe_latest(spark, d):
    return dedupe_tables({"human_edits": _human(spark, d), "bot_edits": _bots(spark, d)})


def deduped_bot_vs_human(spark, d):
    return R.bot_vs_human(dedupe_latest(_human(spark, d)), dedupe_latest(_bots(spark, d)))


def deduped_edit_wars(spark, d):
    return R.edit_wars(dedupe_latest(_human(spark, d)))


def deduped_editor_segments(spark, d):
    # stored, so that the table is reduced once for both the ranks and the number of editors
    checkpoint_root(spark)
    return R.segment_editors(R.editor_activity(dedupe_latest(_human(spark, d))).checkpoint())


# -------------------------------------------------------- change handling

def change_validation(spark, d):
    return C.validate_changes(_raw(spark, d))


def change_enrichment(spark, d):
    raw = _raw(spark, d)
    return C.enrich_changes(C.validate_changes(raw).filter(F.col("error").isNull()).drop("error"))


def bot_classification(spark, d):
    return C.classify_bots(_raw(spark, d))


def change_routing(spark, d):
    return C.route_changes(_raw(spark, d))


def route_counts(spark, d):
    return C.route_counts(_raw(spark, d))


def window_select(spark, d):
    return C.select_window(_raw(spark, d))


def route_rule_impact(spark, d):
    return checks.route_rule_impact(_raw(spark, d))


def feed_vandalism_alerts(spark, d):
    return checks.feed_vandalism_alerts(_raw(spark, d))


def feed_page_explode(spark, d):
    return feed.explode_pages(_t(spark, d, "feed_pages"))


def window_cap(spark, d):
    return feed.cap_window(_t(spark, d, "feed_pages"), feed.MAX_PAGES)


def hourly_ingest(spark, d):
    """Load the newest hour window found in raw_changes."""
    raw = _raw(spark, d)
    wh = _warehouse(spark, d, "hourly-ingest")
    window = raw.agg(F.max("window_start")).first()[0]
    return loads.hourly_ingest(raw, wh, window)


def backfill_ingest(spark, d):
    wh = _warehouse(spark, d, "backfill-ingest")
    return loads.backfill_ingest(_raw(spark, d), wh)


def feed_page_ingest(spark, d):
    wh = _warehouse(spark, d, "feed-page-ingest")
    return loads.feed_page_ingest(_t(spark, d, "feed_pages"), wh)


def warehouse_hourly_runs(spark, d):
    wh = _warehouse(spark, d, "hourly-runs")
    return loads.hourly_runs(_raw(spark, d), wh)


def bot_account_correction(spark, d):
    apply_job_conf(spark)
    return loads.correct_bot_accounts(_human(spark, d), _bots(spark, d), Warehouse(spark, new_work_dir(spark, "bot-accounts")))


def edit_table_upsert(spark, d):
    wh = _warehouse(spark, d, "edit-table-upsert")
    return loads.edit_table_upsert(_raw(spark, d), wh)


def dead_letter_reprocess(spark, d):
    wh = _warehouse(spark, d, "dead-letter-reprocess")
    return loads.dead_letter_reprocess(wh)


def archive_write(spark, d):
    apply_job_conf(spark)
    wh = Warehouse(spark, new_work_dir(spark, "archive-write"))
    return loads.archive_runs(_raw(spark, d), wh)


def archive_replay(spark, d):
    apply_job_conf(spark)
    wh = Warehouse(spark, new_work_dir(spark, "archive-replay"))
    tables, _ = loads.replay_into(_t(spark, d, "archive_lines"), wh)
    return tables


def archive_consistency(spark, d):
    return loads.archive_consistency(_t(spark, d, "archive_lines"), _human(spark, d), _bots(spark, d))



def archive_field_audit(spark, d):
    """Field by field, what a reload of the archived lines would lose."""
    return (archive.audit_fields(_t(spark, d, "archive_lines"), "archive_lines")
            .unionByName(archive.audit_fields(_t(spark, d, "legacy_lines"), "legacy_lines")))


# --------------------------------------------------------------- editors and articles over time

def editor_retention(spark, d):
    return R.editor_retention(_human(spark, d))


def _all_human(spark, d):
    return _human(spark, d).unionByName(_t(spark, d, "history_edits"))


def page_revert_chains(spark, d):
    return page_history.page_revert_chains(_all_human(spark, d))


def editor_conflicts(spark, d):
    return page_history.editor_conflicts(_all_human(spark, d))


def editor_sessions(spark, d):
    return page_history.editor_sessions(_all_human(spark, d))


def revert_risk(spark, d):
    return page_history.revert_risk(_all_human(spark, d))


def deletion_repairs(spark, d):
    return page_history.deletion_repairs(_all_human(spark, d).unionByName(_bots(spark, d)))


def article_velocity(spark, d):
    return page_history.article_velocity(_all_human(spark, d))


def load_reconciliation(spark, d):
    return checks.load_reconciliation(_raw(spark, d), _t(spark, d, "feed_pages"), _human(spark, d), _bots(spark, d))


def warehouse_rebuild(spark, d):
    """Build a new warehouse from all archives, stored tables, raw changes and landed pages."""
    apply_job_conf(spark)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse-rebuild"))
    columns = ["payload", "window_start", "ingested_at"]
    raw = _raw(spark, d).select(*columns).unionByName(feed.explode_pages(_t(spark, d, "feed_pages")).select(*columns))
    lines = _t(spark, d, "archive_lines").unionByName(_t(spark, d, "legacy_lines"))
    return loads.rebuild_warehouse(wh, _all_human(spark, d), _bots(spark, d), lines, raw, _t(spark, d, "dead_letters"))
