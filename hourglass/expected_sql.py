"""Expected results stated as SQL (DuckDB dialect) for many queries.

Each statement is a ``.sql`` file beside the code of its query, named for
what it computes, and reads the tables as views named after them.  Tests run
these statements on DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def expected_sql(package: str, name: str) -> str:
    """The statement in ``hourglass/<package>/<name>.sql``."""
    return (_ROOT / package / f"{name}.sql").read_text()


# Query name -> (package, file) of the statement of its result.
EXPECTED_SQL = {
    "hourly_fact": ("plans", "hourly_fact"),
    "marketing_roi": ("plans", "marketing_roi"),
    "job_funnel": ("plans", "job_funnel"),
    "hourly_trend": ("plans", "hourly_trend"),
    "hourly_trend_merged": ("plans", "hourly_trend_merged"),
    "kpi_total_clicks": ("plans", "kpi_total_clicks"),
    "kpi_total_applications": ("plans", "kpi_total_applications"),
    "kpi_total_spend": ("plans", "kpi_total_spend"),
    "source_reconciliation": ("plans", "source_reconciliation"),
    "sink_high_water_mark": ("plans", "sink_high_water_mark"),
    "daily_summary_from_log": ("plans", "daily_summary_from_log"),
    "roi_from_log": ("plans", "roi_from_log"),
    "funnel_from_log": ("plans", "funnel_from_log"),
    "top_jobs_from_log": ("plans", "top_jobs_from_log"),
    "company_daily_spend": ("plans", "company_daily_spend"),
    "campaign_daily_performance": ("plans", "campaign_daily_performance"),
    "hour_of_day_profile": ("plans", "hour_of_day_profile"),
    "bid_range_audit": ("plans", "bid_range_audit"),
    "spend_since_last_application": ("plans", "spend_since_last_application"),
    "publisher_tier_spend": ("plans", "publisher_tier_spend"),
    "publisher_profile_lookup": ("plans", "publisher_profile_lookup"),
    "distinct_publishers": ("plans", "distinct_publishers"),
    "weighted_assignment": ("plans", "weighted_assignment"),
    "impute_job_keys": ("operators", "impute_job_keys"),
    "tracking_validation_report": ("operators", "tracking_validation_report"),
    "orphan_keys_report": ("operators", "orphan_keys_report"),
    "duplicate_event_report": ("operators", "duplicate_event_report"),
    "track_label_profile": ("operators", "track_label_profile"),
    "timeuuid_event_time": ("operators", "timeuuid_event_time"),
    "tracking_dedup": ("operators", "tracking_dedup"),
    "stream_decode": ("streaming", "stream_decode"),
    "stream_kpi_totals": ("streaming", "stream_kpi_totals"),
    "stream_publisher_spend": ("streaming", "stream_publisher_spend"),
    "stream_job_funnel": ("streaming", "stream_job_funnel"),
    "stream_late_events": ("streaming", "stream_late_events"),
    "stream_to_sink": ("streaming", "stream_to_sink"),
    "message_lateness": ("plans", "message_lateness"),
    "incremental_load": ("plans", "incremental_load"),
    "incremental_catch_up": ("plans", "incremental_catch_up"),
    "continuous_load": ("plans", "continuous_load"),
    "day_restatement": ("plans", "day_restatement"),
    "sink_company_backfill": ("plans", "sink_company_backfill"),
    "fact_compaction": ("plans", "fact_compaction"),
    "hourly_trend_panel": ("plans", "hourly_trend_panel"),
    "marketing_roi_panel": ("plans", "marketing_roi_panel"),
    "top_jobs_panel": ("plans", "top_jobs_panel"),
    "source_high_water_mark": ("plans", "source_high_water_mark"),
    "batch_stamp": ("plans", "batch_stamp"),
    "late_event_audit": ("operators", "late_event_audit"),
    "stream_windowed_hourly": ("streaming", "stream_windowed_hourly"),
    "stream_dedup": ("streaming", "stream_dedup"),
    "stream_fact_deduplicated": ("streaming", "stream_fact_deduplicated"),
    "message_quarantine": ("streaming", "message_quarantine"),
    "change_feed_to_fact": ("plans", "change_feed_to_fact"),
    "tracking_quarantine": ("operators", "tracking_quarantine"),
    "fact_merge_increment": ("plans", "fact_merge_increment"),
    "fact_validation_report": ("operators", "fact_validation_report"),
    "publisher_spend_anomalies": ("plans", "publisher_spend_anomalies"),
    "dashboard_refresh": ("plans", "dashboard_refresh"),
    "fact_repair": ("plans", "fact_repair"),
    "batch_stream_merge": ("plans", "batch_stream_merge"),
    "click_bursts": ("plans", "click_bursts"),
    "timeuuid_feed_to_fact": ("plans", "timeuuid_feed_to_fact"),
    "stream_spend_alerts": ("streaming", "stream_spend_alerts"),
    "stream_replay": ("streaming", "stream_replay"),
    "log_archive": ("plans", "log_archive"),
    "quarantine_recovery": ("streaming", "quarantine_recovery"),
    "stream_click_attribution": ("streaming", "stream_click_attribution"),
}

# Statements that leave out a column the query fills from the clock.
PARTIAL_SQL = {
    "microbatch_fact": (("operators", "microbatch_fact"), ["updated_at"]),
}


def all_expected_sql() -> dict[str, str]:
    return {name: expected_sql(pkg, file) for name, (pkg, file) in EXPECTED_SQL.items()}
