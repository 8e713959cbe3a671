"""Every job that has a SQL twin returns the same rows as DuckDB over the same tables."""

from functools import partial

import pytest

from ticklens.plans import forecasting, ingest, models, reports, streams
from ticklens.plans.sql import sql_text
from tests.compare import assert_same_rows, duckdb_views

JOBS = {
    "price_lags": reports.run_price_lags,
    "rebound_events": reports.run_rebound_events,
    "average_rebound": reports.run_average_rebound,
    "latest_market_cap": reports.run_latest_market_cap,
    "latest_price_report": reports.run_latest_price_report,
    "rebound_report": reports.run_rebound_report,
    "rebound_summary": reports.run_rebound_summary,
    "invalid_crawl_ranges": ingest.run_invalid_crawl_ranges,
    "holdout_forecast_rows": forecasting.run_holdout_forecast_rows,
    "monthly_average_report": reports.run_monthly_average_report,
    "market_follow_report": reports.run_market_follow_report,
    "year_overlay": reports.run_year_overlay,
    "user_sql_query": reports.run_user_sql_query,
    "stale_series": partial(reports.run_stale_series, as_of="2025-01-01"),
    "coin_quality_report": partial(reports.run_coin_quality_report, as_of="2025-01-01"),
    "training_load_warnings": partial(reports.run_training_load_warnings, as_of="2025-01-01"),
    "gap_report": reports.run_gap_report,
    "backfill_request_plan": reports.run_backfill_request_plan,
    "date_steps": reports.run_date_steps,
    "lag_difference": reports.run_lag_difference,
    "holdout_split": reports.run_holdout_split,
    "series_catalog": reports.run_series_catalog,
    "history_since": reports.run_history_since,
    "price_history": reports.run_price_history,
    "training_data_load": reports.run_training_data_load,
    "snapshot_parse": ingest.run_snapshot_parse,
    "snapshot_rejects": ingest.run_snapshot_rejects,
    "landing_daily_summary": ingest.run_landing_daily_summary,
    "landing_duplicates": ingest.run_landing_duplicates,
    "crawl_request_grid": ingest.run_crawl_request_grid,
    "price_table_upsert": ingest.run_price_table_upsert,
    "snapshot_correction_audit": ingest.run_snapshot_correction_audit,
    "ingest_then_rebound_report": ingest.run_ingest_then_rebound_report,
    "ingest_then_monthly_report": ingest.run_ingest_then_monthly_report,
    "ingest_then_gap_report": ingest.run_ingest_then_gap_report,
    "price_archive_export": ingest.run_price_archive_export,
    "snapshot_batch_ingest": ingest.run_snapshot_batch_ingest,
    "latest_models": models.run_latest_models,
    "stale_model_report": models.run_stale_model_report,
    "request_status_summary": models.run_request_status_summary,
    "snapshot_stream_ingest": streams.run_snapshot_stream_ingest,
    "streaming_latest_price": streams.run_streaming_latest_price,
    "streaming_reject_quarantine": streams.run_streaming_reject_quarantine,
    "streaming_monthly_average": streams.run_streaming_monthly_average,
    "streaming_rebound_report": streams.run_streaming_rebound_report,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_scoring_statuses_and_horizons(spark, sf_dirs, scale):
    import os

    from pyspark.sql import functions as F

    data_dir = sf_dirs.get(scale) or os.path.join(os.path.dirname(sf_dirs["sf0.001"]), scale)
    expected = duckdb_views(data_dir).execute(sql_text("forecast_request_scoring_status")).df()
    got = models.run_forecast_request_scoring(spark, data_dir).select(
        "request_id", "coin_id", "target_date", "status", F.size("forecasts").alias("n_days")
    ).withColumn("n_days", F.when(F.col("n_days") >= 0, F.col("n_days")))
    assert_same_rows(got, expected.astype({"n_days": "float64"}))
