"""Every public operator in one place.

``from ticklens import api`` gives the whole surface: readers and sinks,
reports, series windows, quality checks, snapshot ingest, diagnostics, model
fitting, the registry and streaming.  Each name is documented where it is
defined.
"""

from __future__ import annotations

from ticklens.operators.crawl import crawl_outcomes, invalid_ranges, request_grid
from ticklens.operators.diagnostics import autocorrelations as acf
from ticklens.operators.diagnostics import best_difference, diagnose, noise_band, order_report, stationarity_scan
from ticklens.operators.diagnostics import partial_autocorrelations as pacf
from ticklens.operators.forecasting import (
    DriftForecaster,
    Forecaster,
    apply_forecaster,
    evaluate_holdout,
    fit_random_walk,
    forecast_errors,
    holdout_forecasts,
)
from ticklens.operators.ingest import ingest_snapshots as ingest
from ticklens.operators.ingest import quarantine_rejects, read_quarantine, refresh_price_table
from ticklens.operators.market import market_changes, market_follow
from ticklens.operators.quality import backfill_request_plan, coin_quality_report, gap_report, stale_series
from ticklens.operators.quotes import market_quotes
from ticklens.operators.registry import backtest, choose_models, forecast_with_regressors, latest_models, registry_forecast, request_status_summary
from ticklens.operators.registry import forecast_models as forecast
from ticklens.operators.registry import score_requests as predict_requests
from ticklens.operators.registry import stale_model_report
from ticklens.operators.registry import with_bounds as forecast_intervals
from ticklens.operators.reports import (
    average_rebound,
    latest_market_cap,
    latest_prices,
    monthly_average,
    price_lags,
    rebound_events,
    rebound_report,
    rebound_summary,
)
from ticklens.operators.series import (
    date_steps,
    holdout_split,
    lag_difference,
    lag_differences,
    price_history,
    select_series,
    series_catalog,
    since,
    year_overlay,
)
from ticklens.operators.shared_forecaster import forecast_next_day, with_earlier_changes
from ticklens.operators.shared_forecaster import train as train_shared_forecaster
from ticklens.operators.snapshots import (
    classify_snapshots,
    correction_audit,
    landing_daily_summary,
    landing_duplicates,
    parse_snapshots,
    snapshot_rejects,
)
from ticklens.operators.training_set import season_lengths, training_set
from ticklens.sources.archive import archive_prices as archive_json
from ticklens.sources.archive import read_archive
from ticklens.sources.csv import read_prices_csv, write_prices_csv
from ticklens.sources.price_table import merge_prices, read_price_table, start_price_table, upsert_prices
from ticklens.sources.registry import append_fits as save_models
from ticklens.sources.registry import fit_labels, publish_fits, read_registry
from ticklens.sources.sql import sql_query
from ticklens.sources.tables import day_ranges, read_prices, read_prices_table, read_snapshots
from ticklens.streaming.alerts import price_alerts, stream_price_alerts
from ticklens.streaming.ingest import stream_ingest as ingest_incremental
from ticklens.streaming.ingest import stream_latest_price, stream_quarantine

__all__ = [name for name in dir() if not name.startswith("_") and name != "annotations"]
