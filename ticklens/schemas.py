"""Explicit schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

PRICES = T.StructType(
    [
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("usd_price", T.DoubleType(), True),
        T.StructField("full_response", T.StringType(), True),
        T.StructField("ingest_seq", T.LongType(), True),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("snap_date", T.DateType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

CRAWL_RANGES = T.StructType(
    [
        T.StructField("range_id", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("start_date", T.StringType(), False),
        T.StructField("end_date", T.StringType(), True),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("target_date", T.DateType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

_INTS = T.ArrayType(T.IntegerType(), True)
_DOUBLES = T.ArrayType(T.DoubleType(), True)

MODEL_FITS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("fit_ts", T.TimestampType(), False),
        T.StructField("arima_order", _INTS, False),
        T.StructField("seasonal_order", _INTS, False),
        T.StructField("method", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("n_obs", T.LongType(), False),
        T.StructField("last_date", T.DateType(), True),
        T.StructField("intercept", T.DoubleType(), True),
        T.StructField("ar", _DOUBLES, True),
        T.StructField("ma", _DOUBLES, True),
        T.StructField("seasonal_ar", _DOUBLES, True),
        T.StructField("seasonal_ma", _DOUBLES, True),
        T.StructField("sigma2", T.DoubleType(), True),
        T.StructField("recent_values", _DOUBLES, True),
        T.StructField("recent_errors", _DOUBLES, True),
    ]
)

VOLUME_FITS = T.StructType(
    [f for f in MODEL_FITS.fields if f.name not in ("method", "intercept")]
    + [T.StructField("beta", T.DoubleType(), True), T.StructField("recent_volumes", _DOUBLES, True)]
)

VOLUME_PLANS = T.StructType(
    [
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("volume_usd", T.DoubleType(), True),
    ]
)

READY_PRICES = T.StructType(PRICES.fields[:3])

TABLES = {
    "coin_prices": PRICES,
    "coin_snapshots": SNAPSHOTS,
    "crawl_ranges": CRAWL_RANGES,
    "forecast_requests": FORECAST_REQUESTS,
    "model_fits": MODEL_FITS,
    "volume_fits": VOLUME_FITS,
    "volume_plans": VOLUME_PLANS,
    "ready_prices": READY_PRICES,
}

PRICE_COLUMNS = ["coin_id", "date", "usd_price", "full_response", "ingest_seq"]
