"""Alerts on landing prices that lie outside what each coin's newest model expects."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.operators.registry import MODEL_LISTS, forecast_paths, newest_fit_per_coin
from ticklens.operators.snapshots import accepted_rows, classify_snapshots
from ticklens.sources.partitioned import KeyedTable
from ticklens.streaming.ingest import run_batches, snapshot_stream

ALERTS = KeyedTable(
    T.StructType(
        [
            T.StructField("ingest_seq", T.LongType()),
            T.StructField("coin_id", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("usd_price", T.DoubleType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("forecast", T.DoubleType()),
            T.StructField("lower", T.DoubleType()),
            T.StructField("upper", T.DoubleType()),
            T.StructField("month", T.StringType()),
        ]
    ),
    "month", ("ingest_seq",), "ingest_seq",
)


def price_alerts(prices: DataFrame, fits: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The price rows outside the prediction bounds of their coin's newest model, for days after its training data.

    Bounds cover ``1 - alpha``.  Only the newest fit of a coin that didn't fail counts; if it
    lacks its last day, variance or a list, the coin raises no alerts.  Each model is forecast
    once, as far as the prices go.
    """
    complete = F.col("last_date").isNotNull() & F.col("sigma2").isNotNull() & ~F.isnan("sigma2")
    for name in MODEL_LISTS:
        complete = complete & F.col(name).isNotNull()
    prices = prices.where("usd_price IS NOT NULL")
    furthest = prices.groupBy("coin_id").agg(F.max("date").alias("until"))
    models = newest_fit_per_coin(fits).where(complete).join(furthest, "coin_id")
    paths = forecast_paths(models, "until").where("forecasts IS NOT NULL")
    step = F.datediff("date", "last_date") - 1
    half = F.lit(NormalDist().inv_cdf(1 - alpha / 2)) * F.sqrt(F.get("variances", step))
    judged = prices.join(paths, "coin_id").where("date > last_date").select(
        "ingest_seq", "coin_id", "date", "usd_price", "run_id", F.get("forecasts", step).alias("forecast"), half.alias("half")
    )
    bounded = judged.select(
        "ingest_seq", "coin_id", "date", "usd_price", "run_id", "forecast",
        (F.col("forecast") - F.col("half")).alias("lower"), (F.col("forecast") + F.col("half")).alias("upper"),
    )
    return bounded.where("usd_price < lower OR usd_price > upper")


def stream_price_alerts(spark: SparkSession, landing: str, fits: DataFrame, *, alerts_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Write an alert for every unexpected price among the landed files, then stop.

    Alerts are kept by landing, so a batch that runs twice, repeated rows and another
    order of arrival change nothing.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        alerts = price_alerts(accepted_rows(classify_snapshots(batch)), fits)
        ALERTS.merge(batch.sparkSession, alerts_path, alerts.withColumn("month", F.date_format("date", "yyyy-MM")))

    run_batches(snapshot_stream(spark, landing, max_files_per_trigger), handle, checkpoint)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts so far; none before the first."""
    if ALERTS.version(spark, path) is None:
        return spark.createDataFrame([], ALERTS.schema).drop("month")
    return ALERTS.read(spark, path).drop("month")
