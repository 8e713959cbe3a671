"""Jobs that prepare series for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators import training_set
from ticklens.plans.ingest import upserted_prices
from ticklens.session import new_work_dir
from ticklens.sources import read_table


def run_training_set_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Gap-free daily prices and volumes from everything stored and landed, written to ``path`` and read back."""
    path = path or f"{new_work_dir(spark, 'training')}/training_set"
    training_set.training_set(upserted_prices(spark, data_dir, "training")).write.parquet(path)
    return spark.read.parquet(path)


def run_season_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and strength of the strongest cycle of every training series."""
    return training_set.season_lengths(read_table(spark, data_dir, "ready_prices"))
