"""The model registry folder: append-only Parquet, one row per fit, kept forever."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens import schemas
from ticklens.sources import fs

# Folder-name label of a fit time, as used in model file names.
FIT_LABEL_PATTERN = "yyyy-MM-dd HH-mm-ss"


def append_fits(fits: DataFrame, path: str) -> None:
    """Append fit rows to the registry at ``path``; earlier rows are never touched."""
    fits.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MODEL_FITS.fields]).write.mode("append").parquet(path)


def publish_fits(spark: SparkSession, fits: DataFrame, path: str) -> None:
    """Append the fits whose ``run_id`` the registry doesn't hold yet, so publishing twice changes nothing."""
    append_fits(fits.join(read_registry(spark, path).select("run_id"), "run_id", "left_anti"), path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Every fit in the registry, with the registry schema."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schemas.MODEL_FITS)
    return spark.read.schema(schemas.MODEL_FITS).parquet(path)


def fit_labels(fits: DataFrame) -> DataFrame:
    """Each fit's time label and file name: ``<model_name>_<yyyy-MM-dd HH-mm-ss>``."""
    label = F.date_format("fit_ts", FIT_LABEL_PATTERN)
    return fits.select("run_id", "model_name", label.alias("fit_label"),
                       F.concat_ws("_", "model_name", label).alias("file_name"))
