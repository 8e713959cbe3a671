"""Run a user's SQL text over frames registered under names of their choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword frame as a temporary view and run ``text``.

    Example: ``sql_query(spark, "SELECT coin_id, avg(usd_price) FROM prices GROUP BY 1",
    prices=df)``.  The query is planned by Catalyst like any other frame, so
    filters and projections still reach the Parquet scan.
    """
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)
