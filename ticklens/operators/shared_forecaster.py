"""One next-day forecaster for all series, learned from all of them together.

The model is a linear regression of a day's relative price change on the series' own
earlier changes: those of the last week one by one, and the mean change on each day of the
week over the last eight.  Changes have no unit, so cheap and dear coins, and long and
short series, share the same few coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.operators.series import holdout_split

WEEK, WEEKS = 7, 8
#: Larger changes count as this much, so that one wrong price does not shape the model.
LARGEST_CHANGE = 0.5

_RECENT = [f"change_{k}" for k in range(1, WEEK + 1)]
_WEEKLY = [f"weekly_{k}" for k in range(1, WEEK + 1)]


def _change(price: Column, before: Column) -> Column:
    change = F.try_divide(price, before) - 1
    # greatest and least pass over NULL, and an unknown change must stay unknown.
    return F.when(change.isNotNull(), F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), change)))


def with_earlier_changes(prices: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Every row with ``split``, ``last_price`` (the newest earlier price), its change from it, and the model's inputs.

    Inputs come from earlier rows alone.  A row without a price repeats the last one, and
    changes from before the series began count as 0.
    """
    ordered = Window.partitionBy("coin_id").orderBy("date")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    known = holdout_split(prices, test_fraction).select(
        "coin_id", "date", "usd_price", "split", F.last("usd_price", ignorenulls=True).over(earlier).alias("last_price")
    )
    changed = known.withColumn("change", _change(F.col("usd_price"), F.col("last_price")))
    past = F.collect_list(F.coalesce("change", F.lit(0.0))).over(ordered.rowsBetween(-WEEK * WEEKS, -1))
    ago = lambda k: F.coalesce(F.get("past", F.size("past") - k), F.lit(0.0))
    return changed.withColumn("past", past).select(
        "coin_id", "date", "usd_price", "split", "last_price", "change",
        *[ago(k).alias(name) for k, name in enumerate(_RECENT, 1)],
        *[(sum(ago(k + WEEK * w) for w in range(WEEKS)) / WEEKS).alias(name) for k, name in enumerate(_WEEKLY, 1)],
    )


def train(rows: DataFrame) -> PipelineModel:
    """The forecaster that fits the ``train`` rows of :func:`with_earlier_changes` best.

    One made row in which nothing changes joins them, so that a history without any price
    gives a forecaster too: one that expects no change.
    """
    inputs = ["change", *_RECENT, *_WEEKLY]
    learned = rows.where("split = 'train' AND change IS NOT NULL").select(*inputs)
    still = rows.sparkSession.range(1).select(*[F.lit(0.0).alias(name) for name in inputs])
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs[1:], outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="change", predictionCol="expected", solver="normal", regParam=1e-6),
    ]).fit(learned.unionByName(still))


def forecast_next_day(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The price that the model expects on each row's day; NULL only without an earlier price."""
    return model.transform(rows).select(
        "coin_id", "date", "usd_price", "last_price", (F.col("last_price") * (1 + F.col("expected"))).alias("forecast")
    )
