"""The forecaster that all series share: held-out accuracy, and nothing learned from the days it forecasts."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ticklens import schemas
from ticklens.operators import shared_forecaster
from ticklens.plans.forecasting import run_shared_forecaster_training

D = dt.date(2024, 2, 27)


def series(coin, prices):
    return [(coin, D + dt.timedelta(days=i), p) for i, p in enumerate(prices)]


def forecasts(spark, rows):
    known = shared_forecaster.with_earlier_changes(spark.createDataFrame(rows, schemas.READY_PRICES))
    got = shared_forecaster.forecast_next_day(shared_forecaster.train(known), known.where("split = 'test'"))
    return {(r.coin_id, (r.date - D).days): (r.last_price, r.forecast) for r in got.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_held_out_forecasts_beat_the_last_price(spark, sf_dirs, tmp_path, scale):
    path = str(tmp_path / "model")
    got = run_shared_forecaster_training(spark, sf_dirs[scale], path).where("last_price IS NOT NULL AND usd_price <> 0")
    error = lambda name: F.avg(F.pow(F.col(name) / F.col("usd_price") - 1, 2))
    ours, last = got.agg(error("forecast"), error("last_price")).first()
    assert ours < 0.95 * last
    assert os.path.isdir(path) and PipelineModel.load(path).stages


def test_forecasts_use_earlier_days_only(spark):
    weekly = [10 + (i % 7) + 0.01 * i for i in range(60)]
    one = forecasts(spark, series("a", weekly))
    changed = forecasts(spark, series("a", weekly[:55] + [999.0] * 5))
    assert len(one) == 12
    # Days 48 to 55 come before or on the first changed price, which is no part of their forecasts or of the model.
    assert all(one["a", day] == pytest.approx(changed["a", day]) for day in range(48, 56))
    assert one["a", 57] != pytest.approx(changed["a", 57])


def test_odd_series(spark):
    rows = series("none", [None] * 10) + series("nan", [2.0] * 8 + [float("nan"), 2.0]) + series("zero", [0.0] * 5) + series("one", [1.0])
    got = forecasts(spark, rows)
    assert got == {
        ("none", 8): (None, None), ("none", 9): (None, None), ("nan", 8): (2.0, 2.0), ("nan", 9): (2.0, 2.0), ("zero", 4): (0.0, 0.0),
    }
    assert forecasts(spark, []) == {}
