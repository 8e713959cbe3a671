"""Registry forecasts, bounds and request scoring on small hand-built registries."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ticklens import schemas
from ticklens.operators import registry

ZIGZAG = [10.0, 12.0, 11.0, 13.0, 12.0, 14.0, 13.0, 15.0, 14.0, 16.0]


def fit_row(run_id, coin, order, seasonal=(0, 0, 0, 0), fit_ts=dt.datetime(2024, 2, 1), status="ok",
            last_date=dt.date(2024, 1, 10), values=ZIGZAG, errors=(), sigma2=24 / 9, ar=(), ma=(), intercept=None):
    name = coin + registry.model_name_suffix(order, seasonal)
    return Row(run_id=run_id, coin_id=coin, model_name=name, fit_ts=fit_ts, arima_order=list(order),
               seasonal_order=list(seasonal), method="css-ml", status=status, n_obs=len(values), last_date=last_date,
               intercept=intercept, ar=list(ar), ma=list(ma), seasonal_ar=[], seasonal_ma=[], sigma2=sigma2,
               recent_values=list(values), recent_errors=list(errors))


@pytest.fixture
def fits(spark):
    rows = [
        fit_row(1, "zig", (0, 1, 0)),
        fit_row(2, "seas", (0, 0, 0), (0, 1, 0, 2)),
        fit_row(3, "zig", (0, 1, 0), fit_ts=dt.datetime(2024, 1, 1)),
        fit_row(4, "zig", (1, 1, 1), status="failed", sigma2=None, values=[]),
        fit_row(5, "short", (2, 1, 0), values=[1.0, 2.0], ar=(0.1, 0.2)),
    ]
    return spark.createDataFrame(rows, schemas.MODEL_FITS)


def test_latest_models_prefers_newest_usable_fit(fits):
    got = {r.model_name: r.run_id for r in registry.latest_models(fits).collect()}
    assert got == {"zig_ARIMA_0.1.0_0.0.0.0": 1, "seas_ARIMA_0.0.0_0.1.0.2": 2, "short_ARIMA_2.1.0_0.0.0.0": 5}


def test_random_walk_forecast_and_bounds(fits):
    out = registry.registry_forecast_intervals(fits, dt.date(2024, 1, 12)).where("model_name LIKE 'zig%'")
    rows = sorted(out.collect(), key=lambda r: r.step)
    assert [r.date for r in rows] == [dt.date(2024, 1, 11), dt.date(2024, 1, 12)]
    assert [r.forecast for r in rows] == [16.0, 16.0]
    assert rows[0].upper - rows[0].forecast == pytest.approx(3.200608, abs=1e-6)
    assert rows[1].upper - rows[1].forecast == pytest.approx(4.526343, abs=1e-6)


def test_seasonal_random_walk_repeats_the_last_season(fits):
    out = registry.registry_forecast(fits, dt.date(2024, 1, 13)).where("coin_id = 'seas'")
    assert [r.forecast for r in sorted(out.collect(), key=lambda r: r.step)] == [14.0, 16.0, 14.0]


def test_history_shorter_than_the_ar_span_gives_no_rows(fits):
    assert registry.registry_forecast(fits, dt.date(2024, 3, 1)).where("coin_id = 'short'").count() == 0


def test_target_not_after_history_gives_no_rows(fits):
    assert registry.registry_forecast(fits, dt.date(2024, 1, 10)).count() == 0


def test_request_scoring(spark, fits):
    requests = spark.createDataFrame(
        [
            (1, "zig", dt.date(2024, 1, 12), dt.datetime(2024, 1, 11)),
            (1, "zig", dt.date(2024, 1, 12), dt.datetime(2024, 1, 11)),
            (2, "zig", dt.date(2024, 1, 10), dt.datetime(2024, 1, 11)),
            (3, "nobody", dt.date(2024, 1, 12), dt.datetime(2024, 1, 11)),
        ],
        schemas.FORECAST_REQUESTS,
    )
    got = {r.request_id: r for r in registry.score_requests(requests, fits, (0, 1, 0)).collect()}
    assert got[1].status == "ok"
    assert got[1].forecasts == {dt.date(2024, 1, 11): 16.0, dt.date(2024, 1, 12): 16.0}
    assert (got[2].status, got[2].forecasts) == ("target_not_after_history", None)
    assert (got[3].status, got[3].forecasts) == ("no_model", None)


def test_registry_append_keeps_every_row_unchanged(spark, fits, tmp_path):
    from ticklens.sources.registry import append_fits, fit_labels, read_registry

    stamped = fits.withColumn("fit_ts", fits.fit_ts + F.expr("INTERVAL 123456 MICROSECONDS"))
    path = str(tmp_path / "registry")
    append_fits(stamped, path)
    append_fits(stamped, path)
    back = read_registry(spark, path)
    assert back.count() == 2 * stamped.count()
    original = sorted(tuple(r) for r in stamped.collect())
    twice = sorted(tuple(r) for r in back.collect())
    assert twice[::2] == original and twice[1::2] == original
    failed = [r for r in back.collect() if r.status == "failed"][0]
    assert failed.sigma2 is None and failed.recent_values == []
    labels = {r.run_id: r for r in fit_labels(stamped).collect()}
    assert labels[1].fit_label == "2024-02-01 00-00-00"
    assert labels[1].file_name == "zig_ARIMA_0.1.0_0.0.0.0_2024-02-01 00-00-00"


def test_a_newer_fit_without_coefficients_does_not_replace_a_good_one(fits):
    newer = fits.where("model_name = 'zig_ARIMA_0.1.0_0.0.0.0'").limit(1).withColumns(
        {"run_id": F.lit(900).cast("long"), "fit_ts": F.lit("2030-01-01").cast("timestamp"), "status": F.lit("too_short")}
    )
    newest = {r.model_name: r.run_id for r in registry.latest_models(fits.unionByName(newer)).collect()}
    assert newest == {r.model_name: r.run_id for r in registry.latest_models(fits).collect()}


def test_stale_model_report_statuses(spark):
    d = dt.date(2024, 1, 10)
    prices = spark.createDataFrame(
        [(c, d, 1.0, None, 1) for c in ("current", "behind", "nomodel", "onlyfailed", "nodate")], schemas.PRICES
    )
    fits = spark.createDataFrame(
        [
            fit_row(1, "current", (0, 1, 0), last_date=d),
            fit_row(2, "behind", (0, 1, 0), last_date=d - dt.timedelta(days=3)),
            fit_row(3, "behind", (1, 1, 1), fit_ts=dt.datetime(2023, 1, 1), last_date=d),
            fit_row(4, "onlyfailed", (0, 1, 0), status="failed"),
            fit_row(5, "nodate", (0, 1, 0), last_date=None, values=[]),
        ],
        schemas.MODEL_FITS,
    )
    got = {r.coin_id: (r.status, r.run_id) for r in registry.stale_model_report(prices, fits).collect()}
    assert got == {"current": ("current", 1), "behind": ("behind", 2), "nomodel": ("no_model", None),
                   "onlyfailed": ("no_model", None), "nodate": ("behind", 5)}


def test_a_request_beyond_a_short_history_gets_days_without_prices(spark, fits):
    rows = [(1, "short", dt.date(2024, 1, 12), dt.datetime(2024, 1, 11))]
    requests = spark.createDataFrame(rows, schemas.FORECAST_REQUESTS)
    [row] = registry.score_requests(requests, fits, (2, 1, 0)).collect()
    assert (row.status, row.forecasts) == ("ok", {dt.date(2024, 1, 11): None, dt.date(2024, 1, 12): None})


def test_forecasts_with_regressors(spark):
    def fit(run_id, coin, order, beta, volumes, **more):
        row = fit_row(run_id, coin, order, **more).asDict() | {"beta": beta, "recent_volumes": volumes}
        return [row[name] for name in schemas.VOLUME_FITS.names]

    nan = float("nan")
    rows = [
        fit(1, "walk", (0, 1, 0), 2.0, [3.0]),
        fit(2, "walk", (0, 1, 0), 9.0, [3.0], fit_ts=dt.datetime(2023, 1, 1)),
        fit(3, "ar", (1, 0, 0), 1.0, [1.0, 4.0, 6.0], ar=[0.5], values=[0.0, 7.0]),
        fit(4, "no beta", (0, 1, 0), None, [3.0]),
        fit(5, "few volumes", (0, 2, 0), 1.0, [3.0]),
    ]
    fits = spark.createDataFrame(rows, schemas.VOLUME_FITS)
    day = lambda n: dt.date(2024, 1, 10 + n)
    plans = [("walk", day(1), 4.0), ("walk", day(1), 4.0), ("walk", day(2), None), ("walk", day(3), nan), ("walk", day(5), 0.0),
             ("ar", day(1), 10.0), ("ar", day(2), 20.0), ("Walk", day(4), 1.0)]
    plans = spark.createDataFrame(plans, schemas.VOLUME_PLANS)
    got = {(r.coin_id, r.step): r.forecast for r in registry.forecast_with_regressors(fits, plans, day(5)).collect()}
    # The walk's last error is 16 - 2 * 3; the other's 7 - 6 halves every day.
    assert got == {("walk", 1): 18.0, ("walk", 2): None, ("walk", 3): None, ("walk", 4): None, ("walk", 5): 10.0,
                   ("ar", 1): 10.5, ("ar", 2): 20.25, ("ar", 3): None, ("ar", 4): None, ("ar", 5): None}


def test_the_closest_model_is_served(spark):
    later = dict(last_date=dt.date(2024, 1, 12), values=[20.0, 30.0])
    rows = [
        fit_row(1, "c", (0, 1, 0)),                     # goes on with 16
        fit_row(2, "c", (0, 2, 0), **later),            # 40, 50, ...
        fit_row(3, "c", (3, 1, 0), **later),            # can't forecast
        fit_row(4, "tie", (0, 1, 0)), fit_row(5, "tie", (0, 1, 1), ma=[0.0]),
        fit_row(6, "unseen", (0, 1, 0)),
    ]
    actuals = [("c", dt.date(2024, 1, 12), 16.0), ("c", dt.date(2024, 1, 13), 41.0), ("c", dt.date(2024, 1, 14), None),
               ("c", dt.date(2024, 1, 15), 60.0), ("c", dt.date(2024, 3, 15), 0.0), ("tie", dt.date(2024, 1, 11), 17.0)]
    actuals = spark.createDataFrame(actuals, "coin_id string, date date, usd_price double")
    got = sorted(map(tuple, registry.choose_models(spark.createDataFrame(rows, schemas.MODEL_FITS), actuals).collect()))
    assert got == [("c", "c_ARIMA_0.2.0_0.0.0.0", 2, pytest.approx(0.5**0.5), 2, 2),
                   ("tie", "tie_ARIMA_0.1.0_0.0.0.0", 4, 1.0, 2, 1)]


def test_backtest_by_hand(spark, fits):
    days = [("zig", dt.date(2024, 1, 10 + n), price) for n, price in enumerate([99.0, 17.0, None, 13.0])]
    actuals = spark.createDataFrame([*days, ("zig", dt.date(2024, 3, 1), 0.0)], "coin_id string, date date, usd_price double")
    [row] = registry.backtest(fits, actuals).collect()
    assert (row.coin_id, row.n_scored) == ("zig", 2)
    assert (row.rmse, row.relative_rmse) == (pytest.approx(5**0.5), pytest.approx(5**0.5 / 15))
