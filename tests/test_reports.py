"""Reports, series windows and quality checks on a small hand-worked price table."""

import datetime as dt
import json

import pytest

from ticklens import schemas
from ticklens.operators import quality, reports, series


def d(month, day):
    return dt.date(2024, month, day)


def body(price, cap=None):
    data = {"market_data": {"current_price": {"usd": price}}}
    if cap is not None:
        data["market_data"]["market_cap"] = {"usd": cap}
    return json.dumps(data)


def rows():
    out = []
    alpha_days = [d(1, 29) + dt.timedelta(days=i) for i in range(10)]
    alpha = [10, 9, 8, 7, 9, 8, 6, 5, 9, 9]
    for i, (day, p) in enumerate(zip(alpha_days, alpha)):
        out.append(("alpha", day, float(p), body(p, 900 if i == 9 else None), i))
    beta_days = [d(1, 1), d(1, 2), d(1, 5), d(1, 6), d(1, 9)]
    for i, (day, p) in enumerate(zip(beta_days, [20, 19, 18, 17, 21])):
        out.append(("beta", day, float(p), body(p, 500 if i < 4 else None), 100 + i))
    for i, p in enumerate([5, 4, 4, 3, 6]):
        out.append(("gamma", d(1, 1 + i), float(p), body(p, 60 if i == 4 else None), 200 + i))
    for i, p in enumerate([2, None, 4]):
        out.append(("delta", d(1, 1 + i), None if p is None else float(p), body(p, 40 if i == 2 else None), 300 + i))
    return out


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame(rows(), schemas.PRICES).cache()


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value] for r in df.collect()}


def test_monthly_average(prices):
    got = as_dict(reports.monthly_average(prices), ("coin_id", "year_month"), "usd_price_avg")
    assert got == {
        ("alpha", "2024-1"): pytest.approx(9.0), ("beta", "2024-1"): pytest.approx(19.0),
        ("gamma", "2024-1"): pytest.approx(4.4), ("delta", "2024-1"): pytest.approx(3.0),
        ("alpha", "2024-2"): pytest.approx(53 / 7),
    }


def test_rebound_events(prices):
    got = {(r.coin_id, r.date): r.rebound for r in reports.rebound_events(prices).collect()}
    assert got == {("alpha", d(2, 2)): 2.0, ("alpha", d(2, 6)): 4.0, ("beta", d(1, 9)): 4.0}


def test_rebound_report(prices):
    got = {r.coin_id: (r.avg_uptake_price, r.current_market_cap) for r in reports.rebound_report(prices).collect()}
    assert got == {"alpha": (3.0, 900.0), "beta": (4.0, None)}


def test_rebound_summary_keeps_coins_without_events(prices):
    got = {r.coin_id: r.n_events for r in reports.rebound_summary(prices).collect()}
    assert got == {"alpha": 2, "beta": 1, "gamma": 0, "delta": 0}


def test_latest_market_cap(prices):
    got = as_dict(reports.latest_market_cap(prices), "coin_id", "current_market_cap")
    assert got == {"alpha": 900.0, "beta": None, "gamma": 60.0, "delta": 40.0}


def test_gap_report(prices):
    got = [(r.coin_id, r.n_gaps, r.gap_span_days, r.missing_days) for r in quality.gap_report(prices).collect()]
    assert got == [("beta", 2, 6, 4)]


def test_backfill_plan_lists_missing_days(prices):
    got = sorted((r.date, r.url_date) for r in quality.backfill_request_plan(prices).collect())
    assert got == [(d(1, 3), "03-01-2024"), (d(1, 4), "04-01-2024"), (d(1, 7), "07-01-2024"), (d(1, 8), "08-01-2024")]


def test_stale_series(prices):
    got = as_dict(quality.stale_series(prices, d(1, 10)), "coin_id", "days_behind")
    assert got == {"gamma": 5, "delta": 7}


def test_quality_report(prices):
    got = {r.coin_id: r for r in quality.coin_quality_report(prices, d(1, 10)).collect()}
    assert (got["beta"].missing_days, got["beta"].is_stale) == (4, False)
    assert (got["delta"].null_prices, got["delta"].is_stale, got["delta"].n_rows) == (1, True, 3)


def test_since_bounds(prices):
    beta = prices.where("coin_id = 'beta'")
    assert series.since(beta, d(1, 5), inclusive=True).count() == 3
    assert series.since(beta, d(1, 5), inclusive=False).count() == 2
    assert series.since(beta, None).count() == 5


def test_year_overlay_positions(prices):
    got = {(r.coin_id, r.date): r.position for r in series.year_overlay(prices).collect()}
    assert got[("alpha", d(1, 29))] == 0 and got[("beta", d(1, 9))] == 4


def test_date_steps_and_lag_differences(prices):
    steps = {r.date: r.delta_days for r in series.date_steps(prices.where("coin_id = 'beta'")).collect()}
    assert steps == {d(1, 1): 1, d(1, 2): 1, d(1, 5): 3, d(1, 6): 1, d(1, 9): 3}
    diffs = {(r.date, r.k): r.value for r in series.lag_differences(prices.where("coin_id = 'delta'"), [0, 1, 2]).collect()}
    assert diffs == {(d(1, 1), 0): 2.0, (d(1, 2), 0): None, (d(1, 3), 0): 4.0, (d(1, 2), 1): None,
                     (d(1, 3), 1): None, (d(1, 3), 2): 2.0}


def test_holdout_split_truncates_the_product(spark):
    rows = [("x", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(100)]
    frame = spark.createDataFrame(rows, "coin_id string, date date, usd_price double")
    out = series.holdout_split(frame, 0.29)
    assert out.where("split = 'test'").count() == 28
    assert sorted(r.step for r in out.where("split = 'test'").collect()) == list(range(1, 29))
    short = series.holdout_split(frame.limit(4), 0.2)
    assert short.where("split = 'test'").count() == 0


def test_series_catalog_and_history(prices):
    cat = {r.coin_id: r for r in series.series_catalog(prices).collect()}
    assert cat["alpha"].years == [2024] and cat["alpha"].last_date == d(2, 7) and cat["alpha"].n_rows == 10
    hist = series.price_history(prices, ["delta", "nobody"]).collect()
    assert [(r.date, r.usd_price) for r in hist] == [(d(1, 1), 2.0), (d(1, 2), None), (d(1, 3), 4.0)]
    assert series.price_history(prices, []).count() == 23


def test_training_load_is_exclusive(prices):
    from ticklens.plans.reports import load_training_data

    history, warnings = load_training_data(prices, d(1, 5), as_of=d(1, 10))
    rows = history.collect()
    assert all(r.date > d(1, 5) for r in rows)
    assert [(r.coin_id, r.date) for r in rows] == sorted((r.coin_id, r.date) for r in rows)
    assert {(r.coin_id, r.warning) for r in warnings.collect()} == {("beta", "gap")}


def test_every_series_gets_its_warnings(spark):
    from ticklens.operators.quality import load_warnings

    rows = [(f"c{i:02d}", d(1, day), 1.0) for i in range(30) for day in (1, 2, 5, 9)]
    frame = spark.createDataFrame(rows + [("fine", d(1, 19), 1.0)], "coin_id string, date date, usd_price double")
    got = {(r.coin_id, r.warning): (r.missing_points, r.latest_date) for r in load_warnings(frame, d(1, 20)).collect()}
    expected = {(f"c{i:02d}", "gap"): (7, d(1, 9)) for i in range(30)}
    assert got == expected | {(f"c{i:02d}", "outdated"): (None, d(1, 9)) for i in range(30)}


def test_all_invalid_crawl_ranges_are_reported(spark, tmp_path):
    from ticklens.plans import ingest

    rows = [(i, "" if i % 2 else "coin", "2024-01-01" if i % 2 else "1-1-2024", None) for i in range(60)]
    columns = "range_id bigint, coin_id string, start_date string, end_date string"
    spark.createDataFrame([*rows, (99, "coin", "2024-01-01", None)], columns).write.parquet(f"{tmp_path}/crawl_ranges.parquet")
    assert ingest.run_invalid_crawl_ranges(spark, str(tmp_path)).count() == 60
    assert [r.range_id for r in ingest.run_crawl_request_grid(spark, str(tmp_path)).collect()] == [99]


def test_random_walk_holdout_by_hand(spark):
    from ticklens.operators.forecasting import evaluate_holdout

    series = {"zig": [10, 12, 11, 13, 12, 14, 13, 15, 14, 16], "gap": [1, 2, 3, 5, 5, 6, 7, None, 9, 9], "flat": [4] * 10, "one": [3],
              "odd days": [1, None, 2, None, 3, None, 5, None, 5, 5]}
    rows = [(c, d(1, i + 1), None if v is None else float(v)) for c, vs in series.items() for i, v in enumerate(vs)]
    scores, tests = evaluate_holdout(spark.createDataFrame(rows, "coin_id string, date date, usd_price double"))
    got = {r.coin_id: r for r in scores.collect()}
    assert (got["zig"].rmse, got["zig"].relative_rmse, got["zig"].status) == (1.0, pytest.approx(1 / 15), "ok")
    assert (got["flat"].rmse, got["one"].status, got["one"].n_test) == (0.0, "no_test_rows", 0)
    assert (got["odd days"].status, got["odd days"].rmse) == ("ok", 0.0)
    # The last price before the gap is 7; five changes of 1, 1, 2, 0, 1, 1 have a mean square of 8 / 6.
    found = {r.step: r for r in tests.where("coin_id = 'gap'").collect()}
    assert [found[i].forecast for i in (1, 2)] == [7.0, 7.0]
    assert found[1].upper == pytest.approx(7 + 1.959963984540054 * (8 / 6 * 2) ** 0.5)
    with pytest.raises(ValueError):
        evaluate_holdout(spark.createDataFrame(rows, "coin_id string, date date, usd_price double"), (1, 1, 0))


def test_newest_rows_do_not_depend_on_the_size_of_their_filter(spark, monkeypatch):
    rows = [(f"c{i}", dt.date(2024, 1, 1) + dt.timedelta(days=day), i * day) for i in range(300) for day in range(i % 5 + 1)]
    prices = spark.createDataFrame(rows + rows[:1], "coin_id string, date date, usd_price int")
    expected = sorted((f"c{i}", i * (i % 5)) for i in range(300)) + [("c0", 0)]
    for words in (1, 1 << 20):  # one word lets most older rows through
        monkeypatch.setattr(reports, "FILTER_WORDS", words)
        got = reports.newest_rows(prices, "usd_price").collect()
        assert sorted((r.coin_id, r.usd_price) for r in got) == sorted(expected)
