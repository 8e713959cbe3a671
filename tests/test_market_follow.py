"""Coins against the market, by hand."""

import datetime as dt
import json

import pytest

from ticklens import schemas
from ticklens.operators.market import market_changes, market_follow

D = dt.date(2024, 2, 27)


def cap(value):
    return json.dumps({"market_data": {"market_cap": {"usd": value}}})


def test_coins_against_the_market(spark):
    day = lambda n: D + dt.timedelta(days=n)
    rows = [
        # The market: 100 -> 200 -> 100 -> (no pair of days) -> 300 -> 150, from "a" and, on days 0 to 1, "b".
        ("a", day(0), 1.0, cap(60), 1), ("a", day(1), 2.0, cap(100), 2), ("a", day(2), 1.0, cap(50), 3),
        ("a", day(4), 4.0, cap(300), 4), ("a", day(5), 2.0, cap(150), 5),
        ("b", day(0), 5.0, cap(40), 1), ("b", day(1), 5.0, cap(100), 2), ("b", day(2), 5.0, cap(0), 3),
        ("late", day(4), 1.0, None, 1), ("late", day(5), 3.0, "not json", 2),
        ("holes", day(0), 1.0, None, 1), ("holes", day(1), float("nan"), None, 2), ("holes", day(2), 1.0, None, 3),
        ("free", day(0), 0.0, None, 1), ("free", day(1), 1.0, None, 2), ("single", day(1), 1.0, None, 1),
    ]
    prices = spark.createDataFrame(rows, schemas.PRICES)
    assert {r.date: r.market for r in market_changes(prices).collect()} == {day(1): 1.0, day(2): -0.5, day(5): -0.5}
    got = {r.coin_id: tuple(r)[1:] for r in market_follow(prices).collect()}
    assert got == {
        "a": (3, pytest.approx(1.0), pytest.approx(1.0)), "b": (2, pytest.approx(0.0), None), "late": (1, None, None),
    }


def test_no_prices_no_market(spark):
    assert market_follow(spark.createDataFrame([], schemas.PRICES)).count() == 0
