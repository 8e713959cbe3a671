"""Gap-free training series and their cycles, by hand and against plain versions."""

import datetime as dt
import json

import numpy as np
import pytest

from ticklens import schemas
from ticklens.operators import training_set

D = dt.date(2024, 2, 27)


def volume(value):
    return json.dumps({"market_data": {"total_volume": {"usd": value}}})


def test_training_set_carries_prices_and_volumes_over_gaps(spark):
    day = lambda n: D + dt.timedelta(days=n)
    rows = [
        ("a", day(0), None, volume(5), 1), ("a", day(1), 2.0, None, 2), ("a", day(4), float("nan"), volume(7.5), 3),
        ("a", day(5), 3.0, volume("x"), 4), ("a", day(6), None, None, 5),
        ("A", day(0), 1.0, None, 1), ("none", day(0), None, volume(1), 1),
    ]
    got = sorted(map(tuple, training_set.training_set(spark.createDataFrame(rows, schemas.PRICES)).collect()))
    assert got == [
        ("A", day(0), 1.0, None, True),
        ("a", day(1), 2.0, 5.0, True), ("a", day(2), 2.0, 5.0, False), ("a", day(3), 2.0, 5.0, False),
        ("a", day(4), 2.0, 7.5, False), ("a", day(5), 3.0, 7.5, True), ("a", day(6), 3.0, 7.5, False),
    ]


def test_season_lengths(spark):
    series = {
        "threes": [1, 2, 3, 1, 2, 3, 1], "line": [0.1 * i for i in range(50)], "short": [1, 5, 2, 8, 3],
        "missing": [1, 2, None, 1, 2, 3, 1], "flat": [4.0] * 20,
        "weeks": [100 + 5 * np.sin(2 * np.pi * i / 7) + 0.3 * (i * i % 5) for i in range(141)],
    }
    rows = [(c, D + dt.timedelta(days=i), None if p is None else float(p)) for c, prices in series.items() for i, p in enumerate(prices)]
    got = {r.coin_id: r for r in training_set.season_lengths(spark.createDataFrame(rows, schemas.READY_PRICES)).collect()}
    assert set(got) == {"threes", "weeks"}
    assert tuple(got["threes"])[1:] == (6, 3, 3.0, pytest.approx(1.0), pytest.approx(0.975))
    assert got["weeks"].season_length == 7 and got["weeks"].share > got["weeks"].noise_share

    changes = np.diff(series["weeks"])
    t = np.arange(1, 141)
    power = [abs(np.sum(changes * np.exp(-2j * np.pi * k * t / 140))) ** 2 for k in range(1, 70)]
    assert got["weeks"].share == pytest.approx(max(power) / sum(power))
