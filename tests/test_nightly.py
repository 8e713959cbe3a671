"""The nightly run, also repeated, and database ranges."""

import datetime as dt

import pytest

from ticklens import schemas
from ticklens.plans.nightly import refresh_forecasts
from ticklens.sources.registry import read_registry
from ticklens.sources.tables import day_ranges
from tests.test_streaming import LANDED, body

D = dt.date(2024, 1, 1)
RUN = dt.datetime(2024, 2, 1, 3)


def test_nightly_run_answers_requests_and_can_be_repeated(spark, tmp_path):
    day = lambda n: D + dt.timedelta(days=n)
    landed = [(i, "a", day(n), LANDED, body(price)) for i, (n, price) in enumerate([(0, 1.0), (1, 3.0), (3, 2.0), (4, None)])]
    landed += [(10, "few", day(0), LANDED, body(1.0)), (11, "few", day(1), LANDED, body(1.0)), (12, "bad", day(0), LANDED, "{")]
    snapshots = spark.createDataFrame(landed, schemas.SNAPSHOTS)
    wanted = [(1, "a", day(6)), (1, "a", day(6)), (2, "a", day(4)), (3, "few", day(9)), (4, "bad", day(9))]
    requests = spark.createDataFrame([(*row, LANDED) for row in wanted], schemas.FORECAST_REQUESTS)
    paths = {name: str(tmp_path / name) for name in ("table_path", "archive_path", "quarantine_path", "registry_path")}
    for _ in range(2):
        rows = refresh_forecasts(spark, snapshots, requests, **paths, fit_ts=RUN).collect()
        assert sorted(tuple(row)[:1] + tuple(row)[3:] for row in rows) == [
            (1, day(4), "ok", {day(5): 2.0, day(6): 2.0}), (2, day(4), "target_not_after_history", None),
            (3, day(1), "no_model", None), (4, None, "no_model", None),
        ]
        fits = {r.coin_id: r for r in read_registry(spark, paths["registry_path"]).collect()}
        assert read_registry(spark, paths["registry_path"]).count() == 2
        assert (fits["a"].sigma2, fits["a"].n_obs, fits["few"].status) == (2.5, 4, "too_short")
    with pytest.raises(ValueError, match="random walk"):
        refresh_forecasts(spark, snapshots, requests, **paths, fit_ts=RUN, order=(1, 1, 1))


@pytest.mark.parametrize("parts", [1, 2, 5, 400])
def test_day_ranges_cover_every_row_once(spark, parts):
    days = [D + dt.timedelta(days=n) for n in range(-5, 100)] + [None]
    frame = spark.createDataFrame([(day,) for day in days], "date date")
    ranges = day_ranges(D, D + dt.timedelta(days=89), parts)
    found = [row.date for condition in ranges for row in frame.where(condition).collect()]
    assert len(ranges) == min(parts, 90) and sorted(found, key=str) == sorted(days, key=str)
