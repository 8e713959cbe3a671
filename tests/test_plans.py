"""Physical plans: built-in operators stay in the JVM, scans read only what they need."""

import contextlib
import io

import re

import pytest

from ticklens.operators import quality, reports, series, snapshots
from ticklens.sources import read_prices, read_snapshots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(sf_dirs):
    return sf_dirs["sf0.001"]


def test_reports_run_without_python(spark, data_dir):
    prices = read_prices(spark, data_dir)
    snaps = read_snapshots(spark, data_dir)
    frames = [
        reports.rebound_report(prices), reports.monthly_average(prices), reports.latest_market_cap(prices),
        quality.gap_report(prices), quality.coin_quality_report(prices, "2025-01-01"),
        series.lag_differences(prices, range(7)), series.holdout_split(prices),
        snapshots.parse_snapshots(snaps), snapshots.landing_daily_summary(snaps),
    ]
    for frame in frames:
        text = plan(frame)
        assert not any(node in text for node in PYTHON_NODES), text


def test_lags_share_one_exchange_and_skip_the_body(spark, data_dir):
    text = plan(reports.rebound_events(read_prices(spark, data_dir)))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "full_response" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_bodies_are_read_for_the_newest_rows_only(spark, data_dir):
    for report in (reports.latest_market_cap, reports.rebound_report):
        text = plan(report(read_prices(spark, data_dir)))
        parts = {int(m[1]): part for part in text.split("\n\n") if (m := re.match(r"\((\d+)\)", part.strip()))}
        # Bodies are shuffled only after the filter of newest days, which joins the scan.
        moved = [n for n, part in parts.items() if re.match(r"\(\d+\) Exchange", part.strip()) and "full_response" in part]
        assert moved and all("BroadcastHashJoin" in parts[n - 3] + parts[n - 4] + parts[n - 2] for n in moved), text


def test_date_bound_reaches_the_scan(spark, data_dir):
    text = plan(series.since(read_prices(spark, data_dir), "2024-06-01", inclusive=False))
    assert "PushedFilters" in text and "GreaterThan(date,2024-06-01)" in text
