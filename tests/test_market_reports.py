"""Quotes, crawl outcomes, table refreshes and model-order rows on small hand-worked tables."""

import datetime as dt
import importlib
import random

from ticklens import schemas
from ticklens.operators import crawl, diagnostics, ingest, quotes
from ticklens.sources.price_table import read_price_table, upsert_prices


def d(day):
    return dt.date(2024, 1, day)


def priced(price):
    return f'{{"market_data": {{"current_price": {{"usd": {price}}}}}}}'


def landed(spark, rows):
    at = dt.datetime(2024, 2, 1)
    return spark.createDataFrame([(seq, coin, day, at, body) for seq, coin, day, body in rows], schemas.SNAPSHOTS)


def stored(spark, rows):
    return spark.createDataFrame([(coin, day, 1.0, priced(1), seq) for coin, day, seq in rows], schemas.PRICES)


def test_public_surface_can_be_imported():
    assert importlib.import_module("ticklens.api").market_quotes is quotes.market_quotes


def test_quotes_of_every_currency(spark):
    # Bodies made up for the test, some of them deliberately malformed.
    full = """ {"market_data": {"total_volume": {"usd": 1.5e3, "xau": null}, "current_price": {"usd": 2, "EUR": "3"},
               "market_cap": {"usd": 7}}} """
    bodies = [full, full, '{"market_data": {"current_price": 5}}', "[1]", "{} junk", f"{priced(1)} junk", None, ""]
    days = [1, 1, 2, 3, 4, 5, 6, 7]
    prices = spark.createDataFrame([("a", d(day), 9.0, body, 1) for day, body in zip(days, bodies)], schemas.PRICES)
    got = {tuple(row) for row in quotes.market_quotes(prices).collect()}
    assert got == {
        ("a", d(1), "usd", 2.0, 7.0, 1500.0), ("a", d(1), "EUR", None, None, None), ("a", d(1), "xau", None, None, None),
    }


def test_outcomes_of_crawl_commands(spark):
    ranges = spark.createDataFrame(
        [(1, "a", "2024-01-01", "2024-01-05"), (2, "a", "2024-01-01", None), (3, "A", "2024-01-02", "2024-01-02"),
         (4, "a", "2024-01-05", "2024-01-01"), (5, "", "2024-01-01", None)],
        schemas.CRAWL_RANGES,
    )
    snapshots = landed(spark, [(5, "a", d(2), "bad"), (6, "a", d(3), priced("null")), (7, "a", d(4), "bad"),
                               (8, "a", d(4), priced(4)), (7, "a", d(4), "bad")])
    got = {tuple(row) for row in crawl.crawl_outcomes(ranges, stored(spark, [("a", d(1), 1)]), snapshots).collect()}
    assert got == {(1, "a", 5, 3, 1, 1, d(2)), (2, "a", 1, 1, 0, 0, None), (3, "A", 1, 0, 0, 1, d(2))}


def test_refresh_reports_what_changed_in_the_table(spark, tmp_path):
    table = str(tmp_path / "table")
    upsert_prices(spark, stored(spark, [("a", d(1), 1), ("a", d(2), 9), ("old", d(3), 1)]), table)
    snapshots = landed(spark, [(5, "a", d(1), priced(1)), (6, "a", d(2), priced(2)), (7, "a", d(4), priced(3)),
                               (8, "a", d(5), "bad"), (8, "a", d(5), "bad"), (9, "new", d(1), "")])

    def refresh():
        report = ingest.refresh_price_table(
            spark, snapshots, table_path=table, archive_path=f"{tmp_path}/archive", quarantine_path=f"{tmp_path}/rejects"
        )
        return {tuple(row) for row in report.collect()}

    assert refresh() == {("a", 1, 1, 1, 1, d(4)), ("old", 0, 0, 1, 0, d(3)), ("new", 0, 0, 0, 1, None)}
    assert refresh() == {("a", 0, 0, 3, 1, d(4)), ("old", 0, 0, 1, 0, d(3)), ("new", 0, 0, 0, 1, None)}
    assert read_price_table(spark, table).count() == 4


def test_order_report_lists_the_lags_outside_their_bands(spark):
    start, steps = dt.date(2024, 1, 1), random.Random(4)
    series = [("wave", start + dt.timedelta(days=i), i % 7 + steps.random(), None, i) for i in range(120)]
    prices = spark.createDataFrame([*series, *[("flat", row[1], 1.0, None, row[4]) for row in series]], schemas.PRICES)
    (row,) = diagnostics.order_report(prices, lags=20).collect()
    rows = diagnostics.diagnose(prices, lags=20).where("coin_id = 'wave' AND kind IN ('acf', 'pacf')").collect()
    outside = {kind: [r.lag for r in sorted(rows, key=lambda r: r.lag) if r.kind == kind and r.lag and abs(r.value) > r.band]
               for kind in ("acf", "pacf")}
    assert (row.coin_id, row.acf_lags, row.pacf_lags) == ("wave", outside["acf"], outside["pacf"])
    assert outside["acf"] and outside["pacf"]
    assert row.n_obs == 120 - row.best_k and abs(row.noise_band - 1.96 / row.n_obs**0.5) < 1e-12
