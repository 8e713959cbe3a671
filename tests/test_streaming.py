"""Streaming ingest: micro-batches and restarts give the batch result; replays change nothing."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ticklens import schemas
from ticklens.operators import reports
from ticklens.operators.snapshots import parse_snapshots, snapshot_rejects
from ticklens.sources.price_table import merge_prices, read_price_table, upsert_prices
from ticklens.streaming import ingest as live


def body(price, cap=None):
    data = {"market_data": {"current_price": {"usd": price}}}
    if cap is not None:
        data["market_data"]["market_cap"] = {"usd": cap}
    return json.dumps(data)


D = dt.date(2024, 1, 1)
LANDED = dt.datetime(2024, 2, 1)

# Landing files in order.  Bodies are made up for the test, including broken ones.
FILES = [
    [
        (10, "a", D, LANDED, body(10.0)),
        (11, "a", D + dt.timedelta(days=1), LANDED, body(9.0)),
        (12, "a", D + dt.timedelta(days=2), LANDED, body(8.0)),
        (13, "b", D, LANDED, '{"market_data": {"current_price": {"usd": 1'),
    ],
    [
        (14, "a", D + dt.timedelta(days=3), LANDED, body(7.0)),
        (15, "a", D + dt.timedelta(days=4), LANDED, body(9.5, 100.0)),
        (15, "a", D + dt.timedelta(days=4), LANDED, body(9.5, 100.0)),
        (16, "b", D, LANDED, body("n/a")),
        (17, "b", D + dt.timedelta(days=1), LANDED, body(None)),
    ],
    [
        (18, "a", D + dt.timedelta(days=1), LANDED, body(9.2)),
        (5, "a", D + dt.timedelta(days=2), LANDED, body(99.0)),
        (19, "a", dt.date(2023, 12, 1), LANDED, body(3.0)),
        (20, "b", D + dt.timedelta(days=2), LANDED, ""),
        (21, "b", D + dt.timedelta(days=3), LANDED, '{"error": "rate limited"}'),
    ],
]

STORED = [
    ("a", D, 10.5, body(10.5), 1),
    ("a", D + dt.timedelta(days=2), 8.5, body(8.5), 7),
    ("c", D, float("nan"), None, 2),
]


def write_landing(folder, files, first=0):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("ingest_seq", pa.int64()), ("coin_id", pa.string()), ("snap_date", pa.date32()),
                        ("landed_at", pa.timestamp("us")), ("body", pa.string())])
    for i, rows in enumerate(files, start=first):
        cols = list(zip(*rows))
        table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
        pq.write_table(table, os.path.join(folder, f"landing-{i:03d}.parquet"))


@pytest.fixture
def stored(spark):
    return spark.createDataFrame(STORED, schemas.PRICES)


def all_snapshots(spark):
    return spark.createDataFrame([r for f in FILES for r in f], schemas.SNAPSHOTS)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_incremental_ingest_equals_batch_and_survives_restart(spark, stored, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    table = f"{work}/table"
    upsert_prices(spark, stored, table)
    write_landing(landing, FILES[:2])
    kwargs = dict(table_path=table, archive_path=f"{work}/archive", quarantine_path=f"{work}/quarantine",
                  checkpoint=f"{work}/checkpoint", max_files_per_trigger=1)
    live.stream_ingest(spark, landing, **kwargs)
    # After a stop, an empty file and the third file land; the restart picks up only those.
    pq.write_table(pq.read_table(os.path.join(landing, "landing-000.parquet")).slice(0, 0),
                   os.path.join(landing, "landing-001b.parquet"))
    write_landing(landing, FILES[2:], first=2)
    live.stream_ingest(spark, landing, **kwargs)
    expected = merge_prices(stored, parse_snapshots(all_snapshots(spark)))
    cols = ("coin_id", "date", "usd_price", "ingest_seq")
    assert rows_of(read_price_table(spark, table), *cols) == rows_of(expected, *cols)
    got = {(r.coin_id, r.date): r for r in read_price_table(spark, table).collect()}
    assert got[("a", D + dt.timedelta(days=1))].usd_price == 9.2       # correction applied
    assert (got[("a", D + dt.timedelta(days=2))].usd_price, got[("a", D + dt.timedelta(days=2))].ingest_seq) == (
        8.0, 12)                                                         # newer landing wins, older replay ignored
    assert got[("a", dt.date(2023, 12, 1))].usd_price == 3.0           # late backfill kept
    assert got[("b", D + dt.timedelta(days=1))].usd_price is None       # JSON null price stored
    assert got[("c", D)].usd_price is None                              # stored NaN reads as NULL
    # A rerun with nothing new changes nothing.
    before = rows_of(read_price_table(spark, table), *cols)
    live.stream_ingest(spark, landing, **kwargs)
    assert rows_of(read_price_table(spark, table), *cols) == before


def test_quarantine_stream_matches_batch_rejects(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    write_landing(landing, FILES)
    live.stream_quarantine(spark, landing, quarantine_path=f"{work}/q", checkpoint=f"{work}/c", max_files_per_trigger=1)
    from ticklens.operators.ingest import read_quarantine

    got = rows_of(read_quarantine(spark, f"{work}/q"), "ingest_seq", "reason")
    assert got == rows_of(snapshot_rejects(all_snapshots(spark)), "ingest_seq", "reason")
    assert dict(got) == {13: "bad_json", 16: "bad_price", 20: "empty", 21: "no_price"}


def test_latest_price_stream(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    write_landing(landing, FILES)
    live.stream_latest_price(spark, landing, latest_path=f"{work}/latest", checkpoint=f"{work}/c", max_files_per_trigger=1)
    got = {r.coin_id: r for r in live.read_latest(spark, f"{work}/latest").collect()}
    assert (got["a"].date, got["a"].usd_price, got["a"].ingest_seq) == (D + dt.timedelta(days=4), 9.5, 15)
    assert (got["b"].date, got["b"].usd_price) == (D + dt.timedelta(days=1), None)


def test_live_reports_equal_batch_reports(spark, stored, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    write_landing(landing, FILES)
    table = f"{work}/table"
    upsert_prices(spark, stored, table)
    monthly, rebounds = f"{work}/monthly", f"{work}/rebounds"
    live.refresh_monthly_report(spark, table, monthly, None)
    live.refresh_rebound_report(spark, stored, rebounds)

    def after(accepted, epoch, months):
        live.refresh_monthly_report(accepted.sparkSession, table, monthly, months)
        live.refresh_rebound_report(accepted.sparkSession, accepted, rebounds)

    live.stream_ingest(spark, landing, table_path=table, archive_path=f"{work}/a", quarantine_path=f"{work}/q",
                       checkpoint=f"{work}/c", max_files_per_trigger=1, after_batch=after)
    final = read_price_table(spark, table)
    assert rows_of(live.read_monthly_report(spark, monthly), "coin_id", "year_month", "usd_price_avg") == rows_of(
        reports.monthly_average(final), "coin_id", "year_month", "usd_price_avg")
    assert rows_of(live.read_rebound_report(spark, rebounds), "coin_id", "avg_uptake_price") == rows_of(
        reports.rebound_report(final), "coin_id", "avg_uptake_price")
    assert rows_of(live.read_rebound_report(spark, rebounds), "coin_id", "avg_uptake_price", "current_market_cap") == [
        ("a", pytest.approx(2.5), 100.0)]


def test_rebound_refresh_reads_only_the_shards_of_changed_coins(spark, tmp_path):
    report = str(tmp_path / "report")
    price = lambda coin, day, value, seq: (coin, D + dt.timedelta(days=day), value, body(value), seq)
    first = [price(c, day, float(9 - day), day) for c in "abcdefgh" for day in range(4)]
    live.refresh_rebound_report(spark, spark.createDataFrame(first, schemas.PRICES), report)
    before = live.SERIES_BY_COIN.version(spark, live.series_path(report))
    live.refresh_rebound_report(spark, spark.createDataFrame([price("c", 4, 9.0, 9)], schemas.PRICES), report)
    after = live.SERIES_BY_COIN.version(spark, live.series_path(report))
    changed = [shard for shard, folder in after.folders.items() if before.folders[shard] != folder]
    read = live.SERIES_BY_COIN.read(spark, live.series_path(report), set(changed).__contains__)
    assert len(changed) == 1 and {f.split("shard=")[1].split("/")[0] for f in read.inputFiles()} == set(changed)
    assert rows_of(live.read_rebound_report(spark, report), "coin_id", "avg_uptake_price") == [("c", 3.0)]


def test_price_alerts_do_not_depend_on_batches(spark, tmp_path):
    from ticklens.streaming import alerts
    from tests.test_registry import fit_row

    last = dict(last_date=D, values=[10.0], sigma2=1.0)
    fits = [fit_row(1, "a", (0, 1, 0), **last), fit_row(2, "b", (0, 1, 0), **last),
            fit_row(3, "b", (0, 1, 0), **{**last, "sigma2": None}, fit_ts=dt.datetime(2025, 1, 1))]
    fits = spark.createDataFrame(fits, schemas.MODEL_FITS)
    landing = str(tmp_path / "landing")
    write_landing(landing, [*FILES, [(30, "a", D + dt.timedelta(days=4), LANDED, body(14.0)), (31, "b", D + dt.timedelta(days=1), LANDED, body(99.0))]])
    results = []
    for files in (1, None):
        work = str(tmp_path / f"work{files}")
        for _ in range(2):  # the second run finds nothing new
            alerts.stream_price_alerts(spark, landing, fits, alerts_path=f"{work}/alerts", checkpoint=f"{work}/c", max_files_per_trigger=files)
        results.append(rows_of(alerts.read_alerts(spark, f"{work}/alerts"), "ingest_seq", "run_id", "forecast", "upper"))
    # Days 1 to 4 after training may differ from 10 by 1.96 times the root of their number.
    assert results[0] == results[1] == [
        (5, 1, 10.0, pytest.approx(10 + 1.959964 * 2**0.5)), (30, 1, 10.0, pytest.approx(10 + 1.959964 * 2))
    ]
