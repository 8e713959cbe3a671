"""Snapshot acceptance, crawl requests and the keyed upsert's laws."""

import datetime as dt
import json
import random

import pytest

from ticklens import schemas
from ticklens.operators import crawl, snapshots
from ticklens.sources.archive import archive_prices, read_archive
from ticklens.sources.partitioned import KeyedTable
from ticklens.sources.price_table import read_price_table, upsert_prices

LANDED = dt.datetime(2024, 3, 2)


def snap(seq, body, coin="c", day=dt.date(2024, 3, 1)):
    return (seq, coin, day, LANDED, body)


def test_body_acceptance_and_reasons(spark):
    # Bodies are made up for the test, including broken and pretty-printed ones.
    rows = [
        snap(1, '{"market_data": {"current_price": {"usd": 10.5}, "market_cap": {"usd": 1000.0}}}'),
        snap(2, '{"market_data": {"current_price": {"usd": null}}}'),
        snap(3, '{"error": "coin not found"}'),
        snap(4, '{"market_data": {"current_price": {"usd": 10'),
        snap(5, '{"market_data": {"current_price": {"usd": "n/a"}}}'),
        snap(6, None),
        snap(7, "   \n"),
        snap(8, '{"market_data": null}'),
        snap(9, '[1, 2]'),
        snap(10, '{\n  "market_data": {\n    "current_price": {"usd": 1.5e-7}\n  }\n}'),
        snap(10, '{\n  "market_data": {\n    "current_price": {"usd": 1.5e-7}\n  }\n}'),
        snap(11, '{"market_data": {"current_price": {"usd": true}}}'),
    ]
    frame = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    parsed = {r.ingest_seq: r for r in snapshots.parse_snapshots(frame).collect()}
    assert set(parsed) == {1, 2, 10}
    assert parsed[1].usd_price == 10.5 and json.loads(parsed[1].full_response)["market_data"]["market_cap"]["usd"] == 1000.0
    assert parsed[2].usd_price is None and parsed[10].usd_price == pytest.approx(1.5e-7)
    rejects = {r.ingest_seq: r.reason for r in snapshots.snapshot_rejects(frame).collect()}
    assert rejects == {3: "no_price", 4: "bad_json", 5: "bad_price", 6: "empty", 7: "empty", 8: "no_price",
                       9: "bad_json", 11: "bad_price"}


def test_request_grid(spark):
    ranges = spark.createDataFrame(
        [
            (1, "c", "2024-02-28", "2024-03-01"),
            (2, "c", "2024-02-28", None),
            (3, "c", "2024-03-01", "2024-02-28"),
            (4, "", "2024-03-01", None),
            (5, " c ", "01-03-2024", None),
            (6, "C", "2024-02-30", None),
        ],
        schemas.CRAWL_RANGES,
    )
    grid = crawl.request_grid(ranges, "u/{coin}/{date}")
    got = sorted((r.range_id, r.url_date, r.url) for r in grid.collect())
    assert got == [(1, "01-03-2024", "u/c/01-03-2024"), (1, "28-02-2024", "u/c/28-02-2024"),
                   (1, "29-02-2024", "u/c/29-02-2024"), (2, "28-02-2024", "u/c/28-02-2024")]
    bad = {r.range_id: r.problem for r in crawl.invalid_ranges(ranges).collect()}
    assert bad == {4: "empty_coin", 5: "bad_start_date", 6: "bad_start_date"}


def price_rows(*rows):
    return [("c", dt.date(2024, 3, 1), p, None if p is None else json.dumps({"p": p}), seq) for p, seq in rows]


def table_rows(spark, path):
    return sorted((r.coin_id, r.date, r.usd_price, r.ingest_seq) for r in read_price_table(spark, path).collect())


def test_upsert_newest_write_wins_and_replays_change_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_prices(spark, spark.createDataFrame(price_rows((10.0, 1)), schemas.PRICES), path)
    batch = spark.createDataFrame(price_rows((11.0, 2), (12.0, 3)), schemas.PRICES)
    upsert_prices(spark, batch, path)
    assert table_rows(spark, path) == [("c", dt.date(2024, 3, 1), 12.0, 3)]
    for replay in (batch, spark.createDataFrame(price_rows((10.0, 1)), schemas.PRICES)):
        upsert_prices(spark, replay, path)
        assert table_rows(spark, path) == [("c", dt.date(2024, 3, 1), 12.0, 3)]
    upsert_prices(spark, spark.createDataFrame(price_rows((None, 4)), schemas.PRICES), path)
    assert table_rows(spark, path) == [("c", dt.date(2024, 3, 1), None, 4)]


def test_upsert_is_independent_of_split_and_order(spark, tmp_path):
    rng = random.Random(11)
    rows = []
    for seq in range(1, 121):
        coin = rng.choice(["hot", "hot", "hot", "a", "b"])
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(70))
        price = rng.choice([None, float(rng.randrange(100))])
        rows.append((coin, day, price, json.dumps({"seq": seq}), seq))
    whole = str(tmp_path / "whole")
    upsert_prices(spark, spark.createDataFrame(rows, schemas.PRICES), whole)
    shuffled = rows[:]
    rng.shuffle(shuffled)
    parts = str(tmp_path / "parts")
    for chunk in (shuffled[:40], shuffled[40:41], shuffled[41:], shuffled[:60]):
        upsert_prices(spark, spark.createDataFrame(chunk, schemas.PRICES), parts)
    assert table_rows(spark, parts) == table_rows(spark, whole)
    keys = [(r[0], r[1]) for r in table_rows(spark, whole)]
    assert len(keys) == len(set(keys))


STEPS = ["save", "list_names", "write_bytes", "rename"]


@pytest.mark.parametrize("step", STEPS)
def test_a_merge_that_stops_leaves_every_stored_day_readable(spark, tmp_path, monkeypatch, step):
    from pyspark.sql import DataFrameWriter

    from ticklens.sources import fs
    from ticklens.sources.price_table import TABLE

    path = str(tmp_path / "table")
    upsert_prices(spark, spark.createDataFrame(price_rows((10.0, 1)), schemas.PRICES), path)
    batch = spark.createDataFrame(price_rows((15.0, 5)), schemas.PRICES)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt(step)

    with monkeypatch.context() as patched:
        if step == "save":
            patched.setattr(DataFrameWriter, "save", stop)
        elif step == "list_names":
            names = fs.list_names
            patched.setattr(fs, "list_names", lambda s, p: stop() if "run=" in p else names(s, p))
        elif step == "write_bytes":
            patched.setattr(fs, "write_bytes", stop)
        else:
            write = fs.write_bytes
            patched.setattr(fs, "write_bytes", lambda *args: [write(*args), stop()])
        with pytest.raises(KeyboardInterrupt):
            upsert_prices(spark, batch, path)
    assert table_rows(spark, path) == [("c", dt.date(2024, 3, 1), 10.0, 1)]
    left = TABLE.unused_folders(spark, path)
    upsert_prices(spark, batch, path)
    assert table_rows(spark, path) == [("c", dt.date(2024, 3, 1), 15.0, 5)]
    assert len(left) == (step != "save") and len(TABLE.unused_folders(spark, path)) == len(left) + 1


def test_a_version_is_written_once(spark, tmp_path):
    from ticklens.sources import fs

    path = f"{tmp_path}/_versions/1.json"
    fs.write_once(spark, path, "one")
    with pytest.raises(FileExistsError):
        fs.write_once(spark, path, "two")
    assert fs.read_marker(spark, path) == "one"


def test_a_table_can_start_from_files_that_stay_where_they_are(spark, tmp_path):
    from ticklens.sources.price_table import start_price_table

    origin, path = str(tmp_path / "origin"), str(tmp_path / "table")
    rows = [("c", dt.date(2024, month, 1), float(month), None, month) for month in range(1, 7)]
    spark.createDataFrame(rows, schemas.PRICES).write.parquet(origin)
    start_price_table(spark, path, origin)
    assert table_rows(spark, path) == [(c, d, p, s) for c, d, p, _, s in rows]
    months = upsert_prices(spark, spark.createDataFrame(price_rows((30.0, 9)), schemas.PRICES), path)
    assert months == ["2024-03"]
    assert [r[2] for r in table_rows(spark, path)] == [1.0, 2.0, 30.0, 4.0, 5.0, 6.0]
    assert spark.read.schema(schemas.PRICES).parquet(origin).count() == 6


def test_date_bounded_reads_open_only_later_months(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [("c", dt.date(2024, month, day), 1.0, None, month) for month in range(1, 7) for day in (1, 20)]
    upsert_prices(spark, spark.createDataFrame(rows, schemas.PRICES), path)
    late = read_price_table(spark, path, since="2024-04-15")
    assert late.count() == 5
    assert {name.split("month=")[1].split("/")[0] for name in late.inputFiles()} == {"2024-04", "2024-05", "2024-06"}


def test_archive_round_trip_keeps_nested_bodies_and_nulls(spark, tmp_path):
    path = str(tmp_path / "archive")
    rows = price_rows((None, 2)) + [("d", dt.date(2024, 3, 2), 1.0, '{"a": {"b": [1, 2.5e+11]}}', 7)]
    archive_prices(spark, spark.createDataFrame(rows, schemas.PRICES), path)
    archive_prices(spark, spark.createDataFrame(price_rows((3.0, 1)), schemas.PRICES), path)
    back = {r.coin_id: r for r in read_archive(spark, path).collect()}
    assert back["c"].usd_price is None and back["c"].ingest_seq == 2
    assert json.loads(back["d"].full_response) == {"a": {"b": [1, 2.5e11]}}
    import glob

    line = open(glob.glob(f"{path}/*/day=2024-03-02/*.json")[0]).read().strip()
    record = json.loads(line)
    assert isinstance(record["full_response"], dict) and record["date"] == "2024-03-02"
    assert "usd_price" in json.loads(open(glob.glob(f"{path}/*/day=2024-03-01/*.json")[0]).read().strip())


def test_table_loader_bound_is_exclusive_and_reads_catalog_tables(spark, tmp_path):
    from ticklens.sources import read_prices_table

    rows = [("c", dt.date(2024, 1, d), float(d), None, d) for d in (1, 2, 5, 6, 9)]
    frame = spark.createDataFrame(rows, schemas.PRICES)
    path = str(tmp_path / "prices")
    frame.write.parquet(path)
    assert read_prices_table(spark, path, dt.date(2024, 1, 5)).count() == 2
    frame.createOrReplaceTempView("stored_prices")
    assert read_prices_table(spark, "stored_prices").count() == 5


def test_csv_loader_binds_by_header_and_bound_is_inclusive(spark, tmp_path):
    from ticklens.sources import read_prices_csv

    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text(
        "date,usd_price,coin_id,source\n2024-01-01,1.5,c,x\n2024-01-05,,c,x\n2024-01-06,2.5,c,x\n"
    )
    out = read_prices_csv(spark, str(folder), dt.date(2024, 1, 5))
    assert out.columns == ["coin_id", "date", "usd_price"]
    assert sorted((r.date, r.usd_price) for r in out.collect()) == [(dt.date(2024, 1, 5), None), (dt.date(2024, 1, 6), 2.5)]


def test_daily_ingest_twice_gives_the_same_table_archive_and_quarantine(spark, tmp_path):
    from ticklens.operators.ingest import ingest_snapshots, read_quarantine

    # Landed bodies are made up for the test, including a repeat, a replay and broken ones.
    rows = [
        snap(1, '{"market_data": {"current_price": {"usd": 1.0}}}', day=dt.date(2024, 3, 1)),
        snap(2, '{"market_data": {"current_price": {"usd": 2.0}}}', day=dt.date(2024, 3, 1)),
        snap(2, '{"market_data": {"current_price": {"usd": 2.0}}}', day=dt.date(2024, 3, 1)),
        snap(3, '{"market_data": {"current_price": {"usd": null}}}', day=dt.date(2024, 2, 1)),
        snap(4, '{"market_data": {"current_price": {"usd": "n/a"}}}', day=dt.date(2024, 3, 2)),
        snap(5, "", day=dt.date(2024, 3, 3)),
    ]
    landing = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    paths = dict(archive_path=str(tmp_path / "archive"), quarantine_path=str(tmp_path / "quarantine"),
                 table_path=str(tmp_path / "table"))

    def state():
        return (table_rows(spark, paths["table_path"]),
                sorted((r.coin_id, r.date, r.usd_price, r.ingest_seq) for r in read_archive(spark, paths["archive_path"]).collect()),
                sorted((r.ingest_seq, r.reason) for r in read_quarantine(spark, paths["quarantine_path"]).collect()))

    ingest_snapshots(spark, landing, **paths)
    first = state()
    ingest_snapshots(spark, landing, **paths)
    assert state() == first
    assert first[0] == [("c", dt.date(2024, 2, 1), None, 3), ("c", dt.date(2024, 3, 1), 2.0, 2)]
    assert first[2] == [(4, "bad_price"), (5, "empty")]


def test_correction_audit_lists_only_price_changes_by_newer_writes(spark):
    day, other, same = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    stored = spark.createDataFrame(
        [("c", day, 10.0, None, 5), ("c", other, float("nan"), None, 5), ("c", same, 7.0, None, 5)], schemas.PRICES
    )
    accepted = spark.createDataFrame(
        [
            ("c", day, 11.0, None, 6), ("c", day, 12.0, None, 7),   # two newer writes: the newest wins
            ("c", day, 99.0, None, 1),                              # an old replay never wins
            ("c", other, 3.0, None, 6),                             # stored NaN reads as NULL: a change
            ("c", same, 7.0, None, 9),                              # same price: not a correction
            ("c", dt.date(2024, 3, 4), 1.0, None, 9),               # new key: not a correction
        ],
        schemas.PRICES,
    )
    got = sorted(tuple(r) for r in snapshots.correction_audit(stored, accepted).collect())
    assert got == [("c", day, 10.0, 12.0, 5, 7), ("c", other, None, 3.0, 5, 6)]


def test_landing_reports_count_writes_repeats_and_late_rows(spark):
    ok = '{"market_data": {"current_price": {"usd": 1.0}}}'
    ok2 = '{"market_data": {"current_price": {"usd": 2.0}}}'
    day = dt.date(2024, 3, 10)
    rows = [
        (1, "c", day, dt.datetime(2024, 3, 10, 23), ok),
        (1, "c", day, dt.datetime(2024, 3, 10, 23), ok),             # the same landing read twice
        (2, "c", day, dt.datetime(2024, 3, 11, 1), ok2),             # a re-crawl with a new price
        (3, "c", dt.date(2024, 3, 1), dt.datetime(2024, 3, 11, 2), ok),  # a backfill, late
        (4, "C", day, dt.datetime(2024, 3, 11, 3), "{"),            # another coin (case counts), rejected
    ]
    frame = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    summary = {r.landed_day: tuple(r)[1:] for r in snapshots.landing_daily_summary(frame).collect()}
    assert summary == {dt.date(2024, 3, 10): (2, 1, 1, 0, 0, 1), dt.date(2024, 3, 11): (3, 3, 2, 1, 1, 2)}
    dups = [tuple(r) for r in snapshots.landing_duplicates(frame).collect()]
    assert dups == [("c", day, 3, 2, 2, 0)]


def test_text_after_the_json_object_is_bad_json(spark):
    from ticklens.operators.snapshots import classify_snapshots

    good = '{"market_data": {"current_price": {"usd": 1.5}}}'
    bodies = [good, f" {good}\n", f"{good} junk", good * 2, good + "}", f"{good}, {good}", f"{good}] x", "[1]", "7", "{}", good[:-1], ""]
    rows = [(i, "c", dt.date(2025, 1, 1), dt.datetime(2025, 1, 2), body) for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "ingest_seq bigint, coin_id string, snap_date date, landed_at timestamp, body string")
    got = {r.ingest_seq: r.reason for r in classify_snapshots(frame).collect()}
    assert [got[i] for i in range(len(bodies))] == ["accepted"] * 2 + ["bad_json"] * 7 + ["no_price", "bad_json", "empty"]


def test_a_merge_shuffles_its_rows_once(spark, tmp_path, monkeypatch):
    path, written = f"{tmp_path}/prices", []
    day = dt.date(2024, 3, 1)
    first = spark.createDataFrame([("a", day, 1.0, "{}", 1), ("b", day, 2.0, "{}", 2)], schemas.PRICES)
    later = spark.createDataFrame([("a", day, 3.0, "{}", 4), ("a", day, 9.0, "{}", 3)], schemas.PRICES)
    upsert_prices(spark, first, path)
    write = KeyedTable._write

    def watched(self, spark, path, rows, partitions):
        written.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(self, spark, path, rows, partitions)

    monkeypatch.setattr(KeyedTable, "_write", watched)
    upsert_prices(spark, later, path)
    assert [plan.count(" Exchange ") for plan in written] == [1]
    stored = read_price_table(spark, path).collect()
    assert sorted((row.coin_id, row.usd_price) for row in stored) == [("a", 3.0), ("b", 2.0)]


def test_a_batch_is_stored_with_the_days_of_a_coin_side_by_side(spark, tmp_path):
    from ticklens.operators.ingest import ingest_snapshots

    # Bodies made up for the test.
    body = '{"market_data": {"current_price": {"usd": 1.5}}}'
    days = [dt.date(2024, 3, day) for day in (9, 2, 5)]
    rows = [(i, coin, day, LANDED, body) for i, (day, coin) in enumerate((day, coin) for day in days for coin in "bca")]
    landed = spark.createDataFrame(rows, schemas.SNAPSHOTS).coalesce(1)
    paths = {name: f"{tmp_path}/{name}" for name in ("archive_path", "quarantine_path", "table_path")}
    stored = ingest_snapshots(spark, landed, **paths).accepted.select("coin_id", "date").collect()
    assert [tuple(row) for row in stored] == [(coin, day) for coin in "abc" for day in sorted(days)]
    assert all(".zstd." in name for name in read_price_table(spark, paths["table_path"]).inputFiles())
