"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pandas as pd

TABLES = ["coin_prices", "coin_snapshots", "crawl_ranges", "forecast_requests", "model_fits"]
JSON_COLUMNS = {"full_response"}


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(value, column):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
        # pandas widens dates to midnight timestamps; compare those as dates.
        return value.date() if value.time() == dt.time(0) else value
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, column)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2:
            return tuple(sorted((k, _norm(v, column)) for k, v in value))
        return tuple(_norm(v, column) for v in value)
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(frame: pd.DataFrame):
    cols = list(frame.columns)
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, c) for v, c in zip(rec, cols)))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, float_cols_round: int = 6):
    """Same columns (names and order) and the same multiset of rows, floats within tolerance."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    assert len(left) == len(duck_df), f"row count {len(left)} != {len(duck_df)}"
    lrows, rrows = _rows(left), _rows(duck_df)

    def sort_key(row):
        return tuple(
            (0, "") if v is None else (1, f"{v:.{float_cols_round}e}") if isinstance(v, float) else (1, str(v))
            for v in row
        )

    lrows.sort(key=sort_key)
    rrows.sort(key=sort_key)
    for a, b in zip(lrows, rrows):
        assert _close(a, b, rel), f"row differs:\n spark  {a}\n duckdb {b}"
