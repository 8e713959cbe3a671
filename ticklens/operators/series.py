"""Series shaping: bounds, selection, ordering, steps, differences and splits.

Windows are partitioned by the series key and ordered by date; positions
count rows, never calendar days, so gaps are not filled implicitly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.values import clean_price

KEY, DATE, VALUE = "coin_id", "date", "usd_price"


def since(prices: DataFrame, start_date=None, inclusive: bool = True, date: str = DATE) -> DataFrame:
    """Lower date bound; ``None`` keeps every row.

    The file loader's bound is inclusive and the table loader's exclusive, so
    the caller chooses.  The predicate reaches the Parquet scan.
    """
    if start_date is None:
        return prices
    bound = F.lit(start_date).cast("date")
    return prices.where(F.col(date) >= bound if inclusive else F.col(date) > bound)


def select_series(prices: DataFrame, coin_ids: Iterable[str] | None = None, key: str = KEY) -> DataFrame:
    """Rows of the given series, matched exactly; ``None`` or an empty list keeps all."""
    ids = list(coin_ids) if coin_ids is not None else []
    if not ids:
        return prices
    return prices.where(F.col(key).isin(ids))


def price_history(prices: DataFrame, coin_ids: Iterable[str] | None = None, key: str = KEY, date: str = DATE,
                  value: str = VALUE) -> DataFrame:
    """Typed history of the chosen series, ordered by key then date, without the body."""
    chosen = select_series(prices, coin_ids, key)
    return chosen.select(key, date, clean_price(value).alias(value)).orderBy(key, date)


def date_steps(prices: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """``delta_days`` since the previous row of the same series; the first row counts as 1."""
    w = Window.partitionBy(key).orderBy(date)
    step = F.coalesce(F.datediff(F.col(date), F.lag(date).over(w)), F.lit(1))
    return prices.select(key, date, step.cast("int").alias("delta_days"))


def lag_difference(prices: DataFrame, k: int, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """``x[t] - x[t-k]`` by rows, without the first ``k`` rows; ``k = 0`` is the series itself.

    One difference at lag ``k``, not ``k`` repeated differences.
    """
    return lag_differences(prices, [k], key, date, value)


def lag_differences(prices: DataFrame, ks: Iterable[int], key: str = KEY, date: str = DATE,
                    value: str = VALUE) -> DataFrame:
    """Several lag differences in one pass: one window, one shuffle, then one row per (row, k)."""
    ks = sorted(set(int(k) for k in ks))
    if any(k < 0 for k in ks):
        raise ValueError("lag must be non-negative")
    w = Window.partitionBy(key).orderBy(date)
    price = clean_price(value)
    cols = [F.col(key), F.col(date), F.row_number().over(w).alias("_pos"), price.alias("_x")]
    cols += [F.lag(price, k).over(w).alias(f"_lag{k}") for k in ks if k > 0]
    framed = prices.select(*cols)
    diffs = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                (F.col("_x") if k == 0 else F.col("_x") - F.col(f"_lag{k}")).alias("value"),
            )
            for k in ks
        ]
    )
    exploded = framed.select(key, date, "_pos", F.explode(diffs).alias("_d"))
    return exploded.where(F.col("_pos") > F.col("_d.k")).select(
        key, date, F.col("_d.k").cast("int").alias("k"), F.col("_d.value").alias("value")
    )


def year_overlay(prices: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Prices laid out by year and zero-based row position within the year, for comparing years."""
    yr = F.year(date)
    w = Window.partitionBy(F.col(key), yr).orderBy(date)
    return prices.select(
        F.col(key),
        yr.cast("int").alias("year"),
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.col(date),
        clean_price(value).alias(value),
    )


def holdout_split(prices: DataFrame, test_fraction: float = 0.2, key: str = KEY, date: str = DATE,
                  value: str = VALUE, extra_cols: Iterable[str] = ()) -> DataFrame:
    """Mark the last ``int(n * test_fraction)`` rows of each series as ``test``.

    The product is taken in double precision (100 rows at 0.29 give 28 test
    rows).  ``step`` is the 1-based position among test rows, NULL for train.
    Regressor columns in ``extra_cols`` travel with their rows.
    """
    w = Window.partitionBy(key).orderBy(date)
    whole = Window.partitionBy(key)
    n = F.count(F.lit(1)).over(whole)
    test_size = F.floor(n.cast("double") * F.lit(float(test_fraction)).cast("double"))
    pos = F.row_number().over(w)
    framed = prices.select(
        key, date, clean_price(value).alias(value), *extra_cols,
        pos.alias("_pos"), n.alias("_n"), test_size.cast("long").alias("_test"),
    )
    is_test = F.col("_pos") > F.col("_n") - F.col("_test")
    return framed.select(
        key, date, value, *extra_cols,
        F.when(is_test, "test").otherwise("train").alias("split"),
        F.when(is_test, F.col("_pos") - (F.col("_n") - F.col("_test"))).cast("int").alias("step"),
    )


def series_catalog(prices: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """The distinct series, the sorted years each covers, its last date and row count."""
    return prices.groupBy(key).agg(
        F.sort_array(F.collect_set(F.year(date).cast("int"))).alias("years"),
        F.max(date).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )
