"""Series made ready for modelling, and the length of their cycles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.json import total_volume_usd
from ticklens.functions.values import clean_price
from ticklens.operators.grouping import by_series
from ticklens.session import ship_package


def training_set(prices: DataFrame) -> DataFrame:
    """Gap-free daily prices of every coin, with the day's traded volume as regressor.

    One row per coin and day, from its first day with a price to its last stored day.
    ``observed`` tells whether the day has a price of its own; other days carry on the
    newest earlier one, and so do volumes (NULL before the first).  No value depends on a
    later day.  Coins without any price are absent.
    """
    ordered = Window.partitionBy("coin_id").orderBy("date")
    carried = lambda name: F.last(name, ignorenulls=True).over(ordered)
    # Only dates and numbers reach the window; bodies end at the scan.
    days = prices.select(
        "coin_id", "date", clean_price("usd_price").alias("price"), total_volume_usd("full_response").alias("volume")
    )
    filled = days.select(
        "coin_id", "date", F.col("price").isNotNull().alias("stored"),
        carried("price").alias("usd_price"), carried("volume").alias("volume_usd"),
        F.coalesce(F.date_sub(F.lead("date").over(ordered), 1), "date").alias("until"),
    ).where("usd_price IS NOT NULL")
    each = filled.select("*", F.explode(F.sequence("date", "until")).alias("day"))
    return each.select(
        "coin_id", F.col("day").alias("date"), "usd_price", "volume_usd",
        (F.col("stored") & (F.col("day") == F.col("date"))).alias("observed"),
    )


CYCLES = "coin_id string, n_obs bigint, season_length int, period double, share double, noise_share double"


def strongest_cycle(prices: np.ndarray) -> dict | None:
    """The cycle with the greatest share of the power of a series' changes; None where there is none to find."""
    changes = np.diff(prices)
    n = len(changes)
    if n < 5 or np.isnan(prices).any() or np.ptp(changes) <= 1e-9 * np.abs(changes).max():
        return None
    m = (n - 1) // 2
    power = np.abs(np.fft.rfft(changes)[1 : m + 1]) ** 2
    k = int(np.argmax(power >= power.max() * (1 - 1e-9))) + 1
    return {
        "n_obs": n, "season_length": int(np.floor(n / k + 0.5)), "period": n / k, "share": power[k - 1] / power.sum(),
        # The share that white noise stays below in 19 of 20 series.
        "noise_share": 1 - (0.05 / m) ** (1 / (m - 1)),
    }


def season_lengths(prices: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Per series: length of the strongest cycle of its changes, that cycle's share of their power, and what noise reaches.

    Series with missing prices, fewer than five changes or changes that are all equal are absent.
    """
    ship_package(prices.sparkSession)

    def run(series: pd.DataFrame) -> pd.DataFrame:
        found = strongest_cycle(series.sort_values("date")["price"].to_numpy(dtype=float, na_value=np.nan))
        rows = [{"coin_id": series["coin_id"].iloc[0], **found}] if found else []
        return pd.DataFrame(rows, columns=["coin_id", "n_obs", "season_length", "period", "share", "noise_share"])

    frame = prices.select("coin_id", "date", clean_price("usd_price").alias("price"))
    return by_series(frame, "coin_id", parallelism).applyInPandas(run, CYCLES)
