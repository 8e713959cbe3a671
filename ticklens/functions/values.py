"""Value cleaning shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_price(col: str | Column = "usd_price") -> Column:
    """The price with NaN turned into NULL.

    Spark orders NaN above every number and averages it into NaN, while a
    missing price should simply be absent, so NaN is read as NULL everywhere.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
