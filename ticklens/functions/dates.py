"""Date labels and parsing used by reports and crawl requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar-month label without zero padding, e.g. "2024-1" and "2024-12".
YEAR_MONTH_PATTERN = "yyyy-M"
# Day-first date that the market API expects in its URLs, e.g. "28-02-2024".
DAY_FIRST_PATTERN = "dd-MM-yyyy"
ISO_DAY_PATTERN = "yyyy-MM-dd"
ISO_DAY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_month(col: str | Column = "date") -> Column:
    return F.date_format(_c(col), YEAR_MONTH_PATTERN)


def day_first(col: str | Column = "date") -> Column:
    return F.date_format(_c(col), DAY_FIRST_PATTERN)


def iso_day(col: str | Column = "date") -> Column:
    return F.date_format(_c(col), ISO_DAY_PATTERN)


def parse_iso_day(col: str | Column) -> Column:
    """A strict ISO day (``yyyy-MM-dd``) as a date; NULL for anything else."""
    c = _c(col)
    return F.when(c.rlike(ISO_DAY_REGEX), F.try_to_date(c, ISO_DAY_PATTERN))
