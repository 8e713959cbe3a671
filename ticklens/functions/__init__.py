"""Column expressions and small numeric helpers."""

from ticklens.functions.dates import day_first, iso_day, parse_iso_day, year_month
from ticklens.functions.json import json_number, market_cap_usd, price_usd, total_volume_usd
from ticklens.functions.values import clean_price

__all__ = [
    "clean_price",
    "day_first",
    "iso_day",
    "json_number",
    "market_cap_usd",
    "parse_iso_day",
    "price_usd",
    "total_volume_usd",
    "year_month",
]
