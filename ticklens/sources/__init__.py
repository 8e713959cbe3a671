"""Readers and writers: Parquet tables, CSV exports, SQL over registered frames."""

from ticklens.sources.csv import read_prices_csv, write_prices_csv
from ticklens.sources.sql import sql_query
from ticklens.sources.tables import (
    read_crawl_ranges,
    read_forecast_requests,
    read_model_fits,
    read_prices,
    read_prices_table,
    read_snapshots,
    read_table,
    table_path,
)

__all__ = [
    "read_crawl_ranges",
    "read_forecast_requests",
    "read_model_fits",
    "read_prices",
    "read_prices_csv",
    "read_prices_table",
    "read_snapshots",
    "read_table",
    "sql_query",
    "table_path",
    "write_prices_csv",
]
