"""ticklens: daily price-series analytics and forecasting on Spark.

The library works on a keyed price table (one row per coin and day) and on
raw JSON market snapshots landed by a crawler.  Every operator is a
DataFrame-to-DataFrame function that handles all series in one Spark job:

* ``ticklens.sources``    readers and writers (Parquet tables, CSV exports,
                          the JSON record archive, the model registry, SQL)
* ``ticklens.functions``  column expressions (JSON paths, date labels) and
                          small numeric helpers used inside grouped tasks
* ``ticklens.operators``  reports, series windows, data quality, snapshot
                          parsing, the keyed upsert, diagnostics, ARIMA
                          fitting and forecasting, the model registry
* ``ticklens.plans``      ready-made jobs that read a folder of tables and
                          return one result frame each
* ``ticklens.streaming``  incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"
