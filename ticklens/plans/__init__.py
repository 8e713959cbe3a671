"""Ready-made jobs over a folder of tables.

Each ``run_*`` function takes a session and the folder that holds the tables
(``coin_prices``, ``coin_snapshots``, ``crawl_ranges``, ``forecast_requests``,
``model_fits``), reads what it needs with the declared schemas and returns one
result frame.  Jobs that write (tables, archives, registries, streaming state)
write under a fresh folder inside the session's ``spark.checkpoint.dir``.
"""
