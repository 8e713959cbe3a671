"""Quotes in every currency, read from the stored market responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.functions.json import is_variant_number
from ticklens.operators.snapshots import END_MARK, parse_body

#: Column of a quote and the response's object, from currency to number, that it is read from.
FIGURES = {"price": "current_price", "market_cap": "market_cap", "total_volume": "total_volume"}


def market_quotes(prices: DataFrame) -> DataFrame:
    """Price, market cap and traded volume per coin, day and currency.

    A currency gives a row if any of the three objects names it.  A figure that
    is absent, null or not a number is NULL.  Bodies that are NULL or not a JSON
    object, or that hold none of the objects, give no rows.
    """
    parsed = prices.select("coin_id", "date", parse_body("full_response").alias("body"))
    parsed = parsed.where(F.try_variant_get("body", "$[1]", "string") == END_MARK)
    maps = parsed.select("coin_id", "date", *[
        F.coalesce(
            F.try_variant_get("body", f"$[0].market_data.{name}", "map<string,variant>"),
            F.create_map().cast("map<string,variant>"),
        ).alias(figure)
        for figure, name in FIGURES.items()
    ])
    currencies = F.array_distinct(F.concat(*[F.map_keys(figure) for figure in FIGURES]))
    quoted = maps.select("*", F.explode(currencies).alias("currency"))
    values = quoted.select("coin_id", "date", "currency", *[
        F.try_element_at(figure, F.col("currency")).alias(figure) for figure in FIGURES
    ])
    # Copies of a stored row give equal quotes, so any of them will do.
    return values.groupBy("coin_id", "date", "currency").agg(*[
        F.max(F.when(is_variant_number(F.col(figure)), F.col(figure).cast("double"))).alias(figure) for figure in FIGURES
    ])
