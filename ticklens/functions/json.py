"""Reading numbers out of JSON market snapshot bodies.

Bodies are kept as text and parsed on demand into Spark's variant type, which
tells a missing path from a JSON null and a number from a quoted string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON paths of the snapshot body that the library reads.
PRICE_PATH = "$.market_data.current_price.usd"
MARKET_CAP_PATH = "$.market_data.market_cap.usd"
TOTAL_VOLUME_PATH = "$.market_data.total_volume.usd"

# Variant type names that count as JSON numbers.
_NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_variant_number(value: Column) -> Column:
    """True when a variant value holds a JSON number (integer, decimal or float)."""
    kind = F.schema_of_variant(value)
    return kind.isin(_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def json_number(body: str | Column, path: str) -> Column:
    """The number at ``path`` of a JSON text, as a double.

    NULL when the text is NULL or not JSON, the path is missing, or the value is
    JSON null or not a number (a quoted "123" is not a number).
    """
    value = F.try_variant_get(F.try_parse_json(_c(body)), path, "variant")
    return F.when(is_variant_number(value), value.cast("double"))


def price_usd(body: str | Column = "full_response") -> Column:
    return json_number(body, PRICE_PATH)


def market_cap_usd(body: str | Column = "full_response") -> Column:
    return json_number(body, MARKET_CAP_PATH)


def total_volume_usd(body: str | Column = "full_response") -> Column:
    return json_number(body, TOTAL_VOLUME_PATH)
