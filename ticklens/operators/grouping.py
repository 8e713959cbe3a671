"""Spreading per-series Python work evenly over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

SIZE = "_series_rows"


def by_series(frame: DataFrame, key: str = "coin_id", parallelism: int | None = None) -> PandasGroupedOpsMixin:
    """Group ``frame`` by series for a grouped pandas function, balanced by series length.

    Each row learns its series' length, then rows are range-partitioned by
    (length descending, key): the range bounds come from Spark's distributed
    sampling, so long series land in tasks of their own and short ones share
    tasks, instead of hash collisions stacking long series together.  The
    length is functionally dependent on the key, so grouping by both keeps the
    groups unchanged and lets the grouped function reuse this partitioning.
    The series length rides along as an extra column the function may ignore.
    """
    n = parallelism or max(frame.sparkSession.sparkContext.defaultParallelism * 8, 1)
    sized = frame.withColumn(SIZE, F.count(F.lit(1)).over(Window.partitionBy(key)))
    spread = sized.repartitionByRange(int(n), F.col(SIZE).desc(), F.col(key))
    return spread.groupBy(key, SIZE)
