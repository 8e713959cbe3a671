"""Keyed tables of plain files whose content changes in one step.

A table is a folder.  Each write puts whole partitions into a new subfolder, and then
one small manifest that names the current subfolder of every partition:

    <table>/_versions/00000007.json
    <table>/run=r3f9.../month=2025-01/part-...

Readers take the manifest with the highest number.  Until it appears, they see the
version before, so a write that stops at any moment leaves every stored row readable
and is simply run again.  Two writers can't both add the same version: the second one
fails and may be run again.

A table can also start as a view of files that already exist elsewhere.  Their
partitions are read from there until a merge replaces them, so nothing is copied.

Old subfolders stay, for readers that still use them.  ``unused_folders`` names those
that can be deleted once no such reader is left.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.session import new_work_dir
from ticklens.sources import fs

VERSIONS = "_versions"


def newest_per_key(rows: DataFrame, keys: Sequence[str], order_col: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, whole, NULLs included.

    Several order columns compare in turn.  ``max_by`` over a struct of the
    other columns is a partial aggregate, so repeated keys shrink before the
    shuffle however skewed the key is.
    """
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.col(order_col) if isinstance(order_col, str) else F.struct(*[F.col(c) for c in order_col])
    agg = rows.groupBy(*keys).agg(F.max_by(packed, order).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*rows.columns)


def stored_copy(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows, computed once and read from compressed files in the session's checkpoint folder.

    Rows with near ``keys`` are alike, such as the bodies of one coin.  Each task sorts its
    rows by them, so that these files and every later shuffle compress better.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "batch")
    rows.sortWithinPartitions(*keys).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Version:
    """What a table consists of: a folder for each partition written so far, and the files it started from."""

    number: int = 0
    folders: dict[str, str | None] = field(default_factory=dict)  # None: replaced by nothing
    origin: str | None = None


@dataclass(frozen=True)
class KeyedTable:
    """One row per key in files of ``fmt``, partitioned by ``partition_col``, the last column of ``schema``.

    ``order_col`` tells which row of a key is the newest.  ``origin_rows`` reads the
    files that the table may have started from, as rows of ``schema``.
    """

    schema: T.StructType
    partition_col: str
    keys: tuple[str, ...]
    order_col: str | tuple[str, ...]
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=lambda: {"compression": "zstd"})
    origin_rows: Callable[[SparkSession, str], DataFrame] | None = None

    def version(self, spark: SparkSession, path: str) -> Version | None:
        """The current version of the table at ``path``; None if there is no table."""
        names = [name for name in fs.list_names(spark, f"{path}/{VERSIONS}") if name.endswith(".json")]
        if not names:
            return None
        content = json.loads(fs.read_marker(spark, f"{path}/{VERSIONS}/{max(names)}"))
        return Version(int(max(names)[: -len(".json")]), content["folders"], content["origin"])

    def read(self, spark: SparkSession, path: str, wanted: Callable[[str], bool] = lambda _: True,
             schema: T.StructType | None = None) -> DataFrame:
        """The current rows of the partitions whose value is ``wanted``; other folders aren't even listed."""
        version, schema = self.version(spark, path), schema or self.schema
        if version is None:
            raise FileNotFoundError(f"no table at {path}")
        folders = [f"{path}/{folder}" for value, folder in version.folders.items() if folder and wanted(value)]
        rows = spark.createDataFrame([], schema)
        if folders:
            reader = spark.read.schema(schema).format(self.fmt).options(**self.options).option("basePath", path)
            rows = reader.load(folders).select(*schema.fieldNames())
        if version.origin and self.origin_rows:
            kept = self.origin_rows(spark, version.origin)
            if version.folders:
                kept = kept.where(~F.col(self.partition_col).cast("string").isin(list(version.folders)))
            rows = kept if not folders else rows.unionByName(kept)
        return rows

    def start_from(self, spark: SparkSession, path: str, origin: str) -> None:
        """Create the table at ``path`` as a view of the files at ``origin``, which must hold one row per key and stay."""
        self._switch(spark, path, Version(1, {}, origin))

    def replace(self, spark: SparkSession, path: str, rows: DataFrame, partitions: Sequence[str] | None = None) -> list[str]:
        """Put ``rows`` in place of whole partitions: those given, or those that ``rows`` has; returns them.

        Adaptive execution sizes the files: a large partition is written by several tasks
        and small ones share a task.
        """
        return self._write(spark, path, rows.hint("rebalance", self.partition_col), partitions)

    def _write(self, spark: SparkSession, path: str, rows: DataFrame, partitions: Sequence[str] | None) -> list[str]:
        version = self.version(spark, path) or Version()
        run = f"run=r{uuid.uuid4().hex}"
        rows.write.partitionBy(self.partition_col).format(self.fmt).options(**self.options).save(f"{path}/{run}")
        written = {
            fs.unescaped(name.split("=", 1)[1]): f"{run}/{name}"
            for name in fs.list_names(spark, f"{path}/{run}")
            if name.startswith(f"{self.partition_col}=")
        }
        replaced = dict.fromkeys(written if partitions is None else map(str, partitions)) | written
        self._switch(spark, path, Version(version.number + 1, version.folders | replaced, version.origin))
        return sorted(replaced)

    def merge(self, spark: SparkSession, path: str, updates: DataFrame, stored: bool = False) -> list[str]:
        """Insert or replace rows by key, the newest row of each key winning whole; returns the partitions written.

        Only partitions that ``updates`` touches are read and written.  Creates the table if absent.
        ``updates`` is read twice, so it is stored first unless it is ``stored`` already.
        """
        batch = updates.select(*self.schema.fieldNames())
        if not stored:
            batch = stored_copy(batch, self.keys)
        touched = {str(value): count for value, count in batch.groupBy(self.partition_col).count().collect()}
        if not touched:
            return []
        rows = batch
        if self.version(spark, path):
            current = self.read(spark, path, touched.__contains__)
            rows = current.where(F.col(self.partition_col).cast("string").isin(list(touched))).unionByName(batch)
        # One shuffle serves the search for the newest rows and the files: it deals pieces of partitions to the tasks.
        dealt = self._in_pieces(spark, rows, touched).repartition(self.partition_col, "_piece")
        order = self.order_col if isinstance(self.order_col, str) else list(self.order_col)
        newest = newest_per_key(dealt, [self.partition_col, "_piece", *self.keys], order)
        return self._write(spark, path, newest.drop("_piece"), list(touched))

    def _in_pieces(self, spark: SparkSession, rows: DataFrame, counts: dict[str, int]) -> DataFrame:
        """The rows with ``_piece``, which cuts partitions by key: the more rows ``counts`` gives one, the more pieces."""
        wanted, total = 2 * int(spark.conf.get("spark.sql.shuffle.partitions")), sum(counts.values())
        pieces = [(value, math.ceil(wanted * max(n / total, 1 / len(counts)))) for value, n in counts.items()]
        sizes = F.broadcast(spark.createDataFrame(pieces, "_value string, _pieces int"))
        piece = F.pmod(F.xxhash64(*self.keys), F.coalesce("_pieces", F.lit(1)))
        cut = rows.join(sizes, F.col(self.partition_col).cast("string") == F.col("_value"), "left")
        return cut.select(*rows.columns, piece.alias("_piece"))

    def unused_folders(self, spark: SparkSession, path: str) -> list[str]:
        """Subfolders that the current version no longer reads, or that a stopped write left behind."""
        version = self.version(spark, path) or Version()
        used = {folder.split("/")[0] for folder in version.folders.values() if folder}
        return [f"{path}/{name}" for name in fs.list_names(spark, path) if name.startswith("run=") and name not in used]

    def _switch(self, spark: SparkSession, path: str, version: Version) -> None:
        """Make ``version`` the current one; a reader sees the whole change or nothing of it."""
        text = json.dumps({"folders": version.folders, "origin": version.origin})
        fs.write_once(spark, f"{path}/{VERSIONS}/{version.number:08d}.json", text)
