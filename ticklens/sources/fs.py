"""Small file-system checks through the session's Hadoop file system.

Paths may be local, HDFS or object stores; the Hadoop ``FileSystem`` that
Spark already uses resolves each scheme.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def unescaped(name: str) -> str:
    """The partition value that Spark wrote as the folder name ``name``."""
    return unquote(name)


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file in one step; fails if there is one of that name."""
    fs, hpath = _fs_and_path(spark, path)
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{hpath.getParent()}/.{uuid.uuid4().hex}")
    write_bytes(spark, name.toString(), text.encode())
    if fs.exists(hpath) or not fs.rename(name, hpath):
        raise FileExistsError(f"{path} was written by another job; run this one again")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small binary file (overwriting one of the same name)."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
