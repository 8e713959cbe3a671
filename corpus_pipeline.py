"""A cleaned, de-duplicated and mixed training corpus from the documents table, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.  Its
result is written before the next stage reads it, so a lost executor or a restart
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import decontamination, divergence, mixture, near_duplicates, secret_scan
from ticklens.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return divergence.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, which share four fifths of their five-word shingles."""
    dropped = near_duplicates.near_duplicates(docs, length=5).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    dropped = decontamination.contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with ``copies``, the number of times that each is taken; a column of that name is replaced."""
    taken = (
        mixture.mix(docs)
        .where("taken > 0")
        .groupBy("doc_id")
        .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    )
    return docs.drop("copies").join(taken, "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
