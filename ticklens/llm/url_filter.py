"""URL rules by hashed expressions, for rule lists of any length.

A rule names a host, which stands for its subdomains too, and the beginning of a
path.  Each URL is expanded into the suffixes of its host combined with the
beginnings of its path up to each slash.  Expressions and rules meet in an
equi-join on a short prefix of their digests; the full digest and the rest of the
path then confirm a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, beginning of the path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What lies between the first ``://`` and the next slash, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for every distinct URL that a rule fits.

    The longest rule wins, of equally long ones the one with the longer host, and
    a blocking rule wins over an allowing one with the same host and path.
    """
    keyed = rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        "verdict",
        _digest(F.col("host"), _folder(F.col("path"))).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # No expression deeper than the deepest rule can match, which bounds the expansion of odd URLs.
    labels, slashes = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))))
    ).first()
    split = (
        urls.select("url")
        .where("url IS NOT NULL")
        .distinct()
        .withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    )
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(labels or 0) + F.lit(1))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    begun = lambda n: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))
    folders = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.lit(slashes or 0)), lambda n: F.when(n == 0, "").otherwise(begun(n)))
    )
    expressions = (
        split.select("url", "path", F.explode(suffixes).alias("suffix"), folders.alias("folders"))
        .select("url", "path", "suffix", F.explode("folders").alias("folder"))
        .select("url", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        "verdict",
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    return (
        expressions.join(keyed, "prefix")
        .where(fits)
        .groupBy("url")
        .agg(F.max(rank).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  URLs that no
    rule fits, null ones and those without ``://`` have a null rule and the verdict
    ``otherwise``.  Repeated rows get equal verdicts.  Other columns pass through,
    and those named like a result are replaced.
    """
    kept = pages.drop("rule", "verdict")
    return (
        kept.join(matching_rules(pages, rules), "url", "left")
        .withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
        .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
    )


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and the verdict for every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
