"""Landed JSON snapshots: validation, parsing, rejects and landing reports.

A snapshot's coin and day come from the request that fetched it, never from
the body.  A body is accepted when it is a JSON object whose
``market_data.current_price.usd`` exists and holds a number or JSON null; every
other body is rejected with the first failing reason, in this order:

* ``empty``      NULL body, or text that is empty or only white space
* ``bad_json``   does not parse as a JSON object (truncated text and text after the object included)
* ``no_price``   parses, but the price path is missing (``market_data`` null,
                 or an intermediate value that is not an object)
* ``bad_price``  the price exists but is neither a number nor null

Everything is a column expression on the parsed variant, evaluated in the JVM
inside whole-stage code generation; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.functions.json import PRICE_PATH, is_variant_number
from ticklens.functions.values import clean_price
from ticklens.sources.partitioned import newest_per_key

ACCEPTED = "accepted"
END_MARK = "end of the landed body"


def parse_body(body: str) -> Column:
    """A body and a mark as a JSON array, because the parser ignores whatever follows the first value of a text."""
    return F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{END_MARK}"]')))


def _reason(text: Column, parsed: Column, price: Column) -> Column:
    value = F.try_variant_get(parsed, "$[0]", "variant")
    # The mark stands right after the body only if nothing but one JSON value lies before it.
    alone = F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == END_MARK, F.lit(False))
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    return (
        F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit("empty"))
        .when(parsed.isNull() | ~alone | ~is_object, F.lit("bad_json"))
        .when(price.isNull(), F.lit("no_price"))
        .when(F.is_variant_null(price) | is_variant_number(price), F.lit(ACCEPTED))
        .otherwise(F.lit("bad_price"))
    )


def _price(price: Column) -> Column:
    return F.when(is_variant_number(price), price.cast("double"))


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every landed row with ``reason`` and the parsed ``usd_price`` (NULL unless accepted).

    The body is parsed once into a variant column and the price path read
    once; reason and price are then cheap expressions over those columns.
    Catalyst keeps the parsing projection separate instead of inlining the
    parse into every expression that uses it.
    """
    parsed = snapshots.select(
        "ingest_seq", "coin_id", "snap_date", "landed_at", "body", parse_body("body").alias("_v")
    )
    priced = parsed.select("*", F.try_variant_get("_v", PRICE_PATH.replace("$", "$[0]", 1), "variant").alias("_u"))
    reason = _reason(F.col("body"), F.col("_v"), F.col("_u"))
    # The one-row generator keeps later filters on reason above this point, so
    # the optimiser cannot push them below the parse and parse bodies again.
    outcome = F.inline(F.array(F.struct(
        reason.alias("reason"), F.when(reason == ACCEPTED, _price(F.col("_u"))).alias("usd_price")
    )))
    return priced.select("ingest_seq", "coin_id", "snap_date", "landed_at", "body", outcome)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The accepted rows of :func:`classify_snapshots` as price rows; a landing read twice gives two."""
    return classified.where(F.col("reason") == ACCEPTED).select(
        "ingest_seq", "coin_id", F.col("snap_date").alias("date"), "usd_price", F.col("body").alias("full_response")
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The rejected rows of :func:`classify_snapshots` with reason and body; a landing read twice gives two."""
    return classified.where(F.col("reason") != ACCEPTED).select("ingest_seq", "coin_id", "snap_date", "reason", "body")


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Accepted snapshots as price rows, one per distinct landing (ingest_seq).

    Exact repeats of a landing are read once.  The body is kept whole as
    ``full_response``.  Repeated keys with different ``ingest_seq`` all appear;
    choosing between them is the upsert's job.
    """
    return accepted_rows(classify_snapshots(snapshots)).dropDuplicates(["ingest_seq"])


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Landings whose body yields no price row, one per ingest_seq, with the reason and the body as landed."""
    return rejected_rows(classify_snapshots(snapshots)).dropDuplicates(["ingest_seq"])


def _distinct_landings(snapshots: DataFrame, *cols: str) -> DataFrame:
    # Copies of a landing are identical rows, so one row per ingest_seq with a
    # copy count replaces every later count-distinct over ingest_seq.  Partial
    # aggregation collapses copies before the shuffle.
    classified = classify_snapshots(snapshots)
    enriched = classified.select(
        "ingest_seq", *cols,
        (F.col("reason") == ACCEPTED).alias("_accepted"),
        F.col("usd_price").alias("_price"),
    )
    return enriched.groupBy("ingest_seq", *cols, "_accepted", "_price").agg(F.count(F.lit(1)).alias("_copies"))


def landing_daily_summary(snapshots: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct writes, accepted, rejected, late writes and coins.

    A write is late when its day is more than one day before the landing day.
    """
    classified = classify_snapshots(snapshots).withColumn("landed_day", F.to_date("landed_at"))
    landings = classified.groupBy(
        "ingest_seq", "coin_id", "snap_date", "landed_day", (F.col("reason") == ACCEPTED).alias("_accepted")
    ).agg(F.count(F.lit(1)).alias("_copies"))
    return landings.groupBy("landed_day").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_writes"),
        F.count_if(F.col("_accepted")).alias("n_accepted"),
        F.count_if(~F.col("_accepted")).alias("n_rejected"),
        F.count_if(F.datediff("landed_day", "snap_date") > 1).alias("n_late"),
        F.count_distinct("coin_id").alias("n_coins"),
    )


def landing_duplicates(snapshots: DataFrame) -> DataFrame:
    """Coin-days that landed more than once: repeated reads versus re-crawls that changed the price.

    ``n_prices`` counts distinct non-null accepted prices; one price means the
    repeats agree, more means a re-crawl corrected it.
    """
    landings = _distinct_landings(snapshots, "coin_id", "snap_date")
    grouped = landings.groupBy("coin_id", "snap_date").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_writes"),
        F.count_distinct(F.when(F.col("_accepted"), F.col("_price"))).alias("n_prices"),
        F.count_if(~F.col("_accepted")).alias("n_rejected"),
    )
    return grouped.where(F.col("n_rows") > 1)


def correction_audit(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored prices that a batch of accepted snapshots will overwrite, with old and new values.

    For each stored key whose winning write after the upsert is a snapshot
    (higher ``ingest_seq`` than the stored row), one row when the price
    changes: the values differ or exactly one is NULL (stored NaN reads as
    NULL).  The batch is first reduced to its newest write per key with a
    partial aggregate, so only one row per key reaches the join.
    """
    newest = newest_per_key(
        accepted.select("coin_id", "date", "usd_price", "ingest_seq"), ["coin_id", "date"], "ingest_seq"
    )
    old = stored.select("coin_id", "date", clean_price("usd_price").alias("old_price"),
                        F.col("ingest_seq").alias("old_seq"))
    new = newest.select("coin_id", "date", F.col("usd_price").alias("new_price"), F.col("ingest_seq").alias("new_seq"))
    joined = old.join(new, ["coin_id", "date"], "inner")
    changed = (F.col("new_seq") > F.col("old_seq")) & ~F.col("old_price").eqNullSafe(F.col("new_price"))
    return joined.where(changed).select("coin_id", "date", "old_price", "new_price", "old_seq", "new_seq")
