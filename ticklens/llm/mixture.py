"""Mixing sources to target weights, to the word.

Every source gets a budget of words.  Whole passes over the source use up most of
it.  For the rest, documents are counted by exact length: each length gives its
proportional share, and bounded subset-sum programming over the remaining counts
closes the gap.  Which documents of a length are taken depends on a seed only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklens.llm.expressions import words
from ticklens.session import checkpoint_root, ship_package

#: Words of a budget that are left to dynamic programming.
EXACT_WORDS = 1 << 14
#: Documents of one source and length that are ranked together.
RANKED_ROWS = 10_000
#: A source is repeated at most so often.
MOST_PASSES = 3


def source_targets(totals: DataFrame, weights: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """``totals`` (source, source_size) with ``target``, the words to take from each source.

    Sources in order of code points, null last, get the weights in turn and share
    the sum of all sizes by them.  A target stops at ``MOST_PASSES`` times its
    source's size, and the excess is shared by weight among the others.  In order
    of size over weight, the capped sources come first, so running sums tell
    where capping ends.  One row per source is ranked, not one per document.
    """
    cap = MOST_PASSES * F.col("source_size")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.get(F.lit(list(weights)), F.pmod(place, F.lit(len(weights)))))
    earlier = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda value: F.coalesce(F.sum(value).over(earlier), F.lit(0))
    left = (F.sum("source_size").over(everything) - before(cap)) / (F.sum("weight").over(everything) - before("weight"))
    # Capping a source raises what is left for each weight of the others; past the last capped one it only falls.
    level = F.max("level").over(everything)
    target = F.least(cap.cast("double"), level * F.col("weight"))
    return weighted.withColumn("level", left).select("source", "source_size", target.alias("target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum to ``budget``, or to the closest sum below it.

    ``budget`` is below the sum of all sizes.  Its last ``EXACT_WORDS`` are free for any
    choice of documents; what lies before them is taken from all sizes alike.
    """
    alike = max(0, budget - EXACT_WORDS)
    taken = (counts * (alike / max(1, int((sizes * counts).sum())))).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    order = [i for i in np.argsort(-sizes) if sizes[i]]
    for i in order:
        more = min(int(counts[i] - taken[i]), max(0, left - EXACT_WORDS) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    # Bit n of a number tells whether a sum of n is reachable; counts are split into powers of two.
    reachable, all_bits, steps = 1, (1 << (left + 1)) - 1, []
    for i in order:
        spare, step = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while spare and not reachable >> left:
            step = min(step, spare)
            steps.append((i, step, reachable))
            reachable |= (reachable << (step * int(sizes[i]))) & all_bits
            spare -= step
            step *= 2
    total = reachable.bit_length() - 1
    for i, step, before in reversed(steps):
        if not before >> total & 1:
            taken[i] += step
            total -= step * int(sizes[i])
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    """Passes and extra documents of each size, for the size counts of one source."""
    rows = rows.sort_values("size")
    total, budget = int(rows["source_size"].iloc[0]), round(float(rows["target"].iloc[0]))
    passes = min(MOST_PASSES, budget // total) if total else 0
    sizes, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    extra = fit_budget(sizes, counts, budget - passes * total) if passes < MOST_PASSES else np.zeros(len(rows), np.int64)
    return rows.assign(passes=passes, extra=extra)


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 11) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source, source_size, target and taken.

    ``size`` counts the words of the text, none for a null one.  ``taken`` is how
    many words the mix takes from the document, repeats counted: a multiple of its
    size, up to ``MOST_PASSES`` times.  Null sources form one source.  Reruns agree;
    of rows that are equal in source, size and doc_id, any may be taken.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size")).checkpoint()
    counted = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = counted.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    known = source_targets(totals, weights).withColumnRenamed("source", "of")
    plan = (
        counted.join(known, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(
            _plan,
            "source string, size bigint, n bigint, source_size bigint, target double, passes bigint, extra bigint",
        )
        .checkpoint()
    )
    # Documents of one source and size are dealt to parts by hash, and parts are taken whole until one is not needed whole.
    planned = plan.withColumnsRenamed({"source": "of", "size": "length"})
    order = F.xxhash64(F.lit(seed), "doc_id")
    parts = F.ceil(F.col("n") / RANKED_ROWS)
    dealt = (
        sized.join(planned, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
        .withColumn("order", order)
        .withColumn("part", F.pmod(F.shiftright("order", 8), parts))
        .select("doc_id", "source", "size", "source_size", "target", "passes", "extra", "order", "part")
    )
    earlier = Window.partitionBy("of", "length").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy(F.col("source").alias("of"), F.col("size").alias("length"), F.col("part").alias("in_part"))
        .agg(F.count("*").alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .drop("rows")
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")) & (F.col("part") == F.col("in_part"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "doc_id"))
    return (
        dealt.join(before, same)
        .withColumn("rank", rank + F.col("before"))
        .withColumn("taken", F.col("size") * (F.col("passes") + (F.col("rank") <= F.col("extra")).cast("bigint")))
        .select("doc_id", "size", "source", "source_size", "target", "taken")
    )


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
