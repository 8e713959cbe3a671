"""Quality rules: how far a document's histograms lie from those of its language.

Two histograms describe a document: the shares of character classes, and the
shares of each language's commonest words.  References are the medians of both
over the corpus, language by language, so up to half of the documents may be junk
without moving them far.  A document is kept when its Jensen-Shannon distance to
the nearest reference is small in both.  Short texts have uneven histograms, so
each is judged from a least length only.

Common words are known for a few languages.  Texts in others are judged by the character
classes of their own language, once the corpus holds enough of it, and never against
another language; until then, only the rules without references apply to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.expressions import SPACE, bind, words
from ticklens.session import checkpoint_root

#: The commonest words of the languages that have a reference.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich",
    "en": "the of and to in a is that for it",
    "es": "de la que el en y a los se del",
    "fr": "de la le et les des en un du une",
}
_WORDS = sorted({word for listed in COMMON_WORDS.values() for word in listed.split()})

#: Another language has a reference from so many long documents on, and from this share of all of them, which
#: bounds the number of references.
LEAST_DOCUMENTS, LEAST_SHARE = 50, 0.001

#: Texts with fewer characters or words are not judged by the histogram concerned.
LEAST_CHARS, LEAST_WORDS = 400, 150
#: Largest distances, from 0 (equal) to 1 (nothing in common), of kept documents.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.2, 0.28


def repeated_words(listed: Column, size: int = 3) -> Column:
    """How many words lie in windows of ``size`` words that occur twice or more, the first occurrence included.

    A window is one number: its hash in the upper bits and its place in as many
    lower bits as the text needs.  Sorted, equal windows are neighbours.
    """
    shift = lambda name, value, bits: F.call_function(name, value, bits)

    def covered(grams: Column, bits: Column) -> Column:
        same = lambda other, gram: shift("shiftrightunsigned", other.bitwiseXOR(gram), bits) == 0
        twice = F.filter(grams, lambda gram, i: same(F.get(grams, i - 1), gram) | same(F.get(grams, i + 1), gram))
        below = shift("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda gram: gram.bitwiseAND(below).cast("int"))),
            F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
            lambda so_far, at: F.struct(
                at.alias("last"), (so_far["n"] + F.least(F.lit(size), at - so_far["last"])).alias("n")
            ),
            lambda so_far: so_far["n"],
        )

    def counted(listed: Column, bits: Column) -> Column:
        grams = F.transform(
            F.slice(listed, 1, F.size(listed) - (size - 1)),
            lambda word, i: shift(
                "shiftleft", F.xxhash64(word, *(F.get(listed, i + k) for k in range(1, size))), bits
            ).bitwiseOR(i.cast("bigint")),
        )
        return bind(F.sort_array(grams), lambda grams: covered(grams, bits))

    bits = lambda listed: F.length(F.bin(F.size(listed)))
    return F.when(
        F.size(listed) > size, bind(listed, lambda listed: bind(bits(listed), lambda bits: counted(listed, bits)))
    ).otherwise(0)


def _left(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that verdicts rest on.

    Adds n_words, word_chars (characters of words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words, class_counts
    (lower case, upper case, digits, beyond ASCII, punctuation) and word_counts
    (of each common word).  A null text counts as empty.
    """
    counted = docs.withColumn("text_", F.coalesce("text", F.lit("")))
    counted = counted.withColumns(
        {
            "words_": words(F.col("text_")),
            "rest_": _left(F.col("text_"), "[a-z]+"),
            "lines_": F.filter(F.split("text_", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    counted = counted.withColumns(
        {
            "lower_": F.length("text_") - F.length("rest_"),
            "marks_": _left(F.col("rest_"), SPACE),
            "known_": F.concat_ws("  ", F.lit(""), F.filter("words_", lambda word: word.isin(_WORDS)), F.lit("")),
        }
    )
    marks = F.col("marks_")
    without = lambda pattern: F.length(marks) - F.length(_left(marks, pattern))
    classes = [without(p) for p in ("[A-Z]+", "[0-9]+", r"[^\x00-\x7F]+", r"""[.,;:!?'"()-]+""")]
    count = lambda word: (
        (F.length("known_") - F.length(F.replace("known_", F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)
    ).cast("int")
    return counted.withColumns(
        {
            "n_words": F.size("words_").cast("bigint"),
            "word_chars": (F.col("lower_") + F.length(marks)).cast("bigint"),
            "n_symbols": (F.length(marks) - F.length(F.translate(marks, "#*$%&|<>", ""))).cast("bigint"),
            "n_dup_lines": (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("bigint"),
            "n_repeat_words": repeated_words(F.col("words_")).cast("bigint"),
            "class_counts": F.array("lower_", *classes),
            "word_counts": F.array(*map(count, _WORDS)),
            # Spark moves a filter on results below the expressions it uses, which would repeat them all.
            # It leaves filters on row numbers where they are.
            "row_number_": F.monotonically_increasing_id(),
        }
    ).drop("text_", "words_", "rest_", "lines_", "lower_", "marks_", "known_")


def _shares(counts: str, total: str) -> Column:
    """Shares of the counts and of what they leave of the total."""
    left = F.col(total) - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.transform(F.concat(F.col(counts).cast("array<bigint>"), F.array(left)), lambda n: n / F.col(total))


def _class_shares() -> Column:
    return _shares("class_counts", "word_chars")


def _word_shares() -> Column:
    return _shares("word_counts", "n_words")


#: Class shares and common-word shares of each language.
References = dict[str, tuple[list[float], list[float]]]


def learn_references(measured: DataFrame) -> References:
    """The median shares of each language, over all its documents that are long enough.

    One row for each language in ``COMMON_WORDS`` and for each other that is frequent enough
    comes back to the driver, at most a thousand.
    """
    shares = measured.where(
        F.col("lang").isNotNull()
        & (F.col("word_chars") >= LEAST_CHARS)
        & (F.col("n_words") >= LEAST_WORDS)
        & (F.col("row_number_") >= 0)
    ).select("lang", _class_shares().alias("classes"), _word_shares().alias("words"))
    medians = lambda name, n: F.array(*(F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(n)))
    by_lang = shares.groupBy("lang").agg(
        F.count("*").alias("n"), medians("classes", 6).alias("classes"), medians("words", len(_WORDS) + 1).alias("words")
    )
    frequent = (F.col("n") >= LEAST_DOCUMENTS) & (F.col("n") >= LEAST_SHARE * F.col("total"))
    rows = by_lang.withColumn("total", F.expr("sum(n) OVER ()")).where(F.col("lang").isin(list(COMMON_WORDS)) | frequent)
    even = lambda values: [value / (sum(values) or 1) for value in values]
    return {row.lang: (even(row.classes), even(row.words)) for row in rows.collect()}


def distance(shares: Column, reference: Sequence[float] | Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of shares."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    reference = reference if isinstance(reference, Column) else F.lit(list(reference))
    terms = F.zip_with(shares, reference, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def _nearest(shares: Column, references: References, k: int, most: float) -> Column:
    """The distance to the document's own language if it is small enough, else to the nearest one with common words.

    For a language without common words, only its own character classes count.
    """
    known = {lang: r[k] for lang, r in references.items() if lang in COMMON_WORDS}
    others = {lang: r[k] for lang, r in references.items() if lang not in COMMON_WORDS}

    def measured(shares: Column) -> Column:
        result = F.lit(None).cast("double")
        if known:
            own = F.coalesce(*(F.when(F.col("lang") == lang, distance(shares, r)) for lang, r in known.items()))
            every = F.least(F.lit(1.0), *(distance(shares, r) for r in known.values()))
            nearest = bind(own, lambda own: F.when(own <= most, own).otherwise(every))
            result = F.when(F.col("lang").isin(list(COMMON_WORDS)), nearest)
        if others and k == 0:
            listed = F.create_map(*(F.lit(x) for pair in others.items() for x in pair))
            reference = F.try_element_at(listed, F.col("lang"))
            result = F.coalesce(result, F.when(F.col("lang").isin(list(others)), distance(shares, reference)))
        return result

    return bind(shares, measured)


def judge(measured: DataFrame, references: References) -> DataFrame:
    """Measured documents with class_distance, word_distance, base_failed and kept instead of the histograms.

    ``base_failed`` marks texts below 50 words and those with over half of their
    words in repeated windows.  The other documents are kept unless a distance is
    too large.  Distances are null, and never reject, where a text is too short
    for the histogram or no reference exists.  Every row is judged by itself, so
    repeated rows get equal verdicts; other columns pass through, and those named
    like a result are replaced.
    """
    classes = _nearest(_class_shares(), references, 0, MOST_CLASS_DISTANCE)
    common = _nearest(_word_shares(), references, 1, MOST_WORD_DISTANCE)
    return (
        measured.withColumn("class_distance", F.when(F.col("word_chars") >= LEAST_CHARS, classes))
        .withColumn("word_distance", F.when(F.col("n_words") >= LEAST_WORDS, common))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn(
            "kept",
            (F.col("row_number_") >= 0)
            & ~F.col("base_failed")
            & (F.coalesce("class_distance", F.lit(0.0)) <= MOST_CLASS_DISTANCE)
            & (F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE),
        )
        .drop("class_counts", "word_counts", "row_number_")
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns of ``docs``."""
    measured = measure(docs.select(F.struct("*").alias("row_"), "text", "lang"))
    return judge(measured, learn_references(measured)).where("kept").select("row_.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts and distances behind it."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    measured = measure(docs).drop("text").checkpoint()
    return judge(measured, learn_references(measured)).drop("lang")
