"""Text quality from learned subword embeddings.

Every word, every run of three and four bytes and every pair of neighbouring
words is hashed to a row of an embedding table.  A document is the average of its
rows, and a softmax layer turns it into class probabilities.  The rows and the
layer are trained together by stochastic gradient descent.  For scoring, each row
is multiplied by the layer once, which leaves one number for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import blocks
from ticklens.session import ship_package

#: Rows of the embedding table, as a power of two.
BUCKET_BITS = 18
DIMENSIONS = 8
#: Labelled documents that a model is trained on at most, taken in an order that depends on their ids only.
TRAINING_ROWS = 4000
EPOCHS = 5
RATE = 20.0
#: Score from which a document counts as good.
GOOD = 0.7

_SHIFT = np.uint64(64 - BUCKET_BITS)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def features(texts: list[bytes]) -> list[np.ndarray]:
    """The buckets of each text's features, one array for each text.

    Neighbouring words are combined by exclusive or, so a word that repeats the
    one before it gives the same feature whatever the word is.
    """
    hashes, bounds = blocks.words(texts)
    single = ((hashes * _FACTOR) >> _SHIFT).astype(np.int32)
    paired = blocks.mix((hashes[1:] ^ hashes[:-1]) + np.uint64(1)) >> _SHIFT
    paired = paired.astype(np.int32)
    result = []
    for i, text in enumerate(texts):
        start, end = bounds[i], bounds[i + 1]
        parts = [single[start:end], paired[start : max(start, end - 1)]]
        if len(text) >= 4:
            grams = np.ndarray((len(text) - 3,), "<u4", text, 0, (1,)).astype(np.uint64)
            three = (grams & np.uint64(0xFFFFFF)) + np.uint64(1 << 40)
            parts += [((x * _FACTOR) >> _SHIFT).astype(np.int32) for x in (grams, three)]
        result.append(np.concatenate(parts))
    return result


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, seed: int = 3) -> np.ndarray:
    """Weights of all buckets, and the bias last, from (buckets, counts, label) examples.

    Without examples, or with one label only, all weights are zero and the bias
    states the share of label 1 among the examples, one half for none.
    """
    random = np.random.default_rng(seed)
    good = sum(label for _, _, label in examples)
    weights = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    if not 0 < good < len(examples):
        weights[-1] = np.log((good + 1) / (len(examples) - good + 1))
        return weights
    table = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            buckets, counts, label = examples[k]
            rate = RATE * (1 - done / steps)
            done += 1
            shares = (counts / counts.sum()).astype(np.float32)
            rows = table[buckets]
            average = shares @ rows
            scores = layer @ average + bias
            errors = np.exp(scores - scores.max())
            errors /= errors.sum()
            errors[label] -= 1
            table[buckets] = rows - rate * shares[:, None] * (errors @ layer)
            layer -= 0.05 * rate * np.outer(errors, average)
            bias -= 0.001 * rate * errors
    weights[:-1] = table @ (layer[1] - layer[0])
    weights[-1] = bias[1] - bias[0]
    return weights


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, rows = blocks.text_bytes(batch.column("text")), []
        for first, last in blocks.blocks(texts):
            for found in features(texts[first:last]):
                buckets, counts = np.unique(found, return_counts=True)
                rows.append((buckets.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), *(pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1))],
            names=["doc_id", "label", "buckets", "counts"],
        )


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    At most ``most_rows`` labelled documents are used, a sample that is the same
    in every run.  Rows without a label or an id are left out, and so are empty texts.
    """
    ship_package(docs.sparkSession)
    sample = (
        labels.where("label IN (0, 1) AND doc_id IS NOT NULL")
        .select("doc_id", F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most_rows)
    )
    # The sample has a fixed size, so it is sent to the documents and not the other way round.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "text", "label")
        .mapInArrow(_counted, "doc_id bigint, label int, buckets binary, counts binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending"), ("buckets", "ascending")])
        .to_pylist()
    )
    return train(
        [
            (np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["counts"], np.int32), r["label"])
            for r in rows
            if r["buckets"]
        ]
    )


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every row: the probability of label 1, from the whole text.

    A null or empty text has no features and gets the score of the bias alone.
    Rows that repeat a doc_id each give a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            texts, scores = blocks.text_bytes(batch.column("text")), []
            for first, last in blocks.blocks(texts):
                for found in features(texts[first:last]):
                    logit = weights[-1] + (weights[found].mean(dtype=np.float64) if len(found) else 0.0)
                    scores.append(1 / (1 + np.exp(-logit)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that models are tested on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def run_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out quarter's labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    weights = fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
