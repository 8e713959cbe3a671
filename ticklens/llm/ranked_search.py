"""Ranked search: the documents that answer each query best, by the weights of the terms they share.

A first pass turns each batch of documents into a segment: the posting lists of all
terms that queries use, and the length of every document.  Once the segments have
given the corpus counts, each is searched for every query:

* Over the impacts of its postings lies a sparse table, which gives the greatest
  impact of a term between any two documents in one step.
* The sum of these maxima over a query's terms bounds the score of every document of
  an interval.  The search takes the intervals with the highest bounds first, scores
  the document of greatest impact in each, and goes on with the two parts beside it.
* It ends when no interval can reach the best documents found so far.  These are
  carried from segment to segment, so later segments mostly end after a few steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklens.llm import blocks
from ticklens.session import checkpoint_root, ship_package

#: Terms consist of ASCII letters and digits and of all other characters beyond ASCII.
IN_TERM = blocks.table_of(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Bytes of queries that are sent to all tasks at once; more take further passes.
QUERY_BYTES = 4 << 20
#: Intervals that one step of a search splits.
AT_ONCE = 32
_NO_ID = -(1 << 63)


class Query(NamedTuple):
    number: int
    terms: np.ndarray  # places in the sorted vocabulary
    weights: np.ndarray  # times the occurrences in the query


class Segment(NamedTuple):
    """Postings of a batch of documents, by term and then by document; documents are in order of their ids."""

    ids: np.ndarray
    keys: np.ndarray  # term * documents + document
    impacts: list[np.ndarray]  # the sparse table: greatest (impact << 32 | place) of 1, 2, 4, ... postings


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return blocks.words([text.translate(blocks.LOWER) for text in texts], IN_TERM)


def _segments(vocabulary):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary.value
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            texts = blocks.text_bytes(batch.column("text").take(pa.array(order)))
            sizes, keys, counts = [], [], []
            for first, last in blocks.blocks(texts):
                hashes, bounds = _terms(texts[first:last])
                sizes.append(np.diff(bounds))
                place = blocks.places_in(hashes, terms)
                known = place >= 0
                doc = np.repeat(np.arange(first, last), sizes[-1])
                key, count = np.unique(place[known] * len(ids) + doc[known], return_counts=True)
                keys.append(key), counts.append(count)
            if not len(ids):
                continue
            keys, counts = np.concatenate(keys), np.concatenate(counts)
            by_term = np.argsort(keys, kind="stable")
            packed = [ids[order], np.concatenate(sizes), keys[by_term], counts[by_term]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.astype(np.int64).tobytes()], pa.binary()) for part in packed], names=_PARTS
            )

    return index


_PARTS = ["ids", "sizes", "keys", "counts"]


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield [np.frombuffer(batch.column(name)[i].as_py(), np.int64) for name in _PARTS]


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term, and under -1 and -2 the documents with terms and all their terms."""
    for ids, sizes, keys, _ in _unpacked(batches):
        terms, counts = np.unique(keys // len(ids), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[terms, -1, -2]), pa.array(np.r_[counts, (sizes > 0).sum(), sizes.sum()])], names=["term", "n"]
        )


def impact(counts: np.ndarray, sizes: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term's occurrences in a document of a given length count for, in whole numbers below a million."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * (75 + 25 * sizes * n_docs // max(n_terms, 1)))


def segment(ids: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> Segment:
    table = [impacts << 32 | np.arange(len(impacts))]
    longest = np.bincount(keys // len(ids)).max(initial=0)
    while 2 << (len(table) - 1) <= longest:
        half = 1 << (len(table) - 1)
        table.append(np.maximum(table[-1][:-half], table[-1][half:]))
    return Segment(ids, keys, table)


def _greatest(segment: Segment, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The table's greatest value between each ``low`` and ``high``, or 0 where nothing lies between."""
    found = np.zeros(low.shape, np.int64)
    level = np.frexp(np.maximum(high - low, 1))[1] - 1
    for k in range(len(segment.impacts)):
        at = np.nonzero((level == k) & (high > low))
        row = segment.impacts[k]
        found[at] = np.maximum(row[low[at]], row[high[at] - (1 << k)])
    return found


def best(segment: Segment, query: Query, found: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """The ``most`` best (-score, doc id) pairs among those ``found`` before and the segment's documents."""
    n = len(segment.ids)
    base = query.terms * n
    low, high = np.searchsorted(segment.keys, base)[None], np.searchsorted(segment.keys, base + n)[None]
    first = np.zeros(1, np.int64)  # document of each interval
    greatest = _greatest(segment, low, high)
    bound = ((greatest >> 32) * query.weights).sum(1)
    while len(bound):
        if len(found) == most:  # an equal score counts only with a smaller id
            score, last = -found[-1][0], found[-1][1]
            open_ = (bound > score) | ((bound == score) & (segment.ids[first] < last))
        else:
            open_ = bound > 0
        low, high, first, greatest, bound = (x[open_] for x in (low, high, first, greatest, bound))
        if not len(bound):
            break
        order = np.argsort(-bound, kind="stable")
        now, later = order[:AT_ONCE], order[AT_ONCE:]
        # Split each at the document with the greatest impact of any term.
        term = ((greatest[now] >> 32) * query.weights).argmax(1)
        place = greatest[now, term] & 0xFFFFFFFF
        doc = segment.keys[place] % n
        key = base + doc[:, None]
        middle = np.searchsorted(segment.keys, key)
        hit = segment.keys[np.minimum(middle, len(segment.keys) - 1)] == key
        scores = np.where(hit, (segment.impacts[0][np.minimum(middle, len(segment.keys) - 1)] >> 32) * query.weights, 0).sum(1)
        found = sorted([*found, *zip((-scores).tolist(), segment.ids[doc].tolist())])[:most]
        lows, highs = np.concatenate([low[now], middle + hit]), np.concatenate([middle, high[now]])
        tops = _greatest(segment, lows, highs)
        low, high = np.concatenate([low[later], lows]), np.concatenate([high[later], highs])
        first = np.concatenate([first[later], first[now], np.minimum(doc + 1, n - 1)])
        greatest = np.concatenate([greatest[later], tops])
        bound = np.concatenate([bound[later], ((tops >> 32) * query.weights).sum(1)])
    return found


def _search(shared, n_docs: int, n_terms: int, most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: list[Query] = shared.value
        found: list[list[tuple[int, int]]] = [[] for _ in queries]
        for ids, sizes, keys, counts in _unpacked(batches):
            if len(keys):
                part = segment(ids, keys, impact(counts, sizes[keys % len(ids)], n_docs, n_terms))
                found = [best(part, query, old, most) for query, old in zip(queries, found)]
        rows = [(query.number, doc, -score) for query, pairs in zip(queries, found) for score, doc in pairs]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return search


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """Per item, its ``most`` best documents: item_id, rank (from 1), doc_id and score.

    ``items`` has item_id and text, ``docs`` doc_id and text.  A term counts the more, the
    rarer it is among documents, the more often it stands in a document and the shorter the
    document is.  Only documents with a score above 0 are given, equal scores by ascending
    doc_id, null ids first.  Each distinct pair of item_id and text is an item, and each row
    of ``docs`` a document.  Null and empty texts have no terms.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    items = items.select("item_id", "text").distinct()
    groups = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        if not rows:
            continue
        hashes, bounds = _terms([(row.text or "").encode() for row in rows])
        vocabulary = np.unique(hashes)
        if not len(vocabulary):
            continue
        segments = (
            docs.select("doc_id", "text")
            .mapInArrow(_segments(spark.sparkContext.broadcast(vocabulary)), ", ".join(f"{p} binary" for p in _PARTS))
            .checkpoint()
        )
        # One count for each term of the queries, which the bytes of a group bound.
        counted = segments.mapInArrow(_corpus_counts, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
        counts = dict(counted.collect())
        n_docs, n_terms = counts.get(-1, 0), counts.get(-2, 0)
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(vocabulary))]
        queries = []
        for number in range(len(rows)):
            terms, times = np.unique(hashes[bounds[number] : bounds[number + 1]], return_counts=True)
            terms = np.searchsorted(vocabulary, terms)
            queries.append(Query(number, terms, np.array(weights, np.int64)[terms] * times))
        shared = spark.sparkContext.broadcast([query for query in queries if len(query.terms)])
        found = segments.mapInArrow(_search(shared, n_docs, n_terms, most), "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], "query bigint, item_id bigint")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(names, "query")
        result = result.unionByName(
            ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
        )
    return result


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return search(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
