"""Benchmark passages in documents, within a budget of edits.

Texts are compared as their letters and digits in lower case.  A passage of n
characters that was copied with at most k edits still shares n - q + 1 - k*q of
its q-grams with the copy (the q-gram lemma), all on diagonals within k of each
other.  Shared q-grams are counted in overlapping bands of diagonals, bands that
reach the bound are kept, and a banded alignment confirms the edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import blocks
from ticklens.session import ship_package

#: Length of a gram in bytes.
Q = 12
#: Edits allowed for each byte of a passage.
EDIT_RATE = 0.05
#: Passages with fewer letters and digits, a word or two, are too common to prove copying and are never reported.
LEAST_PASSAGE = 12
#: Passages with fewer letters and digits must be found word by word, without any edit.
SHORT_PASSAGE = 24
#: Pairs of places of shared grams that are counted at once, and diagonals that are aligned at once.
SLICE_PAIRS, MOST_DIAGONALS = 1 << 21, 1 << 16
#: Passages are compared in groups of about so many bytes, each of which is sent to all tasks.
GROUP_BYTES = 16 << 20

_WORD = re.compile(r"[^\W_]+")
_DROPPED = bytes(b for b in range(128) if not chr(b).isalnum())


def normalised(text: str) -> bytes:
    """The letters and digits of a text in lower case; other ASCII characters and white space go."""
    return text.lower().encode("utf-8", "surrogatepass").translate(None, _DROPPED)


def _grams(data: bytes) -> np.ndarray:
    """A hash of the Q bytes at every position."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    head = np.ndarray((n,), "<u8", data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    tail = np.ndarray((n,), "<u4", data, 8, (1,)).astype(np.uint64)
    return (head ^ (head >> np.uint64(32)) ^ tail) * np.uint64(0xD6E8FEB86659FD93)


class Passages(NamedTuple):
    """Passages and an index of their grams."""

    ids: list[int]
    words: list[str | None]  # of short passages
    texts: list[bytes]
    edits: np.ndarray  # allowed for each passage
    bounds: np.ndarray  # shared grams that a band needs
    grams: np.ndarray  # distinct, sorted
    first: np.ndarray  # of each gram, its first place in items and offsets
    items: np.ndarray
    offsets: np.ndarray
    seen: np.ndarray  # by the leading bits of a gram: may it be in the index?


def index_passages(items: list[tuple[int, str]]) -> Passages:
    kept = [(i, normalised(text)) for i, text in items]
    words = [word_line(text) if len(short) < SHORT_PASSAGE else None for (_, short), (_, text) in zip(kept, items)]
    words = [line for line, (_, text) in zip(words, kept) if len(text) >= LEAST_PASSAGE]
    kept = [(i, text) for i, text in kept if len(text) >= LEAST_PASSAGE]
    lengths = np.array([len(text) for _, text in kept], np.int64)
    edits = np.minimum((lengths * EDIT_RATE).astype(np.int64), (lengths - Q) // Q)
    hashes = [_grams(text) for _, text in kept]
    every = np.concatenate([np.empty(0, np.uint64), *hashes])
    order = np.argsort(every, kind="stable")
    grams, first = np.unique(every[order], return_index=True)
    seen = np.zeros(1 << 22, bool)
    seen[every >> np.uint64(42)] = True
    return Passages(
        [i for i, _ in kept],
        words,
        [text for _, text in kept],
        edits,
        lengths - Q + 1 - edits * Q,
        grams,
        np.r_[first, len(every)],
        np.repeat(np.arange(len(kept)), [len(h) for h in hashes])[order],
        np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order],
        seen,
    )


def edit_distance(passage: bytes, region: bytes, width: int) -> int:
    """The fewest edits that turn ``passage`` into any part of ``region``.

    Only the first ``width`` diagonals are followed, so the region starts where
    the passage may start at the earliest.
    """
    far = np.int32(len(passage) + 1)
    steps = np.arange(width, dtype=np.int32)
    target = np.full(len(passage) + width, -1, np.int16)
    target[: len(region)] = np.frombuffer(region, np.uint8)[: len(target)]
    row = np.zeros(width, np.int32)
    for i, byte in enumerate(passage):
        row = np.minimum(row + (target[i : i + width] != byte), np.r_[row[1:], far] + 1)
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


def shared_grams(passages: Passages, places: np.ndarray, found: np.ndarray, shift: int) -> tuple[np.ndarray, ...]:
    """Passage, band and number of shared grams for every band of diagonals that shares any.

    Bands are two strides wide and start at every stride, so that k + 1 neighbouring
    diagonals fit into one.  A text that repeats a gram which a passage repeats too has very
    many pairs of places, so these are counted slice by slice.
    """
    counts = passages.first[found + 1] - passages.first[found]
    ends = np.cumsum(counts)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(SLICE_PAIRS, ends[-1], SLICE_PAIRS)), len(found)])
    n_bands = int(places[-1]) + shift + 2
    keys, shared = [], []
    for first, last in zip(cuts[:-1], cuts[1:]):
        n = counts[first:last]
        rows = np.repeat(passages.first[found[first:last]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = passages.items[rows]
        diagonal = np.repeat(places[first:last], n) - passages.offsets[rows] + shift
        key = item * n_bands + diagonal // (passages.edits[item] + 1)
        key = np.concatenate([key, key - 1])
        low = key.min()
        if key.max() - low < 8 * len(key):
            times = np.bincount(key - low)
            keys.append(np.flatnonzero(times) + low)
            shared.append(times[times > 0])
        else:
            some, times = np.unique(key, return_counts=True)
            keys.append(some), shared.append(times)
    keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    shared = np.bincount(place, np.concatenate(shared)).astype(np.int64)
    return keys // n_bands, keys % n_bands, shared


def matches(text: bytes, passages: Passages, places: np.ndarray, found: np.ndarray) -> dict[int, int]:
    """Fewest edits of every passage in ``text``; ``places`` holds known grams, ``found`` which ones."""
    shift = len(text) + max(map(len, passages.texts))
    item, band, shared = shared_grams(passages, places, found, shift)
    enough = shared >= passages.bounds[item]
    item, band = item[enough], band[enough]
    # Neighbouring bands of a passage are aligned together, up to a bounded number of diagonals.
    most = np.maximum(MOST_DIAGONALS // (passages.edits[item] + 1), 1)
    new = np.r_[True, (item[1:] != item[:-1]) | (band[1:] != band[:-1] + 1)]
    starts = np.flatnonzero(new)
    within = np.arange(len(item)) - np.repeat(starts, np.diff(np.r_[starts, len(item)])) if len(item) else item
    starts = np.flatnonzero(within % most == 0)
    best: dict[int, int] = {}
    for first, last in zip(starts, np.r_[starts[1:], len(item)] - 1):
        i = int(item[first])
        if best.get(i) == 0:
            continue
        passage, edits = passages.texts[i], int(passages.edits[i])
        width = int(band[last] - band[first] + 2) * (edits + 1)
        start = int(band[first]) * (edits + 1) - shift
        region = text[max(0, start) : start + width + len(passage)]
        if passage in region:
            best[i] = 0
            continue
        region = b"\xff" * max(0, -start) + region
        distance = edit_distance(passage, region, width)
        if distance <= edits:
            best[i] = min(distance, best.get(i, distance))
    return best


def word_line(text: str) -> str:
    """The words of a text in lower case, one space around each."""
    return f" {' '.join(_WORD.findall(text.lower()))} "


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages: Passages = shared.value
        for batch in batches:
            ids, items, edits = [], [], []
            texts = batch.column("text").fill_null("").to_pylist()
            doc_ids = batch.column("doc_id").to_pylist()
            for first, last in blocks.blocks(texts):
                cleaned = [normalised(text) for text in texts[first:last]]
                starts = np.r_[0, np.cumsum([len(text) + Q for text in cleaned])]
                grams = _grams((b" " * Q).join([*cleaned, b""]))
                at = np.flatnonzero(passages.seen[grams >> np.uint64(42)])
                found = blocks.places_in(grams[at], passages.grams)
                at, found = at[found >= 0], found[found >= 0]
                cuts = np.searchsorted(at, starts)
                for i in np.flatnonzero(np.diff(cuts) >= passages.bounds.min()):
                    part = slice(cuts[i], cuts[i + 1])
                    for item, distance in matches(cleaned[i], passages, at[part] - starts[i], found[part]).items():
                        if passages.words[item] and passages.words[item] not in word_line(texts[first + i]):
                            continue
                        ids.append(doc_ids[first + i]), items.append(passages.ids[item]), edits.append(distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(items, pa.int64()), pa.array(edits, pa.int64())],
                names=["doc_id", "item_id", "edits"],
            )

    return search


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark passage that a document holds.

    ``edits`` is the distance between the passage and its closest copy in the
    document, at most a twentieth of the passage's letters and digits.  Null and
    empty texts match nothing, nor do passages below ``LEAST_PASSAGE`` letters and digits.
    Those below ``SHORT_PASSAGE`` must occur word by word.  Equal
    rows are given once; other columns are ignored.  The benchmark is sent to
    the tasks in groups of bounded size, with one pass over the documents each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    result = spark.createDataFrame([], "doc_id bigint, item_id bigint, edits bigint")
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        passages = index_passages(sorted((row.item_id, row.text) for row in rows if row.item_id is not None))
        if passages.ids:
            search = _search(spark.sparkContext.broadcast(passages))
            found = docs.select("doc_id", "text").mapInArrow(search, "doc_id bigint, item_id bigint, edits bigint")
            result = result.unionByName(found)
    return result.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and its edits."""
    return contaminated(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
