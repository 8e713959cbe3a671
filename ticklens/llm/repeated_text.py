"""Removal of repeated text: every byte of a 100-byte string that stood earlier in the corpus goes.

Suffixes are sorted only where texts can repeat, and only in small pieces:

1. Each 100-byte window of a text is named by its anchor, the 20-byte run with the
   least hash in it.  Equal windows have equal anchors, and neighbouring windows mostly
   share one, so a text falls into stretches of about 40 windows.  A stretch whose
   anchor occurs only once can't hold a repeated window.
2. The other stretches meet by anchor.  A group of them is cut into shards.  Each
   shard's suffixes are sorted and give its Burrows-Wheeler transform, with runs of
   25 bytes as symbols.
3. The transforms are merged.  The interleave of the shards starts with one shard
   after the other.  Each round deals it out by the symbols before the suffixes and
   so sorts it by one symbol more, without comparing suffixes again.  Places where
   neighbours stop agreeing split it into intervals.  After four rounds an interval
   holds equal 100-byte strings, and all but the first of them are repeats.
4. The repeats return to their documents, whose bytes under them are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import blocks
from ticklens.session import ship_package

LENGTH, ANCHOR, SYMBOL = 100, 20, 25
#: Bytes of texts searched for anchors at once, and of a shard, whose suffixes are sorted at once; both fit a core's cache.
BLOCK_BYTES, SHARD_BYTES = 1 << 18, 1 << 16
#: Runs in a window that can be its anchor.
ANCHORS = LENGTH - ANCHOR + 1
#: Windows of a stretch at most, however long a text repeats one anchor.
MOST_WINDOWS = 4096
#: Bytes of the documents, and of the stretches, that one task handles at once, on average.
DOCUMENT_BYTES, STRETCH_BYTES = 8 << 20, 1 << 20
#: Occurrences from which an anchor's windows are dealt out one by one instead of all together.
COMMON = 20_000
_PLACE = ["doc_id", "copy", "start", "windows"]
_NO_ID = -(1 << 63)


def by_value(values: np.ndarray) -> np.ndarray:
    """The stable order of unsigned integers, 16 bits at a time."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    bits = int(values.max()).bit_length() if len(values) else 0
    for shift in range(16, bits, 16):
        part = (values >> values.dtype.type(shift)).astype(np.uint16)
        order = order[np.argsort(part[order], kind="stable")]
    return order


def ranks(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct values, from 0."""
    order = by_value(values)
    dense = np.empty(len(values), np.uint32)
    ordered = values[order]
    dense[order] = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
    return dense


def stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each stretch of windows with one anchor: anchor, number of its text, first window, windows, hash of
    its bytes, and whether it holds its anchor at several places.
    """
    for first, last in blocks.blocks(texts, BLOCK_BYTES):
        data = np.frombuffer(b"".join(texts[first:last]), np.uint8)
        n = len(data) - LENGTH + 1
        if n < 1:
            continue
        sizes = np.array([len(text) for text in texts[first:last]])
        begins = np.cumsum(sizes) - sizes
        sums = blocks.sums(data)
        starts = np.arange(len(data) - ANCHOR + 1)
        runs = least = blocks.run_hashes(sums, starts, starts + ANCHOR)
        span = 1
        while span * 2 <= ANCHORS:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:n], least[ANCHORS - span :][:n])
        text = np.repeat(np.arange(last - first), sizes)[:n]
        within = np.arange(n) - begins[text]
        edge = np.r_[True, (least[1:] != least[:-1]) | (within[1:] % MOST_WINDOWS == 0)]
        inside = within + LENGTH <= sizes[text]
        edge[1:] |= inside[1:] != inside[:-1]
        at = np.flatnonzero(edge)
        windows = np.diff(np.r_[at, n])
        kept = inside[at]
        at, windows = at[kept], windows[kept]
        whole = blocks.run_hashes(sums, at, at + windows + LENGTH - 1)
        anchor, in_window = least[at], np.lib.stride_tricks.sliding_window_view(runs, ANCHORS)
        leftmost = (in_window[at] == anchor[:, None]).argmax(1)
        rightmost = windows + ANCHORS - 2 - (in_window[at + windows - 1, ::-1] == anchor[:, None]).argmax(1)
        yield anchor.view(np.int64), text[at] + first, within[at], windows, whole, leftmost != rightmost


def _sorted_shard(symbols: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The suffixes of a shard in order; those that hold no whole symbol come first, as they stand."""
    n = len(symbols)
    rank = np.empty(n, np.uint64)
    ends = np.flatnonzero(~more)
    rank[ends] = np.arange(len(ends))
    rank[more] = symbols[more] + np.uint64(len(ends))
    jump = SYMBOL
    while True:
        following = np.zeros(n, np.uint64)
        following[:-jump] = rank[jump:]
        following[ends] = 0
        rank = rank << np.uint64(32) | following
        order = np.argsort(rank)
        ordered = rank[order]
        new = ordered[1:] != ordered[:-1]
        if new.all():
            return order
        rank[order] = np.r_[np.uint64(0), np.cumsum(new, dtype=np.uint64)]
        jump *= 2


def repeats(strings: list[bytes], shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Which places of the joined strings begin 100 bytes that begin at an earlier place too, and where strings start.

    The strings are joined with one byte after each, which belongs to none.
    """
    if not strings:
        return np.zeros(0, bool), np.zeros(0, np.int64)
    data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    sizes = np.array([len(s) + 1 for s in strings])
    begins = np.cumsum(sizes) - sizes
    start = np.repeat(begins, sizes)
    at = np.arange(len(data))
    more = at + SYMBOL < start + np.repeat(sizes, sizes)
    sums = blocks.sums(data)
    symbols = np.zeros(len(data), np.uint32)
    symbols[more] = ranks(blocks.run_hashes(sums, at[more], at[more] + SYMBOL))

    # The transform of each shard: its suffixes in order, and the symbol before each (0: none).
    cuts = np.r_[np.flatnonzero(np.r_[True, np.diff(begins // shard_bytes) > 0]), len(begins)]
    cuts = np.r_[begins, len(data)][cuts]
    suffixes = np.concatenate([_sorted_shard(symbols[a:b], more[a:b]) + a for a, b in zip(cuts[:-1], cuts[1:])])
    preceded = suffixes - SYMBOL >= start[suffixes]
    before = np.where(preceded, symbols[suffixes - SYMBOL] + np.uint32(1), np.uint32(0))

    shard = np.arange(len(cuts) - 1, dtype=np.uint32)
    interleave = np.repeat(shard, np.diff(cuts))
    ends = np.repeat(shard, np.add.reduceat(~more, cuts[:-1], dtype=np.int64))
    interval = np.zeros(len(data), np.int32)
    for _ in range(LENGTH // SYMBOL):
        drawn = np.empty(len(data), np.uint32)
        drawn[by_value(interleave)] = before
        order = by_value(drawn)[len(ends) :]
        symbol, old = drawn[order], interval[order]
        new = np.ones(len(data), bool)
        new[len(ends) + 1 :] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        interleave = np.r_[ends, interleave[order]]
        interval = np.cumsum(new, dtype=np.int32)

    merged = np.empty(len(data), np.int64)
    merged[by_value(interleave)] = suffixes
    earliest = np.minimum.reduceat(merged, np.flatnonzero(new))
    again = np.zeros(len(data), bool)
    again[merged] = merged != earliest[interval - 1]
    return again, begins


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("part").to_numpy()
        for anchor, text, *_, several in stretches(blocks.text_bytes(batch.column("text"))):
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(parts[text]), pa.array(1 + several)], names=["anchor", "part", "n"]
            )


def _documents(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes], pa.Array]:
    """Ids, copy numbers, texts and original ids in order; rows that share an id are told apart by their texts."""
    ids = table.column("doc_id").combine_chunks()
    texts = blocks.text_bytes(table.column("text").combine_chunks())
    keys = ids.fill_null(_NO_ID).to_numpy()
    order = np.array(sorted(range(len(keys)), key=lambda i: (keys[i], texts[i])), np.int64)
    keys = keys[order]
    first = np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], np.arange(len(keys)), 0))
    return keys, np.arange(len(keys)) - first, [texts[i] for i in order], ids.take(pa.array(order))


def _rows(columns: list, names: list[str]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)


def _shared_stretches(docs: pa.Table, shared: pa.Table) -> pa.Table:
    """The stretches of one part's documents whose anchors occur elsewhere, each distinct one with its text once.

    Later ones of equal bytes repeat the first as a whole and carry no text.
    """
    names = ["anchor", *_PLACE, "several", "bytes"]
    empty = _rows([np.zeros(0, np.int64)] * 5 + [np.zeros(0, bool), pa.array([], pa.binary())], names)
    if not docs.num_rows or not shared.num_rows:
        return empty
    ids, copies, texts, _ = _documents(docs)
    anchors, common = (shared.column(name).to_numpy() for name in ("anchor", "common"))
    order = np.argsort(anchors)
    anchors, common = anchors[order], common[order]
    found = []
    for anchor, text, start, windows, whole, several in stretches(texts):
        place = blocks.places_in(anchor, anchors)
        apart = (place >= 0) & common[place]
        together = (place >= 0) & ~apart
        found.append([c[together] for c in (anchor, text, start, windows, whole, several)])
        if apart.any():  # one string for each window
            times = windows[apart]
            text, start = np.repeat(text[apart], times), np.repeat(start[apart], times)
            start += np.arange(len(start)) - np.repeat(np.cumsum(times) - times, times)
            whole = np.array([hash_of(texts[t][s : s + LENGTH]) for t, s in zip(text, start)], np.uint64)
            once = np.ones(len(start), np.int64)
            found.append([whole.view(np.int64), text, start, once, whole, once == 0])
    if not found:
        return empty
    anchor, text, start, windows, whole, several = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((start, text, whole))
    first = np.zeros(len(order), bool)
    first[order] = np.r_[True, whole[order][1:] != whole[order][:-1]][: len(order)]
    sent = [texts[t][s : s + w + LENGTH - 1] if f else None for t, s, w, f in zip(text, start, windows, first)]
    return _rows([anchor, ids[text], copies[text], start, windows, several, pa.array(sent, pa.binary())], names)


def hash_of(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


def _repeats_of(group: pa.Table) -> pa.Table:
    """The runs of repeated windows among the stretches of one bucket."""
    place = [group.column(name).to_numpy() for name in _PLACE]
    strings = np.array([*group.column("bytes").to_pylist(), None], object)[:-1]
    has_text = np.array([s is not None for s in strings], bool)
    later = [[c[~has_text] for c in place]]
    if has_text.any():
        place, strings = [c[has_text] for c in place], strings[has_text]
        order = np.lexsort(place[2::-1])
        firsts: dict[bytes, int] = {}
        for i in order:
            firsts.setdefault(strings[i], i)
        distinct = np.fromiter(firsts.values(), np.int64, len(firsts))
        copy = np.ones(len(strings), bool)
        copy[distinct] = False
        later.append([c[copy] for c in place])

        # A string without a partner repeats no window, unless it holds its anchor at several places.
        anchor, several = (group.column(name).to_numpy()[has_text][distinct] for name in ("anchor", "several"))
        _, kind, alike = np.unique(anchor, return_inverse=True, return_counts=True)
        distinct = distinct[(alike[kind] > 1) | several]
        again, begins = repeats(strings[distinct].tolist())
        edges = np.flatnonzero(np.diff(np.r_[False, again].astype(np.int8)))
        runs, ends = edges[::2], edges[1::2]
        string = np.searchsorted(begins, runs, side="right") - 1
        doc, copies, start, _ = (c[distinct][string] for c in place)
        later.append([doc, copies, start + runs - begins[string], ends - runs])
    return _rows([np.concatenate(c) for c in zip(*later)], _PLACE)


def _cleaned(docs: pa.Table, runs: pa.Table) -> pa.Table:
    """Each document of one part without the bytes under its repeated windows."""
    ids, copies, texts, doc_ids = _documents(docs) if docs.num_rows else ([], [], [], docs.column("doc_id"))
    doc, copy, start, windows = (runs.column(name).to_numpy() for name in _PLACE)
    order = np.lexsort((start, copy, doc))
    doc, copy, start, windows = doc[order], copy[order], start[order], windows[order]
    kept, removed, spans = [], [], []
    at = 0
    for key, number, text in zip(ids, copies, texts):
        last = at
        while last < len(doc) and doc[last] == key and copy[last] == number:
            last += 1
        parts, position, gone, count = [], 0, 0, 0
        for a, w in zip(start[at:last].tolist(), windows[at:last].tolist()):
            b = a + w + LENGTH - 1
            if a > position or not count:
                parts.append(text[position:a])
                count += 1
                position = a
            gone += max(b - position, 0)
            position = max(b, position)
        at = last
        kept.append(b"".join([*parts, text[position:]]))
        removed.append(gone)
        spans.append(count)
    sizes = np.array([len(t) for t in texts], np.int64)
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return _rows([doc_ids, sizes, np.array(removed, np.int64), np.array(spans, np.int64), pa.array(kept, pa.binary())], names)


def remove_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Each document's UTF-8 bytes without those covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same one; a
    null id comes first, and rows that share an id follow each other by their texts.  Strings
    are judged on the input and never reach over the end of a document.  Every row gives a row
    with doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (binary: what remains may
    cut a character).  A null text is empty.  Other columns are ignored.

    A 20-byte run that is the anchor of ``common`` stretches or more would gather too many of
    them in one task, so their windows are compared one by one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size, n_docs = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = 1 + ((size or 0) + 100 * n_docs) // DOCUMENT_BYTES
    buckets = 1 + (size or 0) // STRETCH_BYTES
    part = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(_NO_ID))), F.lit(parts)).alias("part")
    dealt = docs.select("doc_id", "text", part)

    places = "doc_id bigint, copy bigint, start bigint, windows bigint"
    occurrences = dealt.select("text", "part").mapInArrow(_occurrences, "anchor bigint, part bigint, n bigint")
    # One row for each part that holds an anchor: copies within a part are counted before they move.
    counted = occurrences.groupBy("anchor", "part").agg(F.sum("n").alias("n"))
    total = F.expr("sum(n) OVER (PARTITION BY anchor)")
    shared = counted.select("anchor", "part", total.alias("n")).where("n > 1")
    shared = shared.select("part", "anchor", (F.col("n") >= common).alias("common"))
    found = (
        dealt.groupBy("part")
        .cogroup(shared.groupBy("part"))
        .applyInArrow(_shared_stretches, f"anchor bigint, {places}, several boolean, bytes binary")
    )
    again = (
        found.groupBy(F.pmod("anchor", F.lit(buckets)))
        .applyInArrow(_repeats_of, places)
        .select("*", part)
    )
    return (
        dealt.groupBy("part")
        .cogroup(again.groupBy("part"))
        .applyInArrow(_cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed as repeated, the removed runs, and a digest of what is kept."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    return removal_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
