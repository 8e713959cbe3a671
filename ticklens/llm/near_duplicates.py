"""Near-duplicate documents by MinHash banding, verified on the full shingle sets.

A document's set holds its distinct shingles: runs of two words, or of as many as
the caller chooses.  Longer ones tell edited copies from texts that merely share
common word pairs.  Documents whose sets have a Jaccard similarity of at least 0.8 are linked, and linked documents form
components.  The stages:

1. One pass over the texts gives each document the digest of its set, the
   minima of many universal hashes, and one key for each band of minima.
2. Documents with equal sets are one class, so copies cost one row from here on.
3. Classes that share a band key are candidates.  Each is compared with the
   smallest document of its band, first by signature, then on the full sets.
4. Alternating large-star and small-star turns confirmed links into components.
5. Bands that still hold several components repeat steps 3 and 4 with other
   partners.  Once that finds little, all pairs between the components left in a
   band are compared, so no link is lost to the choice of partners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import blocks
from ticklens.session import checkpoint_root, ship_package

#: A pair at similarity 0.8 shares no band with probability (1 - 0.8**6)**48, below one in a million.
BANDS, ROWS = 48, 6
#: Signatures keep one bit of each minimum.  A pair at similarity 0.8 differs in a tenth of them on average, and in
#: more than this many bits about three times in a million.
MOST_DIFFERENT = 54

#: Documents of a band up to which pairs are compared one by one; documents and text bytes of a block in larger bands.
SMALL_BAND, BLOCK_ROWS, BLOCK_BYTES = 50, 1000, 16 << 20
#: Another partner is tried as long as the last one gave a link for so many rows of open bands.
ROWS_PER_LINK = 100

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1))[:, None]
_TERMS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None]
_LONGS = -(-BANDS * ROWS // 64)
_BAND_FACTORS = _random.integers(0, 1 << 64, (BANDS, ROWS), np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes], length: int = 2) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles of ``length`` words.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A shorter text is its only shingle; a text without words has an empty set.
    """
    for first, last in blocks.blocks(texts):
        hashes, bounds = blocks.words([t.translate(blocks.LOWER) for t in texts[first:last]])
        runs = [hashes]  # of one word, of two, and so on
        for n in range(1, length):
            runs.append(blocks.mix(runs[-1][:-1] * np.uint64(3) + (hashes[n:] ^ (hashes[n:] >> np.uint64(7)))))
        for i in range(last - first):
            start, end = bounds[i], bounds[i + 1]
            n = min(length, end - start)
            yield np.unique(runs[n - 1][start : end - n + 1]) if n else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every universal hash over a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(least, (_FACTORS * values[start : start + 1024] + _TERMS).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; the keys of different bands differ."""
    banded = (least.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return blocks.mix(banded + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, bits, keys = [], [], [], []
        for shingles in shingle_sets(blocks.text_bytes(batch.column("text")), length):
            counts.append(len(shingles))
            if not len(shingles):
                digests.append(None), bits.append(None), keys.append(None)
                continue
            least = signature(shingles)
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            packed = np.packbits((least * np.uint32(0x9E3779B1)) >> np.uint32(31)).tobytes()
            bits.append(np.frombuffer(packed.ljust(_LONGS * 8, b"\0"), np.int64))
            keys.append(band_keys(least))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bits, pa.list_(pa.int64())),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_key", "bits", "bands"],
        )


def sketches(docs: DataFrame, length: int = 2) -> DataFrame:
    """Per document: set size, digest of the set, signature and band keys."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_sketch, length=length),
        "doc_id bigint, n_shingles bigint, set_key binary, bits array<bigint>, bands array<bigint>",
    )


def _may_link(threshold: int) -> Column:
    """Whether the structs x and y (with n_shingles and bits) can be similar enough by size and signature."""
    differ = sum(F.bit_count(F.get("x.bits", F.lit(i)).bitwiseXOR(F.get("y.bits", F.lit(i)))) for i in range(_LONGS))
    least, most = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    return (differ <= MOST_DIFFERENT) & (100 * least >= threshold * most)


def _linked(threshold: int, length: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[int | None, np.ndarray] = (None, np.empty(0))
        for batch in batches:
            keep = []
            ids, texts = batch.column("a").to_pylist(), batch.column("text_a")
            for i, other in enumerate(shingle_sets(blocks.text_bytes(batch.column("text_b")), length)):
                if known[0] != ids[i]:
                    known = ids[i], next(shingle_sets(blocks.text_bytes(texts.slice(i, 1)), length))
                shared = len(np.intersect1d(known[1], other, assume_unique=True))
                keep.append(100 * shared >= threshold * (len(known[1]) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def confirm(pairs: DataFrame, texts: DataFrame, threshold: int, length: int = 2) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return (
        pairs.join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_linked(threshold, length), "a bigint, b bigint")
    )


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every document in a link; the id is the smallest reachable doc_id.

    ``links`` has columns a and b.  Each round is a large-star step (neighbours
    above a node move to its smallest neighbour) and a small-star step
    (neighbours below it do), until the links no longer change.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = links.checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.unionByName(least.toDF("a", "b")).distinct().checkpoint()
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.toDF("doc_id", "component_id")
        state = now


def _open_bands(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """The rows (band, id) of bands that hold several components, with the component of each id."""
    placed = shared.join(joined.toDF("id", "component"), "id", "left")
    placed = placed.select("band", "id", F.coalesce("component", "id").alias("component")).checkpoint()
    sizes = placed.groupBy("band").agg(
        F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    return placed.join(sizes.where("least <> most").drop("most"), "band")


def _partners(table: pa.Table, sizes: np.ndarray, threshold: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of two blocks that meet, with the later ones of other components that are close enough in size."""
    ids, component, half = (table.column(c).to_numpy() for c in ("id", "component", "half"))
    # Two blocks meet once with each other, and each once with itself.
    alone = half.all()
    for k in range(len(ids)):
        open_to = (component != component[k]) & (ids > ids[k]) & (alone | (half != half[k]))
        open_to &= 100 * np.minimum(sizes, sizes[k]) >= threshold * np.maximum(sizes, sizes[k])
        others = np.flatnonzero(open_to)
        if len(others):
            yield k, others


def _with_partner(threshold: int):
    def find(table: pa.Table) -> pa.Table:
        bits = table.column("bits").combine_chunks().flatten().to_numpy().reshape(-1, _LONGS)
        wanted = np.zeros(len(bits), bool)
        for k, others in _partners(table, table.column("n_shingles").to_numpy(), threshold):
            near = others[np.bitwise_count(bits[others] ^ bits[k]).sum(axis=1) <= MOST_DIFFERENT]
            wanted[near] = True
            wanted[k] |= len(near) > 0
        return table.select(["id", "component", "first", "second", "half"]).filter(pa.array(wanted))

    return find


def _links_in(threshold: int, length: int):
    def find(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = list(shingle_sets(blocks.text_bytes(table.column("text").combine_chunks()), length))
        sizes = np.array([len(s) for s in sets])
        names, every = np.unique(np.concatenate(sets), return_inverse=True)
        numbered = np.split(every, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(names), bool)
        links = []
        for k, others in _partners(table, sizes, threshold):
            marked[numbered[k]] = True
            starts = np.r_[0, np.cumsum(sizes[others])[:-1]]
            shared = np.add.reduceat(marked[np.concatenate([numbered[i] for i in others])], starts, dtype=np.int64)
            marked[numbered[k]] = False
            linked = 100 * shared >= threshold * (sizes[k] + sizes[others] - shared)
            links += [(ids[k], ids[other]) for other in others[linked]]
        return pa.table({c: pa.array([link[i] for link in links], pa.int64()) for i, c in enumerate("ab")})

    return find


def compare_blocks(open_rows: DataFrame, texts: DataFrame, known: DataFrame, threshold: int, length: int = 2) -> DataFrame:
    """Links (a, b) between different components of large bands.

    Alike documents share many bands.  Documents therefore have a home, the largest
    band within two steps over shared bands, and those of a home are dealt to
    blocks of a limited size.  Two blocks that share any band meet in one task, at first
    with their signatures only.  The texts that may have a partner there then meet
    likewise, in a task that counts shared shingles without making a row for each pair.
    """
    homes = open_rows.groupBy("id").agg(F.max(F.struct("n", "band")).alias("home"))
    wider = open_rows.join(homes, "id").groupBy("band").agg(F.max("home").alias("home"))
    homes = open_rows.join(wider, "band").groupBy("id").agg(F.max("home").alias("home")).checkpoint()
    sized = homes.join(texts.select(F.col("doc_id").alias("id"), F.octet_length("text").alias("bytes")), "id")
    counts = sized.groupBy("home").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("bytes") / BLOCK_BYTES)).alias("n_blocks")
    )
    own = F.xxhash64("home", F.pmod(F.xxhash64("id"), "n_blocks"))
    dealt = homes.join(counts, "home").select("id", own.alias("block"))
    placed = open_rows.select("band", "id", "component").join(dealt, "id").checkpoint()
    present = placed.select("band", F.col("block").alias("other")).distinct()
    meeting = (
        placed.join(present, "band")
        .select(
            "id", "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
            (F.col("block") <= F.col("other")).cast("int").alias("half"),
        )
        .distinct()
    )
    hopeful = (
        meeting.join(known.select(F.col("doc_id").alias("id"), "known.*"), "id")
        .groupBy("first", "second")
        .applyInArrow(_with_partner(threshold), "id bigint, component bigint, first bigint, second bigint, half int")
    )
    return (
        hopeful.join(texts.toDF("id", "text"), "id")
        .groupBy("first", "second")
        .applyInArrow(_links_in(threshold, length), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, threshold: int = 80, length: int = 2) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when 100 * shared >= threshold * all of their distinct
    shingles of ``length`` words.  ``component_id`` is the smallest doc_id reachable over
    links, and ``kept`` marks that document.  A null or empty text has no
    shingles, is linked with nothing and is kept.  Rows that repeat a doc_id
    each get a row; rows without doc_id stay apart, with a null component_id,
    and are kept.  Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    sketched = sketches(docs, length).checkpoint()
    named = sketched.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    sets = named.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    classes = named.join(
        sets, (named.set_key == sets.set_key) & (named.doc_id == sets.class_id), "left_semi"
    ).dropDuplicates(["doc_id"])
    classes = classes.select("doc_id", "bands", F.struct("n_shingles", "bits").alias("known")).checkpoint()
    known = classes.select("doc_id", "known")

    # Only ids are grouped by band; signatures and texts join the pairs of ids that come of it.  All that is joined by a
    # key with many rows is checkpointed first, so that Spark can split such a key.
    banded = classes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"))
    firsts = banded.groupBy("band").agg(F.min("id").alias("partner"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = firsts.checkpoint()
    shared = banded.join(firsts, "band").checkpoint()
    texts = docs.select("doc_id", "text").join(shared.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    texts = texts.dropDuplicates(["doc_id"]).checkpoint()

    def links_of(pairs: DataFrame) -> DataFrame:
        """The links among pairs (a, b), where a is the partner that many share."""
        signed = pairs.distinct().join(known.toDF("b", "y"), "b").join(known.toDF("a", "x"), "a")
        return confirm(signed.where(_may_link(threshold)).select("a", "b"), texts, threshold, length)

    joined = components(links_of(shared.where("id <> partner").select(F.col("partner").alias("a"), F.col("id").alias("b"))))

    # In one band the smallest document may be unlike others that are alike.  Every band therefore tries other
    # partners, until that finds few links.  Bands with the same documents choose the same partner.
    shared, trial = shared.select("band", "id"), 0
    while True:
        trial += 1
        open_rows = _open_bands(shared, joined).checkpoint()
        order = F.xxhash64("id", F.lit(trial))
        chosen = open_rows.groupBy("band").agg(F.min(F.struct(order, "id", "component")).alias("chosen")).checkpoint()
        pairs = open_rows.join(chosen, "band").where("component <> chosen.component")
        found = links_of(pairs.select(F.col("chosen.id").alias("a"), F.col("id").alias("b"))).checkpoint()
        if found.count() * ROWS_PER_LINK <= open_rows.count():
            break
        joined = components(joined.toDF("a", "b").unionByName(found))

    # What is left is in components that hardly touch, so all pairs between them are compared: one by one in small
    # bands, where signatures decide within the join which of them are, and block by block in large ones.
    few = open_rows.where(F.col("n") <= SMALL_BAND).join(known.toDF("id", "x"), "id")
    others = few.select("band", F.col("id").alias("other"), F.col("component").alias("of_other"), F.col("x").alias("y"))
    rest = few.where("component <> least").join(others, "band").where("component > of_other").where(_may_link(threshold))
    late = confirm(rest.select(F.col("id").alias("a"), F.col("other").alias("b")).distinct(), texts, threshold, length)
    late = late.unionByName(compare_blocks(open_rows.where(F.col("n") > SMALL_BAND), texts, known, threshold, length))
    late = late.unionByName(found).checkpoint()
    if not late.isEmpty():
        joined = components(joined.toDF("a", "b").unionByName(late))

    grouped = sets.join(joined.toDF("class_id", "component"), "class_id", "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component")
    )
    return (
        sketched.select("doc_id", "n_shingles", "set_key")
        .join(grouped, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
