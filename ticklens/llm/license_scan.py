"""License notices in texts, by an exact set-similarity join with license templates.

A template is the set of words of a notice.  A block is a run of as many words as
the notice has, wherever lines end, and runs overlap, so a wrapped notice is found
like one on a single line.  A block carries a license when it contains at least
the given share of the template's words, and among them those that name the
license, without which the wording fits other licenses too.  Template words are ordered by their
frequency over the whole corpus, rarest first.  A block that misses more than the
allowed number of words misses at least one of any longer prefix, so only blocks
around one of a template's first words are looked at.  In the common order, words
of no template come before all others.  So a block shares at most as many words as
it has from its first template word on, and is left out where these are too few, as
is a text with fewer words than needed.  None of this loses a block that meets the
threshold.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm import blocks
from ticklens.session import ship_package

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_IS_WORD = blocks.table_of(SEPARATORS)
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that name a license by themselves: places where their words stand one after the other are counted.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual wordings of license notices.  Words in capitals name the license and must occur.
TEMPLATES = (
    ("mit", "released under the MIT license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the APACHE license version 2 0"),
    ("gpl", "this work is licensed under the gnu GENERAL PUBLIC license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"
            " GENERAL PUBLIC license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under CC BY 4 0"),
    ("cc-by-nc", "licensed under CC BY NC 4 0"),
    ("cc-by-sa", "licensed under CC BY SA 4 0"),
    ("cc-by", "this work is licensed under a CREATIVE COMMONS ATTRIBUTION 4 0 international license"),
    ("mpl", "this source code form is subject to the terms of the MOZILLA public license v 2 0"),
)


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]  # rarest in the corpus first
    needed: int  # words that a block must contain
    prefix: frozenset[bytes]  # a block with enough words has one of these
    length: int  # words of the notice, repeated ones included
    names: frozenset[bytes]  # words that a block must contain in any case


def _word_counts(wanted: list[bytes]):
    hashes, _ = blocks.words(wanted, _IS_WORD)
    order = np.argsort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            texts = blocks.text_bytes(batch.column("text"))
            for first, last in blocks.blocks(texts):
                found, _ = blocks.words([t.translate(blocks.LOWER) for t in texts[first:last]], _IS_WORD)
                place = blocks.places_in(found, hashes[order])
                total[order] += np.bincount(place[place >= 0], minlength=len(wanted))
        yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in wanted], "n": total})

    return count


def ordered_templates(docs: DataFrame, templates=TEMPLATES, threshold: float = 0.8) -> list[Template]:
    """The templates with their words in order of frequency over all texts of ``docs``.

    Only words of the templates are counted, so one number for each of them
    comes back to the driver.  Words that a template has in capitals must occur in
    a notice, whatever their case there.
    """
    ship_package(docs.sparkSession)
    notices = [(label, _WORD.findall(text.lower().encode())) for label, text in templates]
    names = [frozenset(word.lower().encode() for word in text.split() if word.isupper()) for _, text in templates]
    wanted = sorted({word for _, notice in notices for word in notice})
    counted = docs.select("text").mapInArrow(_word_counts(wanted), "word string, n bigint")
    seen = {row.word.encode(): row.n for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    result = []
    for (label, notice), named in zip(notices, names, strict=True):
        words = sorted(set(notice), key=lambda word: (seen.get(word, 0), word))
        needed = math.ceil(threshold * len(words) - 1e-9)
        result.append(Template(label, tuple(words), needed, frozenset(words[: len(words) - needed + 1]), len(notice), named))
    return result


def containments(words: list[bytes], templates: list[Template]) -> Iterator[tuple[float, int, str, int, int]]:
    """Containment, size, label, start and end of every block that contains its template well enough.

    Blocks start and end with a word of the template; others have the same words as one of these.
    """
    marks = frozenset().union(*(template.prefix for template in templates))
    marked = [(at, word) for at, word in enumerate(words) if word in marks]
    for template in templates:
        if len(words) < template.needed:
            continue  # length filter
        known, following = frozenset(template.words), 0
        for at, word in marked:
            if word not in template.prefix:
                continue
            first = max(following, at - template.length + 1)
            places = [i for i in range(first, min(at + template.length, len(words))) if words[i] in known]
            following = at + 1
            for n, start in enumerate(places):
                # Positional filter: what follows the start bounds the words that can be shared.
                if start > at or len(places) - n < template.needed:
                    break
                after = bisect_left(places, start + template.length)
                if after - n < template.needed:
                    continue
                end = places[after - 1] + 1
                shared = known.intersection(words[start:end])
                if len(shared) >= template.needed and template.names <= shared:
                    yield len(shared) / len(known), len(known), template.label, start, end


def notices(words: list[bytes], templates: list[Template]) -> Iterator[tuple[float, str]]:
    """Containment and label of the notices in a text: of blocks that overlap the best counts, the larger one in a tie."""
    covered = bytearray(len(words))
    for share, _, label, start, end in sorted(containments(words, templates), reverse=True):
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            yield share, label


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    return [i for i, word in enumerate(words) if word == phrase[0] and words[i : i + len(phrase)] == phrase]


_RESULT = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
    " base_labels array<string>, labels array<string>, score double"
)
_ROWS = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
)


def scan(docs: DataFrame, templates: list[Template], phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """License findings of every row of ``docs``.

    Columns: doc_id, n_words, n_base (places of the phrases), first_word and
    last_word (their smallest and largest word position, else null),
    base_labels (of the phrases), labels (also of the notices), both distinct
    and sorted, and score, the best containment of a template that meets the
    threshold, else 0.  A null or empty text has no words and no findings.
    Rows that repeat a doc_id each give a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    split = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
    marks = {word for template in templates for word in template.prefix} | {phrase[-1] for phrase, _ in split}
    wanted = np.sort(blocks.words(sorted(marks), _IS_WORD)[0])

    def findings(text: bytes) -> dict:
        words, places, base, found, score = _WORD.findall(text), [], set(), set(), 0.0
        for phrase, label in split:
            if at := _places(words, phrase):
                places += at
                base.add(label)
        for share, label in notices(words, templates):
            found.add(label)
            score = max(score, share)
        return {
            "n_base": len(places),
            "first_word": min(places, default=None),
            "last_word": max(places, default=None),
            "base_labels": sorted(base),
            "labels": sorted(base | found),
            "score": score,
        }

    nothing = {"n_base": 0, "first_word": None, "last_word": None, "base_labels": [], "labels": [], "score": 0.0}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = blocks.text_bytes(batch.column("text")), []
            ids = batch.column("doc_id").to_pylist()
            for first, last in blocks.blocks(texts):
                lowered = [t.translate(blocks.LOWER) for t in texts[first:last]]
                hashes, bounds = blocks.words(lowered, _IS_WORD)
                marked = np.flatnonzero(blocks.places_in(hashes, wanted) >= 0)
                looked_at = set(np.searchsorted(bounds, marked, side="right") - 1)
                for i, text in enumerate(lowered):
                    found = findings(text) if i in looked_at else nothing
                    rows.append({"doc_id": ids[first + i], "n_words": int(bounds[i + 1] - bounds[i]), **found})
            yield pa.RecordBatch.from_pylist(rows, schema=_ROWS)

    return docs.select("doc_id", "text").mapInArrow(scanned, _RESULT)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan(docs, ordered_templates(docs)).withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )
