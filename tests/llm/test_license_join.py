"""The license join against a search that looks at every block of every text."""

import math
import random

import pytest

from ticklens.llm import license_scan

TEMPLATES = (
    ("one", "a b c d e f g h i j"), ("two", "a b a b c k L m"), ("short", "x Y"), ("single", "Z"), ("names", "P Q r s t"),
)


def every_block(words, threshold):
    found = set()
    for label, notice in TEMPLATES:
        known, length = set(notice.lower().split()), len(notice.split())
        names = {word.lower() for word in notice.split() if word.isupper()}
        for start in range(len(words)):
            block = words[start : start + length]
            shared = known & set(block)
            if block[0] in known and len(shared) >= math.ceil(threshold * len(known) - 1e-9) and names <= shared:
                last = max(i for i, word in enumerate(block) if word in known)
                found.add((len(shared) / len(known), len(known), label, start, start + last + 1))
    return found


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_join_finds_every_block(spark, threshold):
    pick = random.Random(int(threshold * 10))
    texts = [pick.choices("abcdefghijklmpqrstxyz", k=pick.randint(0, 60)) for _ in range(150)]
    for _ in range(250):  # made-up notices with words left out, added or moved
        words = pick.choice(TEMPLATES)[1].lower().split()
        for _ in range(pick.randint(0, 4)):
            at = pick.randrange(len(words) + 1)
            words[at : at + pick.randint(0, 1)] = pick.choices("abcklnoxyz", k=pick.randint(0, 2))
        texts.append(pick.choices("anou", k=pick.randint(0, 5)) + words + pick.choices("bnou", k=pick.randint(0, 5)))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    templates = license_scan.ordered_templates(docs, TEMPLATES, threshold)
    scores = {row.doc_id: row.score for row in license_scan.scan(docs, templates).collect()}
    hits = 0
    for i, words in enumerate(texts):
        expected = every_block(words, threshold)
        got = list(license_scan.containments([word.encode() for word in words], templates))
        assert len(got) == len(set(got)) and set(got) == expected
        assert scores[i] == max((share for share, *_ in expected), default=0.0)
        hits += bool(expected)
    assert hits > 100
