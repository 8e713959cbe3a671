"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticklens.llm import ranked_search

WORDS = "the of and to in ein und dé x1 THE rare zebra quark".split()


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plainly(docs, items, most):
    counts = {doc: Counter(terms(text)) for doc, text in docs}
    sizes = {doc: sum(c.values()) for doc, c in counts.items()}
    n_docs, n_terms = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    frequency = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1)))
            for doc, c in counts.items():
                if c[term]:
                    m = 100 - 25 + 25 * sizes[doc] * n_docs // n_terms
                    scores[doc] += weight * (1000000000 * c[term] // (1000 * c[term] + 12 * m))
        top = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:most]
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(top, 1)]
    return sorted(rows)


@pytest.mark.parametrize("most,at_once", [(3, 1), (20, 32)])
def test_best_documents_are_those_of_a_full_scoring(spark, monkeypatch, most, at_once):
    monkeypatch.setattr(ranked_search, "AT_ONCE", at_once)
    pick = random.Random(3)
    text = lambda n: pick.choice([" ", ", ", "_"]).join(pick.choices(WORDS, range(len(WORDS), 0, -1), k=n))
    docs = [(i, text(pick.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)] + [(400, None), (401, ""), (402, "?!"), (403, "zebra " * 5000)]
    items = [(i, text(pick.randint(1, 12))) for i in range(12)] + [(50, None), (51, "unseen"), (52, ""), (53, "Zebra zebra")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("x")).repartition(7)
    queries = spark.createDataFrame(items + items[:2], "item_id bigint, text string").withColumn("rank", F.lit("x"))
    assert sorted(map(tuple, ranked_search.search(frame, queries, most).collect())) == plainly(docs, items, most)


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "a"), (5, "b")], "item_id bigint, text string")
    rows = ranked_search.search(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(str, rows)) == sorted(
        f"Row(item_id={i}, rank={r}, doc_id={d})" for i in (None, 5) for r, d in ((1, None), (2, 1), (3, 1))
    )
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
