"""Removal of repeated text against a plain search over all earlier strings."""

import random

import pytest

from ticklens.llm import repeated_text

DOCS = "doc_id bigint, text string, part string"


def plainly(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    """Bytes, removed bytes, removed runs and what is kept, for texts in their order."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            string = data[i : i + 100]
            if string in seen:
                covered[i : i + 100] = b"\1" * 100
            seen.add(string)
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        found.append((len(data), sum(covered), spans, bytes(b for b, c in zip(data, covered) if not c)))
    return found


def made_up_texts() -> list[str | None]:
    """Texts that share passages of many lengths, some edited, some within one text."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randint(1, 9)))
    passages = [" ".join(word() for _ in range(pick.randint(5, 120))) for _ in range(12)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 9000, "x" * 5000, "é" * 50, "é" * 51, "only here, " * 20]
    texts += ["".join(pick.choices("klmno", k=period)) * 9 for period in range(13, 100, 3)]
    texts += ["pq".join(pick.choices("rstu", k=9)) + text[: 100 + len(text) // 9] for text in texts[-29:]]
    for _ in range(120):
        parts = [pick.choice(passages) if pick.random() < 0.6 else word() for _ in range(pick.randint(1, 9))]
        text = " ".join(parts)
        if pick.random() < 0.3:
            at = pick.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    return texts + texts[-5:]


def removed(frame, **options):
    rows = repeated_text.remove_repeats(frame, **options).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows)


@pytest.mark.parametrize("common", [20_000, 10])
def test_repeated_strings_are_those_of_a_plain_search(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "DOCUMENT_BYTES", 60_000)
    monkeypatch.setattr(repeated_text, "STRETCH_BYTES", 40_000)
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCS).repartition(5)
    assert removed(frame, common=common) == [(i, *row) for i, row in enumerate(plainly(texts))]


def test_merged_transforms_find_what_one_transform_finds():
    strings = sorted({(text or "").encode() for text in made_up_texts()})
    whole, _ = repeated_text.repeats(strings, 1 << 30)
    for shard_bytes in (1, 3000, 20_000):
        merged, begins = repeated_text.repeats(strings, shard_bytes)
        assert (merged == whole).all()
    found = plainly([s.decode() for s in strings])
    assert [bool(n) for _, n, _, _ in found] == [whole[a : a + len(s)].any() for a, s in zip(begins, strings)]


def test_rows_without_or_with_equal_ids_and_empty_tables(spark):
    text = "abcdefghij" * 10
    frame = spark.createDataFrame([(None, text, "x"), (3, text, "x"), (3, text, "x"), (3, None, "x")], DOCS)
    rows = repeated_text.removal_report(frame).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in rows) == [(False, 0), (False, 100), (False, 100), (True, 0)]
    assert repeated_text.removal_report(frame.limit(0)).count() == 0
