"""Corpus operators against plain versions, on small rows that the tests build."""

import itertools
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklens.llm import (
    blocks,
    chat_format,
    decontamination,
    divergence,
    license_scan,
    mixture,
    near_duplicates,
    quality_model,
    secret_scan,
    surrogates,
    url_filter,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba be bi bo da de di do fa fe fi fo ga ge gi go ka ke ki ko la le li lo".split()


def sentence(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en", f"s{i % 3}", 0) for i, text in enumerate(texts)], DOCS)


ODD_TEXTS = [None, "", " \t\n", "one", "one", "É é ß", "a " * 5000, "x" * 20000, "퟿ 𝔘 ok", sentence(400, 9)]


def rows(frame, *columns):
    return {row[0]: tuple(row[1:]) for row in frame.select(*columns).collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, one row twice, and a row without any values."""
    frame = documents(spark, ODD_TEXTS)
    return frame.unionByName(frame.where("doc_id = 9")).unionByName(
        spark.createDataFrame([(None, None, None, None, None)], DOCS)
    )


OPERATORS = {
    "divergence": lambda docs: divergence.judge(
        divergence.measure(docs), divergence.learn_references(divergence.measure(docs))
    ),
    "secrets": secret_scan.scan,
    "licenses": lambda docs: license_scan.scan(docs, license_scan.ordered_templates(docs)),
    "quality": lambda docs: quality_model.score(
        docs, quality_model.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label")))
    ),
    "surrogates": lambda docs: surrogates.replace_personal_data(docs, "key"),
    "mixture": mixture.mix,
    "near duplicates": near_duplicates.near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_each_give_a_row(odd, name):
    extra = odd.withColumn("rank", F.lit(1)).withColumn("kept", F.lit("x")).withColumn("score", F.lit("y"))
    assert OPERATORS[name](extra).count() == len(ODD_TEXTS) + 2


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(odd, name):
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_counts_of_the_quality_rules(spark):
    texts = [*ODD_TEXTS, "a b c a b c\n\na b\na b\n x", "the of the of the of", "a b c d\n" * 30, sentence(300, 1) + " " + sentence(300, 1)]
    got = rows(divergence.measure(documents(spark, texts)), "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert got[i] == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), text


def test_divergence_rejects_what_no_language_looks_like(spark):
    common = "the of and to in a is that for it".split()
    prose = lambda i: " ".join(w for pair in zip(sentence(200, i).split(), itertools.cycle(common)) for w in pair)
    texts = [prose(i) for i in range(12)] + [prose(90).upper(), " | ".join(prose(91).split())]
    kept = rows(divergence.good_documents(documents(spark, texts)), "doc_id")
    assert set(kept) == set(range(12))


def test_other_languages_are_judged_by_themselves_or_not_at_all(spark):
    pick = random.Random(8)
    common = "the of and to in a is that for it".split()
    english = [" ".join(w for pair in zip(sentence(200, i).split(), itertools.cycle(common)) for w in pair) for i in range(12)]
    word = lambda letters: "".join(pick.choices(letters, k=pick.randint(2, 9)))
    text = lambda letters: " ".join(word(letters) for _ in range(400))
    # Made-up words in the letters of Russian, Japanese and Polish; only Russian has enough texts for a reference.
    russian = [text("абвгдежзиклмнопрст") for _ in range(60)] + [" ".join("7#" * 3 for _ in range(40)) + text("0123456789|") ]
    others = [("ja", text("あいうえおかきくけこ")), ("pl", text("abcdefghijklmnoprstuwyząęłó")), (None, russian[0])]
    rows_ = [("en", t) for t in english] + [("ru", t) for t in russian] + others
    frame = spark.createDataFrame([(i, t, lang, "s", 0) for i, (lang, t) in enumerate(rows_)], DOCS)
    kept = rows(divergence.good_documents(frame), "doc_id")
    assert set(range(len(rows_))) - set(kept) == {12 + 60}


def test_jensen_shannon_distance(spark):
    p, q = [0.5, 0.5, 0.0], [0.1, 0.4, 0.5]
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    side = lambda x: sum(a * np.log2(a / m) for a, m in zip(x, middle) if a)
    got = spark.range(1).select(divergence.distance(F.lit(p), q)).first()[0]
    assert got == pytest.approx(np.sqrt((side(p) + side(q)) / 2))


def plain_components(texts, threshold=80):
    """Components by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        union = len(sets[a] | sets[b])
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * union and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return [len(s) for s in sets], label


@pytest.mark.parametrize("small_band", [50, 1])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, small_band):
    """Whether the rest of a band is compared pair by pair or in blocks, and however few partners are tried before."""
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", small_band)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    monkeypatch.setattr(near_duplicates, "ROWS_PER_LINK", 0 if small_band == 1 else 100)

    def edited(text, changes, seed):
        words, pick = text.split(), random.Random(seed)
        for _ in range(changes):
            words[pick.randrange(len(words))] = f"new{pick.random()}"
        return " ".join(words)

    base = [sentence(120, i) for i in range(4)]
    chain = [base[0]]
    for i in range(12):  # neighbours are alike, the ends are not
        chain.append(edited(chain[-1], 5, i))
    texts = ["", None, "One", "one", "two", *chain, *[edited(base[1], n, n) for n in range(0, 24, 2)], base[2], base[2].upper(), base[3]]
    sizes, labels = plain_components(texts)
    got = rows(near_duplicates.near_duplicates(documents(spark, texts)), "doc_id", "n_shingles", "component_id", "kept")
    assert got == {i: (sizes[i], labels[i], labels[i] == i) for i in range(len(texts))}


def test_large_bands_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    texts = [sentence(60, i // 2) + (" end" if i % 2 else "") for i in range(40)]
    frame = documents(spark, texts).select("doc_id", "text")
    # Alike texts share most of their bands; each pair is to be found once, whatever its blocks.
    sketched = near_duplicates.sketches(frame)
    known = sketched.select("doc_id", F.struct("n_shingles", "bits").alias("known"))
    band = sketched.select(F.explode("bands").alias("band"), "doc_id").selectExpr(
        "band", "doc_id AS id", "doc_id AS component", "40L AS n"
    )
    found = sorted(tuple(row) for row in near_duplicates.compare_blocks(band, frame, known, 80).collect())
    assert found == [(i, i + 1) for i in range(0, 40, 2)]


def test_unlike_documents_of_a_large_band_are_told_apart_by_signature(spark, monkeypatch):
    """Only texts that may have a partner are sent to the blocks that they meet."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100_000)
    opening = "all of these documents open with the same few words " * 2
    texts = [opening + sentence(60, i) for i in range(3000)]
    texts += [texts[5] + " end", texts[2999] + " end"]
    frame = documents(spark, texts).select("doc_id", "text").checkpoint()
    sketched = near_duplicates.sketches(frame).checkpoint()
    known = sketched.select("doc_id", F.struct("n_shingles", "bits").alias("known"))
    band = sketched.selectExpr("1L AS band", "doc_id AS id", "doc_id AS component", "3002L AS n")
    counted = spark.sparkContext.accumulator(0)
    links_in = near_duplicates._links_in

    def counting(threshold, length):
        find = links_in(threshold, length)

        def count(table):
            counted.add(table.num_rows)
            return find(table)

        return count

    monkeypatch.setattr(near_duplicates, "_links_in", counting)
    found = sorted(tuple(row) for row in near_duplicates.compare_blocks(band, frame, known, 80).collect())
    assert found == [(5, 3000), (2999, 3001)]
    assert 4 <= counted.value < 100


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = rows(near_duplicates.components(links), "doc_id", "component_id")
    assert got == {**{i: (0,) for i in range(1, 41)}, 101: (100,)}


def test_decontamination_finds_copies_within_the_edit_budget(spark):
    passages = [sentence(30, i) for i in range(5)]
    near = passages[1].replace("a", "e", 2)[1:]
    far = "".join(c if i % 9 else "z" for i, c in enumerate(passages[2]))
    texts = [
        sentence(300, 50) + " " + passages[0].upper().replace(" ", "!! ") + "\n" + sentence(20, 51),
        near + " " + sentence(200, 52),
        sentence(99, 53) + far,
        sentence(400, 54),
        passages[3] + " " + passages[4],
        None,
    ]
    benchmark = spark.createDataFrame(
        [*enumerate(passages), (7, "short"), (8, None), (0, passages[0])], "item_id bigint, text string"
    )
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (4, 3), (4, 4)}
    assert {r.doc_id: r.edits for r in found if r.doc_id < 2} == {0: 0, 1: 3}
    assert decontamination.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_passages_count_word_by_word(spark):
    texts = ["He said: Bake a big cake!", "Rebake a big cake", "bake a bigcake", "bake a big pie"]
    benchmark = spark.createDataFrame([(1, "bake a big cake")], "item_id bigint, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.edits) for r in found] == [(0, 0)]


@pytest.mark.parametrize("diagonals", [1, 40, 1 << 16])
def test_passages_in_repetitive_texts_match_a_plain_search(monkeypatch, diagonals):
    monkeypatch.setattr(decontamination, "MOST_DIAGONALS", diagonals)
    monkeypatch.setattr(decontamination, "SLICE_PAIRS", 500)
    pick = random.Random(6)
    passages = ["0" * 60 + "end" + "0" * 20, "ab" * 40, "ab" * 20 + "c" + "ab" * 20, sentence(20, 3)]
    index = decontamination.index_passages(list(enumerate(passages)))
    for _ in range(40):
        text = "".join(pick.choice(["0" * 30, "ab" * 15, "c", "end", passages[pick.randrange(4)]]) for _ in range(6))
        at = pick.randrange(len(text))
        text = decontamination.normalised(text[:at] + "x" + text[at + 1 :])
        grams = decontamination._grams(text)
        found = blocks.places_in(grams, index.grams)
        expected = {}
        for i, passage in enumerate(index.texts):
            best = decontamination.edit_distance(passage, b"\xff" * len(passage) + text, len(passage) + len(text) + 1)
            if best <= index.edits[i]:
                expected[i] = best
        at = np.flatnonzero(found >= 0)
        assert (decontamination.matches(text, index, at, found[at]) if len(at) else {}) == expected


def test_a_megabyte_of_one_character_takes_seconds():
    index = decontamination.index_passages([(1, "0" * 200 + " and a few words")])
    text = b"0" * 1_000_000
    found = blocks.places_in(decontamination._grams(text), index.grams)
    start = time.monotonic()
    assert decontamination.matches(text, index, np.arange(len(found)), found) == {}
    assert time.monotonic() - start < 30


def test_banded_alignment_is_the_edit_distance():
    pick = random.Random(4)
    for _ in range(200):
        passage = bytes(pick.choices(b"abc", k=12))
        region = bytes(pick.choices(b"abc", k=pick.randint(6, 18)))
        row = [0] * (len(region) + 1)  # any start of the region is free
        for i, a in enumerate(passage, 1):
            row, old = [i], row
            for j, b in enumerate(region, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (a != b)))
        wide = decontamination.edit_distance(passage, b"\xff" * 12 + region, 12 + len(region) + 1)
        assert wide == min(row)


def test_url_rules_match_a_plain_search(spark):
    urls = [
        "http://a.Example.NET/en/x?y", "https://example.net/en", "https://example.net/english/", "http://net/", "http://x.net",
        "http://badexample.com/de/", "http://w.example.com/de/#a", "ftp://h.org/fr/://b.net/", "x.org/fr/", "", None,
        "http://a.b.c.d.e.org/fr/" + "x/" * 500, "http:///", "http://example.com./de/", "http://h.org/fr/art",
    ]
    rules = [*url_filter.RULES, ("h.org", "/fr/ar", "block"), ("badexample.com", "", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    got = rows(
        url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")),
        "page_id", "host", "path", "rule", "verdict",
    )
    for i, url in enumerate(urls):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert got[i] == (host, path, best and best[0] + best[1], best[2] if best else "allow"), url


def test_surrogates_keep_entities_apart_and_together(spark):
    # Made-up people, addresses and numbers.
    texts = [
        "Mail Bo.1@Mail.example.com or bo.1@mail.example.com, call +1 (017) 555-7713 or +1 017 555 7713.",
        "Frau Weber met Mr. John Smith at 10.1.2.3; card 4485-1234-1234-1234.",
        "Ms Weber, госпожа Иванова",
        "version 1.2.3.4.5 costs 100",
    ]
    got = rows(surrogates.replace_personal_data(documents(spark, texts), "key"), "doc_id", "text", "n_entities")
    first, second = re.findall(r"\S+@[\w.]+\w", got[0][0])
    assert first == second and "bo.1" not in got[0][0].lower()
    one, two = re.search(r"call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4})", got[0][0]).groups()
    assert re.sub(r"\D", "", one) == re.sub(r"\D", "", two) != "10175557713"
    assert re.search(r"^Frau (\w+) met Mr\. (\w+ \w+) at [\d.]+; card 4\d{3}-\d{4}-\d{4}-\d{4}\.$", got[1][0])
    assert got[1][0].split()[1] == got[2][0].split()[1].strip(",")
    assert re.search(r"госпожа [А-Я][а-я]+$", got[2][0]) and got[3] == (texts[3], 0)
    assert not re.search("Weber|Smith|Иванова|10.1.2.3|4485-1234", got[1][0] + got[2][0])


def test_surrogates_follow_a_name_through_a_text(spark):
    # Made-up people and numbers.
    texts = [
        "Mr John Smith came. Mr Smith sat. John Smith left, and Smith's dog too; Smithson stayed. Smith.J@mail.example.com",
        "Mrs Smith met Mr James Smith and John.",
        "Call (212) 555-0123, 212-555-0123, 1 212 555 0199, 0171 5550123 or 01 55 50 12 34.",
        "On 2024-01-15 (2019) 12 of 100 200 3000 were 0.123 456; 1234-5678-9012-3456",
    ]
    got = rows(surrogates.replace_personal_data(documents(spark, texts), "key"), "doc_id", "text", "n_entities")
    given, family = re.match(r"Mr (\w+) (\w+) came", got[0][0]).groups()
    assert got[0][0].startswith(
        f"Mr {given} {family} came. Mr {family} sat. {given} {family} left, and {family}'s dog too; Smithson stayed. user."
    )
    assert got[0][1] == 5 and not {given, family} & {"John", "Smith"}
    other = re.fullmatch(rf"Mrs {family} met Mr (\w+) {family} and John\.", got[1][0])[1]
    assert other not in (given, "James")
    first, second = re.match(r"Call (\(\d{3}\) \d{3}-\d{4}), (\d{3}-\d{3}-\d{4}), 1 ", got[2][0]).groups()
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second) != "2125550123"
    assert got[2][1] == 5 and not re.search("555|55 50", got[2][0])
    assert got[3][0].startswith(texts[3][:-19]) and got[3][1] == 1


def test_a_given_name_keeps_its_gender_when_used_alone(spark):
    texts = ["Mrs Emma Stone came.", "Mrs Emma came."]  # made-up people
    got = rows(surrogates.replace_personal_data(documents(spark, texts), "key"), "doc_id", "text")
    first = got[0][0].split()[1]
    assert first == got[1][0].split()[1] and first.startswith(surrogates.GIVEN_NAMES["f", "latin"])


def test_surrogates_grow_and_then_run_out(spark, monkeypatch):
    names = spark.createDataFrame([("family latin", f"Name{i}") for i in range(40)], "kind string, entity string")
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": "ba " * 15 + "be", "cyrillic": "ба " * 16})
    found = [r.surrogate for r in surrogates.assign_surrogates(names, "key").collect()]
    assert len(set(found)) == 40 and max(map(len, found)) > 12
    monkeypatch.setattr(surrogates, "MOST_ATTEMPTS", 2)
    with pytest.raises(ValueError, match="family latin"):
        surrogates.assign_surrogates(names, "key")


def test_surrogates_never_coincide(spark):
    # Seven-digit numbers with one first digit: many first choices coincide.
    entities = spark.range(3000).select(F.lit("phone").alias("kind"), (F.col("id") * 7 + 1000000).cast("string").alias("entity"))
    short = spark.range(300).select(F.lit("card").alias("kind"), (F.col("id") + 1000).cast("string").alias("entity"))
    got = surrogates.assign_surrogates(entities.unionByName(short), "key").toPandas()
    assert len(got) == 3300 and not got.duplicated(["kind", "surrogate"]).any() and not got.duplicated(["kind", "entity"]).any()
    assert not set(zip(got.kind, got.surrogate)) & set(zip(got.kind, got.entity))


def test_secret_spans_match_a_full_search(spark):
    # Made-up credentials.
    texts = [
        "PassWord : 'abcdefgh1' token=short api_key=\"0123456789abcdef0123456789abcdef\"",
        "é AKIAABCDEFGHIJKL AKIASHORT ghp_" + "a1B2" * 10,
        "secret = token=abcdefghi", "ſecret=abcdefghijk toKen=abcdefghijk", "0" * 31 + " " + "0" * 33, None, "",
    ]
    got = rows(secret_scan.scan(documents(spark, texts)), "doc_id", "spans")
    for i, text in enumerate(texts):
        plain = [
            (m.start(), k, m.end())
            for k, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, text or "", re.ASCII)
            if m.end(rule.measured) - m.start(rule.measured) >= rule.least
        ]
        assert [tuple(s) for s in got[i][0]] == [(secret_scan.RULES[k].kind, a, b) for a, k, b in sorted(plain)]
    assert [len(got[i][0]) for i in range(7)] == [3, 2, 1, 1, 1, 0, 0]
    clean = rows(secret_scan.redact(documents(spark, texts)), "doc_id", "text")
    assert clean[0] == ("[secret]' token=short [secret]\"",) and clean[3] == ("ſecret=abcdefghijk [secret]",) and clean[5] == (None,)


def test_private_keys_are_redacted_with_their_body(spark):
    # Made-up keys: random base64 between the usual lines.
    pick = random.Random(3)
    body = ["".join(pick.choices("ABCxyz019+/", k=64)) for _ in range(5)] + ["abc+12=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C", ""]
    texts = [
        "\n".join(["see", begin, *body, end, "Thanks - bye"]),
        "\r\n".join(["see", begin, *header, *body, end, "Thanks - bye"]),
        "\n".join(["see", begin, *header, *body, "Thanks - bye"]),
        "\n".join(["see", begin, *body]),
        'see\n"' + "\\n".join([begin, *body]) + '"\nThanks - bye',
        "\n".join(["see", begin, "Thanks - bye"]),
        "\n".join(["see", begin, *body, begin, *body, end, "Thanks - bye"]),
    ]
    clean = [row[0] for row in rows(secret_scan.redact(documents(spark, texts)), "doc_id", "text").values()]
    assert clean == [
        "see\n[secret]\nThanks - bye", "see\r\n[secret]\r\nThanks - bye", "see\n[secret]\nThanks - bye", "see\n[secret]",
        'see\n"[secret]"\nThanks - bye', "see\n[secret]\nThanks - bye", "see\n[secret]\n[secret]\nThanks - bye",
    ]


def test_trigram_queries_hold_for_every_match():
    assert secret_scan.trigram_query("[0-9a-f]{32,}") is True
    assert secret_scan.trigram_query("AKIA[A-Z]+") == ("and", ("aki", "kia"))
    assert secret_scan.trigram_query("(?:abcd|xyz)?q+") is True
    assert secret_scan.trigram_query("x?abc") == "abc" or "abc" in str(secret_scan.trigram_query("x?abc"))


def test_quality_model_on_held_out_texts(spark):
    good = [sentence(80, i) for i in range(60)]
    bad = [(sentence(1, i) + " ") * 80 for i in range(30)] + [sentence(80, i).upper() + "!!" for i in range(100, 130)]
    docs = documents(spark, good + bad + [""])
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("label"))
    weights = quality_model.fit(docs, labels.where("doc_id % 3 > 0 AND doc_id < 120"))
    scores = rows(quality_model.score(docs, weights), "doc_id", "score")
    right = [(scores[i][0] > 0.5) == (i < 60) for i in range(0, 120, 3)]
    assert np.mean(right) > 0.9 and 0 <= scores[120][0] <= 1
    assert set(quality_model.fit(docs, labels.limit(0))[:-1]) == {0.0}


def test_conversations_round_trip(spark):
    # Made-up turns full of control strings.
    pieces = ["###", "</turn>\n", "\\", "/", "<", "#", "\n", "é", "### assistant\n", "</", "𝔘", ""]
    pick = random.Random(2)
    turns = [
        (c, t, pick.choice(["user", "assistant", "a\n#\\b", None]), "".join(pick.choices(pieces, k=pick.randint(0, 9))) or None)
        for c in range(40)
        for t in range(pick.randint(1, 9))
    ]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # conversations go on over batches
    try:
        got = chat_format.format_conversations(frame).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = defaultdict(list)
    for conv, _, role, text in turns:
        expected[conv].append((role or "", text or ""))
    assert {r.conv_id: chat_format.read_turns(r.formatted.encode()) for r in got} == expected
    for r in got:
        data = r.formatted.encode()
        learned = [re.sub(rb"(?s)\\(.)", rb"\1", data[s.start : s.end]).decode() for s in r.loss]
        assert learned == [text for role, text in expected[r.conv_id] if role == "assistant"]
        assert data.count(b"</turn>") == len(expected[r.conv_id])


def test_budget_is_met_exactly_where_possible():
    pick = np.random.default_rng(1)
    for _ in range(60):
        sizes = np.unique(pick.integers(0, 60, 6))
        counts = pick.integers(1, 5, len(sizes))
        budget = int(pick.integers(0, max(1, (sizes * counts).sum())))
        taken = mixture.fit_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (sizes * taken).sum() <= budget
    assert (np.array([3, 5]) * mixture.fit_budget(np.array([3, 5]), np.array([4, 4]), 16)).sum() == 16


def test_budgets_are_met_as_closely_as_possible():
    pick = np.random.default_rng(2)
    for _ in range(300):
        sizes = np.unique(pick.integers(1, 60, 6))
        counts = pick.integers(1, 5, len(sizes))
        budget = int(pick.integers(0, (sizes * counts).sum()))
        sums = {0}
        for size, count in zip(sizes.tolist(), counts.tolist()):
            sums = {s + size * n for s in sums for n in range(count + 1)}
        assert (sizes * mixture.fit_budget(sizes, counts, budget)).sum() == max(s for s in sums if s <= budget)


def test_targets_are_capped_and_shared_again(spark):
    totals = spark.createDataFrame([("a", 1), ("b", 100), ("c", 200), (None, 300), ("0", 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixture.source_targets(totals).collect()}
    # Weights: 0 has 1, a has 2, b has 3, c has 1, null has 2; 0 and a are capped at 0 and 3.
    assert got == pytest.approx({"0": 0, "a": 3, "b": 598 * 3 / 6, "c": 598 / 6, None: 598 * 2 / 6})


def test_mix_meets_its_targets_and_repeats(spark):
    docs = documents(spark, [sentence(i % 50 + 1, i) for i in range(600)])
    first, second = mixture.mix(docs).toPandas(), mixture.mix(docs.repartition(7)).toPandas()
    assert first.sort_values("doc_id").taken.tolist() == second.sort_values("doc_id").taken.tolist()
    for _, source in first.groupby("source"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 1 and (source.taken <= 3 * source["size"]).all()


def test_license_notices_match_a_plain_search(spark):
    texts = [
        "Text.\nReleased under the MIT License.", "the mit, License mit license", "Licensed under CC BY-NC 4.0.",
        "GNU General Public License", "licensed under version", "submit license", None, "mit\nlicense é",
        "permission is hereby granted, free of charge, to any person obtaining copies of this software",
    ]
    docs = documents(spark, texts)
    got = rows(
        license_scan.scan(docs, license_scan.ordered_templates(docs)), "doc_id", "n_words", "n_base", "first_word", "last_word",
        "base_labels", "labels", "score",
    )
    assert got[0] == (6, 1, 4, 4, ["mit"], ["mit"], 1.0)
    assert got[1][:5] == (5, 2, 1, 3, ["mit"])
    assert got[2][4:6] == ([], ["cc-by-nc"]) and got[3][4] == ["gpl"] and got[4][1:] == (0, None, None, [], [], 0.0)
    assert got[5][1] == 0 and got[6][0] == 0 and got[7][:2] == (3, 1)
    assert got[8][5] == ["mit"] and 0.8 <= got[8][6] < 1


def test_license_notices_are_found_over_line_ends(spark):
    texts = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not",
        "Redistribution and use in source\n" + "far away " * 20 + "and binary forms, with or without modification, are permitted",
        "Licensed under CC\nBY-SA 4.0. Licensed under the Apache\nLicense, Version 2.0",
    ]
    docs = documents(spark, texts)
    got = rows(license_scan.scan(docs, license_scan.ordered_templates(docs)), "doc_id", "labels")
    assert got == {0: (["bsd"],), 1: (["mpl"],), 2: ([],), 3: (["apache", "cc-by-sa"],)}


def test_license_notices_need_the_name_of_the_license(spark):
    texts = [
        "Released under the Apache License.", "Released under the BSD license", "It was released to all under the sea, with a license",
        "This work is licensed under the Mozilla Public License version 3", "Released under an MIT license", "Licensed under CC BY 3.0",
    ]
    docs = documents(spark, texts)
    got = rows(license_scan.scan(docs, license_scan.ordered_templates(docs)), "doc_id", "labels")
    assert [got[i][0] for i in range(6)] == [["apache"], [], [], [], ["mit"], ["cc-by"]]


def test_word_hashes_tell_words_apart():
    texts = [b"a b  a", b"", b"ab\tb", b" \n", b"b"]
    hashes, bounds = blocks.words(texts)
    names = [w for t in texts for w in t.split()]
    assert len(hashes) == len(names) and list(np.diff(bounds)) == [len(t.split()) for t in texts]
    assert all((hashes[i] == hashes[j]) == (names[i] == names[j]) for i in range(6) for j in range(6))
