"""The corpus pipeline, stage by stage, on a table with planted documents."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    pick = random.Random(5)
    common = "the of and to in a is that for it".split()
    prose = lambda: " ".join(x for _ in range(150) for x in ("".join(pick.choices("aeioubdklmnst", k=6)), pick.choice(common)))
    passage = prose()[:300]
    texts = [prose() for _ in range(20)]
    texts += [texts[0], texts[1] + " end", prose() + passage, "spam " * 400, prose() + " password = hunter2hunter2", None]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({row.doc_id for row in docs.collect()})
    clean = set(range(20))
    assert kept == [clean | {20, 21, 22, 24}, clean | {22, 24}, clean | {24}, clean | {24}]
    assert "hunter2" not in docs.where("doc_id = 24").first().text
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in mixed.collect()} == clean | {24}


def test_only_long_shared_runs_make_a_near_duplicate(spark):
    words = [f"w{i}" for i in range(150)]
    scattered = [f"new{i}" if i % 25 == 12 else word for i, word in enumerate(words)]  # 0.85 of pairs, 0.67 of five words
    together = [f"new{i}" if 50 <= i < 56 else word for i, word in enumerate(words)]  # 0.87 of five words
    texts = [words, scattered, together, ["a", "b", "c"], ["A", "b", "c"], ["a", "b", "d"]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {row.doc_id for row in kept.collect()} == {0, 1, 3, 5}
