"""Each stage of the corpus pipeline on documents made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from venuekit.llm import quality

# Extra columns have names that operators use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, blob string, leaked string, spans string"
COMMON = {language: quality.COMMON_WORDS[language] for language in ("en", "de")}


def prose(rng, language, n=150):
    return " ".join(rng.choices(COMMON[language], k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, None if t is None else len(t), "s", "b", "l", "p") for i, t, lang in rows], SCHEMA)


def kept(frame):
    rows = frame.collect()
    assert all((r.score, r.blob, r.leaked, r.spans) == ("s", "b", "l", "p") for r in rows)
    return {r.doc_id: r for r in rows}


def test_texts_without_a_known_language_go(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    docs = table(spark, [*rows, (100, prose(rng, "de"), None), (101, None, None), (102, "12 34", "en"), (103, "ъъъъ ъъъъъ ъъъ", None)])
    found = kept(corpus_pipeline.known_language(spark, docs, ""))
    assert set(found) == {*range(40), 100} and found[100].lang == "de"
    unlabelled = table(spark, [(i, t, None) for i, t, _ in rows])
    assert len(kept(corpus_pipeline.known_language(spark, unlabelled, ""))) == 40


def test_one_of_each_group_stays(spark):
    rng = random.Random(2)
    text = prose(rng, "en", 400)
    docs = table(spark, [(5, text, "en"), (3, text, "en"), (9, text + " end", "en"), (7, prose(rng, "de"), "de"), (7, "b", None), (None, "x", None)])
    found = kept(corpus_pipeline.one_of_each(spark, docs, ""))
    assert set(found) == {3, 7, None} and found[7].text == "b"


def test_benchmark_items_and_secrets_leave_the_corpus(spark, tmp_path):
    rng = random.Random(3)
    item = " ".join(f"question{i}" for i in range(30)) + "."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = prose(rng, "en")
    docs = table(spark, [(1, clean, "en"), (2, f"{clean} {item} {clean}", "en"), (3, None, None)])
    assert set(kept(corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)))) == {1, 3}
    # A credential made up for the test.
    found = kept(corpus_pipeline.without_secrets(spark, table(spark, [(1, clean, "en"), (2, "password=abcdefgh ok", "en"), (3, None, None)]), ""))
    assert {i: r.text for i, r in found.items()} == {1: clean, 2: "[assign] ok", 3: None} and found[2].n_chars == 11


def test_tokens_take_the_place_of_texts(spark):
    found = corpus_pipeline.tokenized(spark, table(spark, [(1, "a b", "en"), (2, None, None)]), "").select("doc_id", "n_tokens", F.size("token_ids")).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 2), (2, 0, 0)]


def test_stages_run_in_order(spark, data_dir):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language", "near duplicates", "benchmark decontamination", "secrets", "tokens"]
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < result.count() == result.select("doc_id").distinct().count()
    assert result.filter(F.size("token_ids") != F.col("n_tokens")).count() == 0
