"""The corpus pipeline's stages, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentscope.llm import decontamination

SOUNDS = {"xx": ("ka", "lo", "mi", "ru"), "yy": ("schr", "eng", "ost", "ung")}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    prose = lambda lang: " ".join("".join(rng.choices(SOUNDS[lang], k=2)) for _ in range(60))
    rows = [(i, prose(lang), lang if i % 3 else None, i) for i, lang in enumerate(["xx", "yy"] * 60)]
    rows += [(900, "12 - 34", None, 7), (901, None, "xx", None), (902, " ", "yy", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")


def test_unlabelled_documents_get_the_predicted_language(spark, docs):
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i: ("xx", "yy")[i % 2] for i in range(120)}


def test_benchmark_passages_are_cut_in_one_python_pass(spark, docs, tmp_path, capsys):
    shown = docs.where("doc_id = 5").first()["text"].split()
    passage = " ".join(shown[20:40])
    spark.createDataFrame([(1, passage), (2, docs.where("doc_id = 8").first()["text"])], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    clean.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    found = {r["doc_id"]: r for r in clean.collect()}
    assert found[5]["text"] == " ".join(shown[:20]) + " \n " + " ".join(shown[40:]) and found[5]["n_chars"] == len(found[5]["text"])
    assert set(found) == {r["doc_id"] for r in docs.collect()} - {8}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["text"] == before[i] for i, r in found.items() if i != 5)


def test_blocks_of_a_large_benchmark_are_scanned_one_at_a_time(spark, docs, capsys):
    items = docs.where("doc_id < 30").select(F.col("doc_id").alias("item_id"), "text")
    parted = decontamination.find_passages(docs, items, block_bytes=2000)
    parted.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    whole = decontamination.find_passages(docs, items)
    rows = lambda found: sorted((r["doc_id"], r["benchmark_spans"], r["benchmark_items"]) for r in found.collect())
    assert rows(parted) == rows(whole)


def test_personal_data_is_replaced(spark, docs):
    rows = [(1, "Write to ada@example.com or 10.0.0.1 now", "xx", 3), (2, None, None, None), (3, "clean", "xx", 5)]
    found = corpus_pipeline.without_personal_data(spark, spark.createDataFrame(rows, docs.schema), "")
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert "ada@" not in texts[1] and "10.0.0.1" not in texts[1] and texts[2] is None and texts[3] == "clean"


def test_stages_take_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
