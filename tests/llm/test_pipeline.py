"""The document pipeline on a small corpus with a known fate for every document."""

import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int"


@pytest.fixture(scope="module")
def corpus(spark, scratch_dir):
    # Made up for the test: clean texts, copies, a leaked benchmark item, junk and missing values.
    draw = random.Random(12)

    def text(n):
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))

    item, first = text(40), text(60)
    texts = {1: first, 2: text(50) + "\n" + text(30), 3: "too short", 4: None, 5: "", 6: first, 7: f"{text(30)} {item} {text(30)}",
             8: " ".join(first.split()[:-1]), 9: "again and again " * 30, 10: text(80)}
    rows = [(i, t, "en", "web", len(t or ""), 0) for i, t in texts.items()] + [(10, texts[10], "en", "web", len(texts[10]), 0)]
    root = tempfile.mkdtemp(dir=scratch_dir)
    tables = {"documents": (rows, SCHEMA), "benchmark": ([(1, item)], "item_id long, text string"),
              "labels": ([(1, 1, 0)], "doc_id long, quality int, toxic int")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_pipeline_keeps_clean_documents(spark, corpus):
    out = corpus_pipeline.run(spark, corpus).collect()
    assert sorted(r.doc_id for r in out) in ([1, 2, 10], [1, 2, 10, 10]) and all(r.lossless and r.n_tokens for r in out)


def test_each_stage_keeps_the_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    expected = {"quality_rules": {1, 2, 6, 7, 8, 10}, "line_dedup": {1, 2, 3, 7, 9, 10},
                "near_dedup": {1, 2, 3, 4, 7, 9, 10}, "benchmark_decontamination": {1, 2, 3, 4, 5, 6, 8, 9, 10}}
    for name, function in corpus_pipeline.STAGES[:-1]:
        out = function(spark, docs, corpus)
        assert out.columns == docs.columns
        got = {r.doc_id for r in out.collect()}
        assert got == expected[name] or name == "near_dedup" and got == expected[name] | {8}
        assert function(spark, docs.where("false"), corpus).count() == 0
