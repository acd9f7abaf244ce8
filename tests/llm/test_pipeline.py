"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from sparkwright.operators.layout import stored


def test_every_stage_hands_documents_on(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns and docs.count() > 0
    assert docs.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_one_copy_keeps_its_whole_text(spark, small_dir):
    story = "\n".join(" ".join(f"{w}{k}" for w in "this part of the story has some words".split()) for k in range(6))
    rows = [(k, f"own text of page {k}", "en", "site", 20) for k in range(37)]
    rows += [(50 + k, f"{story}\nedited on day {k}", "en", "site", 300) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.drop_boilerplate_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, small_dir)
    texts = [r.text for r in docs.collect()]
    assert len(texts) >= 38 and all(story in t for t in texts if "story" in t)


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_stages_take_odd_documents(spark, odd_documents, small_dir):
    docs = odd_documents.selectExpr("doc_id", "text", "lang", "source", "size AS n_chars")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stored(stage(spark, docs, small_dir), "odd-stage")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == docs.columns
            assert {r.doc_id for r in kept.collect()} <= {r.doc_id for r in docs.collect()}
            docs = kept
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()}
