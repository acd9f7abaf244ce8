"""The operators of this package applied to the tables of a data folder.

Every job has the signature ``job(spark, data_dir)`` and covers the whole
table, whole texts included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import (
    boilerplate,
    language,
    mixing,
    nearest,
    packing,
    passages,
    quality,
    simhash,
    token_counts,
    url_rules,
)
from sparkwright.llm.tables import id_fold
from sparkwright.session import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, data_dir: str) -> quality.BoostedTrees:
    """Trees fitted on the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(id_fold("doc_id", 5) != 0)
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep.

    One document in five is held out of the training, to measure the model."""
    model = quality_model(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        quality.quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are boilerplate on its source."""
    docs = read_table(spark, data_dir, "documents")
    return boilerplate.drop_boilerplate(docs).select("doc_id", "source", "text", "dropped_lines")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with the pieces of a public
    SentencePiece vocabulary read as a unigram model."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))


#: Which sites and sections a crawl keeps: verdict, host, start of the path.
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block every page, and by which rule."""
    judged = url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), CRAWL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    One document in three is held out of the training, to measure the model."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(id_fold("doc_id", 3) != 1))
    return docs.select(
        "doc_id",
        F.coalesce(id_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        language.language(F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every 50th vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    steps = vectors.where(nearest.usable(F.col("embedding"))).select(
        "vec_id", nearest.whole_steps(F.col("embedding")).alias("embedding")
    )
    best = nearest.top_products(steps, F.col("vec_id") % 50 == 0)
    return best.withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 words or more of
    earlier ones, and a digest of what is left."""
    cut = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("kept").cast("binary"), 256)
    return cut.select("row.doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
