"""Text-line jobs against DuckDB and against hand-checked small cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkwright.functions.text import (
    adjacent_pairs,
    hashed_bucket,
    space_tokens,
    whitespace_tokens,
    word_char_tokens,
)
from sparkwright.operators.text import row_term_counts, tf_idf
from sparkwright.plans import text
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (text.word_count, text.WORD_COUNT_SQL, True),
    (text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL, False),
    (text.line_tokens_whitespace, text.LINE_TOKENS_WHITESPACE_SQL, False),
    (text.line_tokens_regex, text.LINE_TOKENS_REGEX_SQL, False),
    (text.line_bigrams, text.LINE_BIGRAMS_SQL, False),
    (text.line_token_counts, text.LINE_TOKEN_COUNTS_SQL, False),
    (text.line_tf_idf, text.LINE_TF_IDF_SQL, False),
    (text.vocab_count_vectorize, text.VOCAB_COUNT_VECTORIZE_SQL, False),
    (text.fixed_vocab_counts, text.FIXED_VOCAB_COUNTS_SQL, False),
    (text.lines_containing_term, text.LINES_CONTAINING_TERM_SQL, False),
    (text.lines_match_audit, text.LINES_MATCH_AUDIT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", None))
def test_text_jobs_match_sql(spark, sf_dir, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES[:6], ids=lambda x: getattr(x, "__name__", None))
def test_text_jobs_on_odd_rows(spark, data_root, job, sql, ordered):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


def test_tokenizers_on_edge_lines(spark):
    rows = [("",), ("   ",), ("a  b ",), (" Ab\tc\r",), ("über x_1,y",), ("one",)]
    df = spark.createDataFrame(rows, "value string").select(
        space_tokens("value").alias("sp"),
        whitespace_tokens("value").alias("ws"),
        word_char_tokens("value").alias("wc"),
        adjacent_pairs(F.filter(whitespace_tokens("value"), lambda t: t != "")).alias("bi"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ([], [""], [], [])
    assert got[1] == ([], [], [], [])
    assert got[2] == (["a", "b"], ["a", "", "b"], ["a", "b"], ["a b"])
    assert got[3] == (["Ab\tc\r"], ["", "ab", "c"], ["ab", "c"], ["ab c"])
    assert got[4] == (["über", "x_1,y"], ["über", "x_1,y"], ["ber", "x_1", "y"], ["über x_1,y"])
    assert got[5] == (["one"], ["one"], ["one"], [])


def test_hashed_buckets_match_known_values(spark):
    df = spark.createDataFrame([("why",), ("hello",), ("world",), ("java",)], "t string")
    got = {r[0]: r[1] for r in df.select("t", hashed_bucket("t", 1000)).collect()}
    assert got == {"hello": 48, "world": 150, "java": 967, "why": 973}


def test_hashed_tf_counts_collisions(spark, sf_dir):
    out = text.line_hashed_tf(spark, sf_dir)
    lines = spark.read.parquet(f"{sf_dir}/text_lines.parquet")
    n_terms = lines.select(
        F.sum(F.size(F.filter(whitespace_tokens("value"), lambda t: t != "")))
    ).first()[0]
    assert out.agg(F.sum("tf")).first()[0] == n_terms
    assert out.where((F.col("bucket") < 0) | (F.col("bucket") >= 1000)).count() == 0
    assert out.groupBy("file_name", "line_no", "bucket").count().where("count > 1").count() == 0


def test_term_counts_of_odd_rows(spark):
    rows = [(1, ["b", "a", "b"]), (1, ["b", "a", "b"]), (2, []), (3, None), (None, ["c"])]
    df = spark.createDataFrame(rows, "k int, terms array<string>")
    counts = row_term_counts(df, F.col("terms"), ["k"]).collect()
    assert sorted(map(tuple, counts), key=str) == [
        (1, "a", 1), (1, "a", 1), (1, "b", 2), (1, "b", 2), (None, "c", 1)
    ]


def test_tf_idf_of_missing_texts_and_repeated_rows(spark):
    rows = [(1, "a b a"), (1, "a b a"), (2, None), (None, "c a"), (3, "")]
    df = spark.createDataFrame(rows, "k int, value string")
    weighted = tf_idf(df, word_char_tokens("value"), ["k"]).collect()
    a, b, c = (math.log(6 / (n + 1)) for n in (3, 2, 1))
    expected = [(1, "a", 2, 2 * a), (1, "b", 1, b)] * 2 + [(None, "a", 1, a), (None, "c", 1, c)]
    got = sorted(map(tuple, weighted), key=str)
    assert [r[:3] for r in got] == [r[:3] for r in sorted(expected, key=str)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(expected, key=str)])


def test_word_count_job_reads_a_folder(spark, scratch):
    import os

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("b a  b\n\nA a\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write(" b\tc \n")
    out = text.word_count_job(spark, folder, os.path.join(scratch, "out"))
    assert [tuple(r) for r in out.collect()] == [
        ("a", 2), ("b", 2), ("A", 1), ("b\tc", 1)
    ] or [tuple(r) for r in out.collect()] == [("b", 2), ("a", 2), ("A", 1), ("b\tc", 1)]
