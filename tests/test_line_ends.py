"""Separators at the very end of a line, where ``$`` would also match before a
final line terminator."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sparkwright.functions.text import whitespace_tokens, word_char_tokens
from sparkwright.plans import labeled


def test_trailing_unicode_line_end_is_a_token(spark):
    texts = ["a \u0085", "a \n", " a", "a\r\n", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, value string").orderBy("k")
    assert [r[0] for r in rows.select(whitespace_tokens("value")).collect()] == [
        ["a", "\u0085"], ["a"], ["", "a"], ["a"], [""],
    ]


def test_lines_of_whitespace_and_missing_lines(spark):
    texts = [None, "\t\n\x0b\f\r ", "A\x0b \fb \x0b\t", "\u00a0", "a\u2003 "]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, value string").orderBy("k")
    assert [r[0] for r in rows.select(whitespace_tokens("value")).collect()] == [
        None, [], ["a", "", "", "b"], ["\u00a0"], ["a\u2003"],
    ]


def test_only_ascii_letters_digits_and_underscores_make_words(spark):
    # The Kelvin sign lower-cases to an ASCII k, so it is part of a word.
    singles = [chr(i) for i in range(0x180)] + ["\u212a", "\u2003", "\U0001f600"]
    rows = spark.createDataFrame([(f"x{c}Y",) for c in [*singles, ""]] + [(None,)], "value string")
    got = {r.value: r.w for r in rows.select("value", word_char_tokens("value").alias("w")).collect()}
    for value, words in got.items():
        if value is not None:
            assert words == [w for w in re.split("[^a-z0-9_]", value.lower()) if w], ascii(value)
    assert got["x\u212aY"] == ["xky"] and got[None] is None


def test_score_and_training_lines_with_odd_ends(spark):
    # Made-up lines: a carriage return is a field of its own behind a comma,
    # and type suffixes do not make a number.
    rows = [
        ("score-1.txt", 1, "10,text,\r"), ("score-1.txt", 2, "10,text,"), ("score-1.txt", 3, "11,text"),
        ("train-1.txt", 1, "1,a,1d"), ("train-1.txt", 2, "1,a,1.0f"), ("train-1.txt", 3, "1,a, 1.0 "),
        ("train-1.txt", 4, "1,a,0e0"), ("train-1.txt", 5, "1,a,NaN"), ("train-1.txt", 6, "1,a,1,\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    assert sorted(r.line_no for r in labeled.parse_score_lines(lines).good.collect()) == [2, 3]
    parsed = labeled.parse_training_lines(lines)
    assert {r.line_no: r.label for r in parsed.good.collect()} == {3: 1.0, 4: 0.0}
    assert parsed.rejected.agg(F.count("*")).first()[0] == 4
