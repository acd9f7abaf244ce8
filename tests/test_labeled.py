"""Lenient parsing of labelled lines and the text classifier jobs."""

from __future__ import annotations

import math
import os
import re

import pytest

from sparkwright.plans import labeled
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_training_parse_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(labeled.labeled_lines_parse(spark, d), d, labeled.LABELED_LINES_PARSE_SQL)


def test_parse_edge_lines(spark):
    # Made-up lines for the test, one per parsing rule.
    rows = [
        ("train-1.txt", 1, "1,hello world,1.0"),
        ("train-1.txt", 2, "2,trailing,"),
        ("train-1.txt", 3, "3,too,many,1.0"),
        ("train-1.txt", 4, "4,space label,1.0 "),
        ("train-1.txt", 5, "5,bad label,x"),
        ("train-1.txt", 6, ""),
        ("train-1.txt", 7, "-1,minus one id,0"),
        ("train-1.txt", 8, "8,nan,NaN"),
        ("train-1.txt", 9, "9,neg,-1"),
        ("score-1.txt", 1, "10,score me"),
        ("score-1.txt", 2, "11,three,fields"),
        ("score-1.txt", 3, "nocomma"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    parsed = labeled.parse_training_lines(lines)
    good = {r["line_no"]: (r["id"], r["text"], r["label"]) for r in parsed.good.collect()}
    assert good == {1: ("1", "hello world", 1.0), 4: ("4", "space label", 1.0), 7: ("-1", "minus one id", 0.0)}
    assert parsed.rejected.count() == 6
    score = labeled.parse_score_lines(lines)
    assert [r["id"] for r in score.good.collect()] == ["10"]
    assert score.rejected.count() == 2


def test_train_save_score(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/labeled_lines.parquet")
    path = os.path.join(scratch, "model")
    run = labeled.train_save_score(lines, path)
    rows = run.scored.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in rows)
    by_text = {}
    for r in rows:
        by_text.setdefault(r["text"], set()).add(round(r["probability"], 12))
    assert all(len(v) == 1 for v in by_text.values())
    assert run.train_accuracy >= 0.8
    assert run.n_rejected_train > 0 and os.path.isdir(path)
    again = labeled.train_save_score(lines, path)
    assert again.scored.count() == len(rows)


def test_cross_validation_grid(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/labeled_lines.parquet")
    table, _ = labeled.cross_validate_text(lines, os.path.join(scratch, "cv"))
    rows = table.collect()
    assert len(rows) == 6 and sum(r["is_best"] for r in rows) == 1
    assert all(0.0 <= r["mean_auc"] <= 1.0 for r in rows)
    best = [r for r in rows if r["is_best"]][0]
    assert best["mean_auc"] == max(r["mean_auc"] for r in rows)


def plain_signal_words(rows, rate):
    """The same tests and selection, one word and one rank after the other."""
    n, positive = len(rows), sum(label for _, label in rows)
    lines = {}
    for text, label in rows:
        for word in set(re.split(r"[ \t\n\x0b\f\r]", text.lower())) - {""}:
            lines.setdefault(word, []).append(label)
    tests = {}
    for word, labels in lines.items():
        statistic = 0.0
        for has, size in ((True, len(labels)), (False, n - len(labels))):
            for label, total in ((1, positive), (0, n - positive)):
                with_word = labels.count(label)
                observed, expected = with_word if has else total - with_word, size * total / n
                statistic += (observed - expected) ** 2 / expected if expected else 0.0
        tests[word] = (len(labels), labels.count(1), statistic, math.erfc(math.sqrt(statistic / 2)))
    ranked = sorted(t[3] for t in tests.values())
    last = max([p for k, p in enumerate(ranked, 1) if p <= rate * k / len(ranked)], default=-1.0)
    return {word: (*t[:3], t[3] <= last) for word, t in tests.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_signal_words_equal_plain_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    good = labeled.labeled_lines_parse(spark, d).collect()
    expected = plain_signal_words([(r.text, r.label) for r in good], 0.05)
    found = {r.word: tuple(r)[1:] for r in labeled.label_signal_words(spark, d).collect()}
    assert found.keys() == expected.keys() and any(t[3] for t in found.values())
    for word, (*counts, statistic, selected) in expected.items():
        assert found[word] == (*counts, pytest.approx(statistic, rel=1e-9, abs=1e-9), selected), word


def test_signal_words_without_a_choice(spark):
    # Made-up lines: one label only, a word on every line, repeated lines, no lines.
    lines = spark.createDataFrame([("A a b", 1.0), ("a", 1.0), ("a", 1.0)], "text string, label double")
    assert sorted(map(tuple, labeled.signal_words(lines).collect())) == [("a", 3, 3, 0.0, False), ("b", 1, 1, 0.0, False)]
    assert labeled.signal_words(lines.where("false")).count() == 0
