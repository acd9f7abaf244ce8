"""Periodic runs against their definition."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sparkwright.llm import periodic


def plain_runs(words: list[int], min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Every stretch with each period in turn, smallest first."""
    found, seen = [], set()
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_periods * period) and (start, length) not in seen:
                seen.add((start, length))
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for case in range(400):
        words = []
        while len(words) < draw.choice([0, 5, 30, 120]):
            stretch = [draw.randrange(draw.choice([1, 2, 3, 40])) for _ in range(draw.randint(1, 9))]
            words += stretch * draw.choice([1, 1, 2, 3, 5])
        numbers = {}
        words = [numbers.setdefault(w, len(numbers)) for w in words]
        for least, periods in ((24, 3), (6, 2), (1, 2)):
            runs = periodic.periodic_runs(np.array(words, np.int64), least, periods)
            assert list(map(tuple, runs.tolist())) == plain_runs(words, least, periods), (case, words)


def test_repeats_are_dropped(spark, odd_documents, no_documents):
    rows = odd_documents.select("doc_id", "text", periodic.collapse(F.col("text")).alias("found")).collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == 8
    assert found[5].found.collapsed == "word" and found[5].found.runs == [(0, 30_000, 1)]
    assert found[2].found.collapsed == found[3].found.collapsed == found[4].found.collapsed == ""
    assert found[None].found.collapsed == found[None].text and found[None].found.runs == []
    looping = "once upon\ta  time " + "in a loop " * 9 + "it ended"
    text = spark.createDataFrame([(looping,)], "text string").select(periodic.collapse(F.col("text")).alias("f"))
    assert text.first().f.collapsed == "once upon a time in a loop it ended"
    assert no_documents.select(periodic.collapse(F.col("text"))).count() == 0
