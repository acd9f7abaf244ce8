"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from sparkwright.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_cheapest_bigrams_share_no_letter():
    draw = random.Random(2)
    for _ in range(200):
        places = sorted(draw.sample(range(12), draw.randint(3, 6)))
        costs = [draw.randrange(9) for _ in places]
        chosen = spelling.rarest_apart(places, costs)
        cost = dict(zip(places, costs))
        best = min(cost[a] + cost[b] for a, b in combinations(places, 2) if b - a > 1)
        assert chosen[1] - chosen[0] > 1 and sum(cost[k] for k in chosen) == best


@pytest.mark.parametrize("key_words", [3, 2000])
def test_near_words_equal_brute_force(spark, monkeypatch, key_words):
    monkeypatch.setattr(spelling, "KEY_WORDS", key_words)
    draw = random.Random(key_words)
    words = {"".join(draw.choices("abcÿ", k=draw.randint(4, 7))) for _ in range(300)}
    table = spark.createDataFrame([(w,) for w in sorted(words)], "word string")
    found = {tuple(r) for r in spelling.near_words(table).collect()}
    assert found == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_variants_lead_to_their_root(spark):
    counts = {"letters": 500, "leters": 60, "leterz": 12, "lettres": 90, "lettera": 101, "other": 7, "leterzz": 12}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    assert rows == {
        "letters": (None, "letters", 2, None),
        "leters": ("letters", "letters", 2, 500),
        "leterz": ("leters", "letters", 2, 60),
        "leterzz": (None, "leterzz", 1, None),
        "lettres": (None, "lettres", 0, None),
        "lettera": (None, "lettera", 1, None),
        "other": (None, "other", 0, None),
    }


def test_words_of_odd_documents(odd_documents, no_documents, spark):
    counted = spelling.count_words(odd_documents, min_length=4)
    assert {r.word: r.n for r in counted.collect()} == {"word": 30_000}
    texts = spark.createDataFrame([("ÉTUDES Études éTUDES " * 5 + "x" * 50_000,)], "text string")
    assert {r.word: r.n for r in spelling.count_words(texts).collect()} == {"Études": 10, "études": 5}
    assert spelling.spelling_variants(spelling.count_words(no_documents)).count() == 0
