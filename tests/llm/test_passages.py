"""Repeated passages against a plain search for equal windows."""

from __future__ import annotations

import random

import pytest

from sparkwright.llm import passages


def plain_kept(docs: list[tuple[int, str]], window: int) -> dict[int, str]:
    """What is left of each document, with every window of every earlier one
    in a table."""
    first: dict[tuple, int] = {}
    words = {doc: text.split() for doc, text in docs}
    for doc in sorted(words):
        for k in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][k : k + window]), doc)
    kept = {}
    for doc, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < doc:
                gone.update(range(k, k + window))
        kept[doc] = " ".join(w for k, w in enumerate(own) if k not in gone)
    return kept


def quoting_documents(count: int, seed: int) -> list[tuple[int, str]]:
    """Made-up texts that quote parts of each other and of a common notice."""
    draw = random.Random(seed)
    notice = [f"n{k}" for k in range(40)]
    docs: list[list[str]] = []
    for _ in range(count):
        words = [f"w{draw.randrange(50)}" for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            source = draw.choice(docs) if docs and draw.random() < 0.6 else notice
            at = draw.randrange(len(source) + 1)
            words += source[at : at + draw.randrange(60)] + [f"w{draw.randrange(50)}"]
        docs.append(words if draw.random() < 0.8 or not docs else draw.choice(docs))
    ids = draw.sample(range(10_000), count)
    return [(k, " ".join(words)) for k, words in zip(ids, docs)]


@pytest.mark.parametrize("many", [0, 3, 10_000])
def test_kept_words_equal_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(passages, "ANCHOR_WORDS", 4)
    monkeypatch.setattr(passages, "ANCHOR_PASSAGES", many)
    monkeypatch.setattr(passages, "SHARD_PASSAGES", 50)
    docs = quoting_documents(250, many)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = passages.drop_repeated_passages(table, window=12).collect()
    expected = plain_kept(docs, 12)
    assert {r.row.doc_id: r.kept for r in rows} == expected
    assert sum(r.n_removed for r in rows) == sum(len(t.split()) - len(expected[d].split()) for d, t in docs) > 0


def test_automaton_knows_who_was_first():
    automaton = passages.SuffixAutomaton()
    automaton.add([1, 2, 3, 4, 1, 2, 5], 10)
    automaton.add([9, 1, 2, 5, 1, 2, 3], 20)
    assert automaton.repeats([1, 2, 3, 4], 10, 3) == []
    assert automaton.repeats([1, 2, 3, 4, 4, 9, 1, 2, 5], 20, 3) == [0, 1, 6]
    assert automaton.repeats([1, 2, 3, 4, 4, 9, 1, 2, 5], 30, 3) == [0, 1, 5, 6]


def test_passages_of_odd_documents(odd_documents, no_documents):
    rows = passages.drop_repeated_passages(odd_documents).collect()
    assert len(rows) == 8 and all(r.n_removed == 0 for r in rows)
    found = {r.row.doc_id: r for r in rows}
    assert found[2].kept == found[3].kept == found[4].kept == "" and found[5].n_words == 30_000
    assert passages.drop_repeated_passages(no_documents).count() == 0
    long = odd_documents.where("doc_id = 5")
    later = long.unionByName(long.selectExpr("CAST(9 AS LONG) AS doc_id", *long.columns[1:]))
    assert {r.row.doc_id: r.n_removed for r in passages.drop_repeated_passages(later).collect()} == {5: 0, 9: 30_000}
