"""SimHash groups, spot signatures and boilerplate lines."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkwright.llm import boilerplate, simhash, spotsigs
from sparkwright.llm.components import connected_components


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "one two three", "A b\tC d\x0be é f G"]
    texts.append(" ".join(random.Random(1).choices("ab cd Ef gh ij".split(), k=500)))
    assert [simhash.text_fingerprint(t and t.encode()) for t in texts] == [
        plain_fingerprint(t) for t in texts
    ]


def near_prints(count: int, seed: int) -> np.ndarray:
    """Chains of fingerprints, each a few bits from an earlier one."""
    draw, prints = random.Random(seed), [0]
    while len(prints) < count:
        base = draw.choice(prints) if draw.random() < 0.6 else draw.getrandbits(64)
        for bit in draw.sample(range(64), draw.randint(0, 6)):
            base ^= 1 << bit
        prints.append(base)
    return np.unique(np.array(prints, np.uint64))


def test_close_pairs_equal_brute_force():
    for radius in (0, 1, 3, 4, 7):
        prints = near_prints(300, radius)
        left, right = simhash.close_pairs(prints, radius)
        expected = {
            (i, j)
            for i in range(len(prints))
            for j in range(i + 1, len(prints))
            if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius
        }
        assert set(zip(left.tolist(), right.tolist())) == expected


def test_groups_equal_brute_force_with_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    prints = near_prints(120, 3).tolist()
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    groups = simhash.fingerprint_groups(table)
    found = {r.fingerprint: r.component_id for r in groups.collect()}
    assert [found[p] for _, p in rows] == plain_groups(prints, 4)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91), (91, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 91: 90}
    assert connected_components(links.where("false")).count() == 0


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    rows = simhash.near_duplicate_groups(odd_documents).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 8
    assert groups[2] == groups[3] == groups[4] == 2
    assert groups[1] == 1 and groups[None] is None
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "5", "6", "None"]
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def test_texts_are_compared_by_their_signatures(odd_documents, no_documents):
    same = spotsigs.compare_texts(F.col("text"), F.col("text"), F.lit("a red house is on the hill"))
    rows = odd_documents.select("doc_id", "text", same.alias("found")).collect()
    assert len(rows) == 8
    other = set(spotsigs.spot_signatures("a red house is on the hill").tolist())
    for row in rows:
        own = set(spotsigs.spot_signatures(row.text or "").tolist())
        assert own and set(spotsigs.fingerprint_set(row.found.fingerprint).tolist()) == own
        assert row.found.others[0] == row.found.fingerprint
        assert row.found.likeness == [1.0, len(own & other) / len(own | other)]
    prints = {r.doc_id: r.found.fingerprint for r in rows}
    assert prints[2] == prints[3] and len(set(prints.values())) == 6
    assert no_documents.select(same).count() == 0


def edited_stories(count: int, seed: int) -> list[str]:
    """Made-up stories, most of them earlier ones with some words replaced."""
    draw, texts = random.Random(seed), []
    words = "the a is was red old house cat tree hill river night song stone bread king road field".split()
    for _ in range(count):
        story = draw.choices(words, k=draw.randint(5, 90))
        if texts and draw.random() < 0.7:
            story = draw.choice(texts).split()
            for _ in range(draw.randint(0, 3)):
                story[draw.randrange(len(story))] = draw.choice(words)
        texts.append(" ".join(story))
    return texts


@pytest.mark.parametrize("group_sets", [4, 500])
def test_similar_groups_equal_brute_force(spark, monkeypatch, group_sets):
    monkeypatch.setattr(spotsigs, "GROUP_SETS", group_sets)
    texts = edited_stories(150, group_sets)
    sets = [spotsigs.spot_signatures(t) for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if group[i] != group[j] and spotsigs.likeness(sets[i], sets[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in spotsigs.similar_groups(docs).collect()}
    assert [found[k] for k in range(len(texts))] == group
    assert 10 < len(set(group)) < 140


def test_similar_groups_of_odd_documents(odd_documents, no_documents):
    rows = spotsigs.similar_groups(odd_documents).collect()
    groups = {r.doc_id: r.group_id for r in rows}
    assert len(rows) == 8 and groups[1] == 1 and groups[2] == groups[3] == 2 and groups[None] is None
    assert spotsigs.similar_groups(no_documents).count() == 0


def test_signatures_cover_texts_without_common_words():
    draw = random.Random(3)
    words, others = ([f"w{draw.randrange(10**6)}" for _ in range(400)] for _ in range(2))

    def alike(left: list[str], right: list[str]) -> float:
        return spotsigs.likeness(*(spotsigs.spot_signatures(" ".join(t)) for t in (left, right)))

    assert alike(words, words[:2] + others[2:]) < 0.1
    assert alike(words, others[:2] + words[2:]) > 0.9
    assert 0.25 < alike(words, words[:200] + others[200:]) < 0.42
    # A common word in one half only leaves the other half covered.
    assert alike(["the", "cat"] * 20 + words, ["the", "cat"] * 20 + others) < 0.1


def test_likeness_is_settled_by_lengths():
    short, long = np.arange(4, dtype="<u4"), np.arange(10, dtype="<u4")
    assert spotsigs.likeness(short, long) == 0.4
    assert spotsigs.likeness(short, long, at_least=0.5) == 0.0


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(k, "big", f"menu\nstory {k}\n\nshared") for k in range(40)]
    rows += [(k, None, f"menu \nown {k}" if k < 43 else f"own {k}") for k in range(40, 100)]
    rows += [(100, "tiny", "menu\nmenu"), (101, "big", None), (102, "big", "menu\nshared")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r for r in boilerplate.drop_boilerplate(docs).collect()}
    assert found[7].text == "story 7\n" and found[7].dropped_lines == 2
    assert found[41].text == "menu \nown 41"
    assert found[100].text == "menu\nmenu"
    assert found[101].text is None and found[101].dropped_lines == 0
    assert found[102].text == ""


def test_copies_of_a_document_are_one_page(spark):
    story = "a story told often\nwith a second line"
    rows = [(k, "site", f"menu\n{story}" if k < 30 else f"menu\nown text {k}") for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    cut = boilerplate.drop_boilerplate(docs)
    found = {r.doc_id: r.text for r in cut.collect()}
    assert found == {k: story if k < 30 else f"own text {k}" for k in range(90)}
    assert story in [r.text for r in simhash.drop_near_duplicates(cut).collect()]


def test_edited_copies_keep_their_text(spark):
    paragraphs = [" ".join(f"{w}{k}" for w in "it was a long story told in many words".split()) for k in range(6)]
    copies = ["\n".join(["menu", *paragraphs, f"edited on day {k}"]) for k in range(12)]
    # Later edits change a paragraph as well.
    copies[6:] = [text.replace(f"story{k % 6}", f"tale{k}") for k, text in enumerate(copies[6:])]
    rows = [(k, "site", f"menu\nown words on page {k}") for k in range(40)]
    rows += [(100 + k, "site", text) for k, text in enumerate(copies)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(docs).collect()}
    assert found == {k: text.removeprefix("menu\n") for k, _, text in rows}


def test_footers_of_one_section_are_boilerplate(spark):
    rows = [(k, "large", f"own {k}\nfooter" if k < 12 else f"own {k}\nrare" if k < 18 else f"own {k}") for k in range(300)]
    rows += [(k, "small", f"own {k}\nfooter") for k in range(300, 303)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(docs).collect()}
    assert found == {k: f"own {k}\nrare" if 12 <= k < 18 else f"own {k}" for k in range(303)}


def test_boilerplate_of_odd_documents(odd_documents, no_documents):
    cut = boilerplate.drop_boilerplate(odd_documents)
    assert cut.columns == [*odd_documents.columns, "dropped_lines"]
    assert sorted(map(str, cut.drop("dropped_lines").collect())) == sorted(map(str, odd_documents.collect()))
    assert boilerplate.drop_boilerplate(no_documents).count() == 0


def plain_common_lines(pages, share, least):
    """Lines on more than ``share`` of the pages, each a set of lines."""
    counts = Counter(line for page in pages for line in page)
    return {line for line, n in counts.items() if n >= least and n - least + 1 > share * len(pages)}


def test_dropped_lines_equal_plain_python(spark):
    draw = random.Random(12)
    # Made-up pages: own lines of many words, and menu lines of one word that some share.
    rows = []
    for number in range(240):
        own = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(12)) for _ in range(3)]
        menu = [f" menu{k} " for k in range(9) if draw.random() < 0.3 / (k + 1) ** 2]
        rows.append((number, "\n".join(draw.sample(own + menu + [""], len(own + menu) + 1)), draw.choice(["a", "b", None])))
    rows += rows[:5]
    expected = []
    for site in ("a", "b", None):
        texts = {text for _, text, of in rows if of == site}
        common = plain_common_lines([{x.strip() for x in t.split("\n")} - {""} for t in texts], 0.02, 3)
        assert 1 < len(common) < 9
        for number, text, of in rows:
            if of == site:
                expected.append((number, "\n".join(x for x in text.split("\n") if x.strip() not in common)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = boilerplate.drop_boilerplate(docs).select("doc_id", "text").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
