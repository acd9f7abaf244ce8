"""Quality and language models, mixing, URL rules and nearest vectors."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from sparkwright.llm import jobs, language, mixing, nearest, quality, url_rules


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(0)
    rows = draw.random((3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = quality.fit_trees(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_trees_without_or_with_one_label():
    width = len(quality.text_statistics(b""))
    assert quality.fit_trees(np.empty((0, width)), np.empty(0)).score(np.zeros((2, width))).tolist() == [0.5, 0.5]
    assert quality.fit_trees(np.zeros((50, width)), np.ones(50)).score(np.zeros((1, width)))[0] > 0.9


def test_quality_of_held_out_documents(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = jobs.document_quality(spark, sf_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_quality_of_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (1, 0), (5, 0), (None, 1), (6, None)], "doc_id long, quality int")
    model = quality.fit_quality(odd_documents, labels)
    scores = odd_documents.select(quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert len(scores) == 8 and all(0 <= r.s <= 1 for r in scores)
    assert quality.keep_good(no_documents, model).columns == no_documents.columns


def test_language_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf_dir).join(docs, "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97


def test_language_of_odd_documents(odd_documents, no_documents):
    model = language.fit_language(odd_documents)
    rows = odd_documents.select("doc_id", language.language(F.col("text"), model).alias("l")).collect()
    found = {r.doc_id: r.l.lang for r in rows}
    assert found[2] == found[3] == found[4] == "und"
    assert found[5] == "en"
    guesses, _ = model.predict(["\U0001f600 \U0001f44d!", "12 + 3", "\U00020000"])
    assert guesses[:2] == ["und", "und"] and guesses[2] != "und"
    untaught = language.fit_language(no_documents)
    assert {r.l.lang for r in odd_documents.select(language.language(F.col("text"), untaught).alias("l")).collect()} == {"und"}


def plain_targets(sizes: list[int], weights: list[int]) -> list[float]:
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        level = left / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * level > 3 * sizes[k]}
        for k in full or free:
            targets[k] = 3.0 * sizes[k] if full else weights[k] * level
        left -= sum(targets[k] for k in full)
        free -= full or free
    return targets


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows, doc_id = [], 0
    for source, count in (("a", 3000), ("b", 400), ("c", 30), ("d", 1), (None, 200)):
        for _ in range(count):
            rows.append((doc_id, source, "w " * draw.choice([1, 5, 20, 100])))
            doc_id += 1
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs).select("row.source", "size", "source_size", "target", "copies")
    table = mixed.toPandas()
    sources = table.groupby(table.source.fillna("~")).first()
    expected = plain_targets(sources.source_size.tolist(), [1, 2, 3, 1, 2])
    assert np.allclose(sources.target, expected)
    taken = (table["size"] * table.copies).groupby(table.source.fillna("~")).sum()
    assert (abs(taken - sources.target) <= np.maximum(0.01 * sources.target, 100)).all()
    assert table.copies.max() <= 3
    again = mixing.mix_sources(docs.repartition(3)).agg(F.sum(F.col("size") * F.col("copies"))).first()[0]
    assert again == taken.sum()


def test_repeated_rows_are_taken_one_by_one(spark):
    rows = [(1, "w " * 500, "a")] * 10 + [(2, "v " * 3000, "b")] + [(k, "u " * k, "c") for k in range(3, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).groupBy("row.source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    found = {r.source: r for r in mixed.collect()}
    assert abs(found["a"].taken - found["a"].target) <= 250
    assert abs(found["c"].taken - found["c"].target) <= 1


def test_mix_of_odd_documents(odd_documents, no_documents):
    rows = mixing.mix_sources(odd_documents).collect()
    assert len(rows) == 8 and all(0 <= r.copies <= 3 for r in rows)
    assert mixing.mix_sources(no_documents).count() == 0


def test_longest_rule_decides(spark):
    urls = [
        "https://www.Example.ORG/es/1?x=/en/", "http://example.org/en/12", "http://a.org/", "http://a.org",
        "http://notexample.org/es/1", "http://x.com/de/", "http://x.com:80/de/", "ftp://x.net/a#b", "no scheme", None, "",
        "http://a.example.org/es#/en/1",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [
        (r.host, r.path, r.rule, r.verdict)
        for r in url_rules.judge_urls(pages, jobs.CRAWL_RULES).orderBy("row.page_id").collect()
    ]
    assert found == [
        ("www.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.org", "/", "org/", "allow"),
        ("a.org", "", None, "allow"),
        ("notexample.org", "/es/1", "org/", "allow"),
        ("x.com", "/de/", "com/de/", "block"),
        ("x.com:80", "/de/", None, "allow"),
        ("x.net", "/a", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.example.org", "/es", "org/", "allow"),
    ]
    assert url_rules.judge_urls(pages, []).where("rule is null").count() == len(urls)


def plain_verdict(url, rules):
    """The same decision, one rule after the other."""
    head, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = host.lower()
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    *_, rule, verdict = max(fits, default=(None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_plain_python(spark):
    draw = random.Random(6)
    name = lambda parts, most, by: by.join(draw.choices(parts, k=draw.randint(1, most)))
    # Made-up rules and URLs of few names, so that many rules fit; one URL is very long and rows repeat.
    rules = {(name("abc", 3, "."), "/" + name("xy", 3, "/")): draw.choice(["allow", "block"]) for _ in range(60)}
    rules = [(verdict, *rule) for rule, verdict in rules.items()]
    urls = [f"http://{name('abcA', 4, '.')}/{name('xyz', 5, '/')}{draw.choice(['', '?x/y', '#/x'])}" for _ in range(400)]
    urls += urls[:9] + [None, "", "http://a/x" + "/y" * 200_000]
    pages = spark.createDataFrame([(k, u, "h", "r") for k, u in enumerate(urls)], "row long, url string, host string, rule string")
    judged = url_rules.judge_urls(pages, rules)
    found = {r["row"]["row"]: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found == {k: plain_verdict(url, rules) for k, url in enumerate(urls)}
    assert len({r[2] for r in found.values()}) > 10
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0


def test_digest_collisions_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda key: len(key))
    name = url_rules.publish_rules(spark, [("block", "a.b", "/"), ("allow", "c.d", "/")])
    table = url_rules.RuleTable(url_rules.SparkFiles.getRootDirectory(), name)
    assert [k if k < 0 else table.rule(k) for k in table.find([b"c.d/", b"a.b/", b"e.f/"])] == [b"c.d/", b"a.b/", -1]


def best_by_brute_force(query_ids, queries, ids, vectors, k):
    for query_id, scores in zip(query_ids, queries @ vectors.T):
        partners = sorted((-score, i) for score, i in zip(scores.tolist(), ids.tolist()) if i != query_id)
        yield from ([query_id, i, -score] for score, i in partners[:k])


def test_best_of_block_with_repeated_ids_and_few_or_large_vectors():
    draw = np.random.default_rng(3)
    for size in (1, 10**7, 10**8):
        for candidates in (*range(12), 60) * 20:
            ids, query_ids = draw.integers(0, 12, candidates), draw.integers(0, 12, 30)
            width = int(draw.integers(1, 20))
            vectors, queries = (size * draw.integers(-3, 4, (n, width)) for n in (candidates, 30))
            found = nearest.best_of_block(query_ids, queries, ids, vectors, 5)
            assert found.values.tolist() == [*best_by_brute_force(query_ids, queries, ids, vectors, 5)]


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 24)).round(2)
    vectors[50:120] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [1.0, None] * 12), (1051, [float("nan")] * 24), (1052, [float("inf")] * 24), (None, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    steps = table.where(nearest.usable(F.col("embedding"))).select("vec_id", nearest.whole_steps(F.col("embedding")).alias("embedding"))
    found = nearest.top_products(steps, F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        order = sorted((k for k in range(400) if k != query), key=lambda k: (-scores[k], k))[:5]
        expected |= {(query, rank, k, int(scores[k])) for rank, k in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    few = nearest.top_products(steps.where("vec_id in (0, 1)"), F.col("vec_id") == 0)
    assert [r.id for r in few.collect()] == [1]
    assert nearest.top_products(steps.where("false"), F.col("vec_id") == 0).count() == 0
