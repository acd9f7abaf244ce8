"""Spelling variants: words of a corpus that one edit turns into a much more
frequent word.

Only words that share a rare bigram at nearly the same place are compared. A
word's prefix is its three rarest bigrams and every other one as rare as the
third; its pivots are the two rarest of them that share no character. One edit
breaks at most one of the pivots and moves the other by one place at most. So
of two words one edit apart, the one whose prefix ends with the rarer bigram
has a pivot in the other's prefix, and looking up every word's pivots among
the prefixes finds every such pair. Each candidate's edit distance is then
checked.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.layout import stored

#: What separates words. Two letters make at most 8,100 bigrams.
NO_LETTERS = "[^a-zÀ-ÿ]+"
#: Bigrams of which at least two share no character.
PREFIX_GRAMS = 3
#: How far a bigram moves, and how much longer the other word is, by one edit.
SHIFTS = [(0, 0), (0, 1), (1, 1), (0, -1), (-1, -1)]
#: Words with one bigram at one place that a single task looks up.
KEY_WORDS = 2000


def count_words(
    docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of the texts: a run of the letters
    A-Z, a-z and U+00C0 to U+00FF, of which only A-Z are lower-cased.

    Words of fewer than ``min_length`` letters or ``min_count`` occurrences are
    left out. Null and empty texts have no words."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.col(text_col), upper, upper.lower())
    words = docs.select(F.explode(F.split(lowered, NO_LETTERS)).alias("word"))
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def rarest_apart(places: list[int], costs: list[int], wanted: int = 2) -> list[int]:
    """The ``wanted`` bigrams of least total cost that share no character.

    ``places`` are ascending. Row ``i`` holds the best choice of every size
    among the first ``i`` bigrams: the last of them is left out, or joins the
    best choice among those that end before it."""
    best = [[(0, [])] + [None] * wanted]
    for i, place in enumerate(places):
        before = next(k for k in range(i, -1, -1) if k == 0 or places[k - 1] < place - 1)
        row = list(best[i])
        for size in range(1, wanted + 1):
            earlier = best[before][size - 1]
            if earlier and (row[size] is None or earlier[0] + costs[i] < row[size][0]):
                row[size] = (earlier[0] + costs[i], [*earlier[1], place])
        best.append(row)
    return best[-1][wanted][1]


def prefix_and_pivots(word: str, rank: dict[str, int]) -> tuple[list[int], list[int]]:
    """Places of a word's rarest bigrams, and of its pivots among them."""
    ranks = [rank[word[k : k + 2]] for k in range(len(word) - 1)]
    last = sorted(ranks)[PREFIX_GRAMS - 1]
    prefix = [k for k, r in enumerate(ranks) if r <= last]
    return prefix, rarest_apart(prefix, [ranks[k] for k in prefix])


def bigram_keys(word: Column, rank: dict[str, int]) -> Column:
    """Per word: ``prefix`` and ``pivots``, the ``gram`` and ``place`` of each,
    and its ``letters`` as a set of 64 bits."""
    spots = "array<struct<gram: string, place: int>>"

    @F.arrow_udf(f"struct<prefix: {spots}, pivots: {spots}, letters: long>")
    def keys(words: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("gram", pa.string()), ("place", pa.int32())]))
        found, letters = ([], []), []
        for text in words.to_pylist():
            for places, rows in zip(prefix_and_pivots(text, rank), found):
                rows.append([(text[k : k + 2], k) for k in places])
            letters.append(sum({1 << ord(c) % 63 for c in text}))
        return pa.StructArray.from_arrays(
            [*(pa.array(rows, kind) for rows in found), pa.array(letters, pa.int64())],
            ["prefix", "pivots", "letters"],
        )

    return keys(word)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of words that differ by exactly one inserted,
    deleted or replaced letter, in both directions.

    ``words``: a stored table of distinct words of at least four letters, as
    ``count_words`` gives them."""
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(starts, lambda k: F.substring("word", k, F.lit(2)))).alias("gram"))
    # One row per pair of letters.
    counts = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    rank = {row["gram"]: k for k, row in enumerate(counts)}
    keyed = stored(
        words.select("word", F.length("word").alias("length"), bigram_keys(F.col("word"), rank).alias("keys")),
        "bigram-keys",
    )
    key = ["gram", "place", "length"]
    prefixes = keyed.select("word", "length", "keys.letters", F.inline("keys.prefix"))
    # Many words can share a bigram at one place; tasks of their own look up parts of them.
    shared = stored(
        prefixes.groupBy(*key)
        .count()
        .where(F.col("count") > KEY_WORDS)
        .select(*key, F.ceil(F.col("count") / KEY_WORDS).cast("int").alias("parts")),
        "shared-bigrams",
    )
    parts = F.coalesce("parts", F.lit(1))
    held = prefixes.join(shared, key, "left").withColumn("part", F.pmod(F.hash("word"), parts))
    shifts = F.array(*(F.struct(F.lit(p).alias("by"), F.lit(n).alias("longer")) for p, n in SHIFTS))
    sought = (
        keyed.select("word", "length", "keys.letters", F.inline("keys.pivots"))
        .select("*", F.inline(shifts))
        .withColumn("place", F.col("place") + F.col("by"))
        .withColumn("length", F.col("length") + F.col("longer"))
        .join(shared, key, "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    )
    # One edit takes one letter away and brings one in at most.
    alike = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    same_key = reduce(and_, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*key, "part"]))
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    found = sought.alias("a").join(held.alias("b"), same_key & alike & one_edit)
    ways = [F.struct(F.col(x).alias("word"), F.col(y).alias("near")) for x, y in (("a.word", "b.word"), ("b.word", "a.word"))]
    return found.select(F.inline(F.array(*ways))).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.

    Every pass doubles the steps taken. Counts multiply along a chain of forms,
    so chains are short and have no circles."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        stepped = stored(
            roots.join(onward, F.col("root") == F.col("at"), "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        if stepped.where("moved").isEmpty():
            return stepped.select("word", "root")
        roots = stepped.select("word", "root")


def spelling_variants(counts: DataFrame, ratio: float = 5.0) -> DataFrame:
    """The form that each word is a variant of.

    ``counts``: ``word`` and ``n``, as ``count_words`` gives them. Returns each
    word with its number of near words ``n_near``; its ``form``, the near word
    with the largest count (of equal ones the first in code point order), and
    that count ``form_n`` if it is at least ``ratio`` times the word's own; and
    ``root``, the last form reached from one to the next, or the word itself."""
    words = stored(counts.select("word", "n"), "word-counts")
    near = near_words(words).join(
        words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"
    )
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"),
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = follow(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
