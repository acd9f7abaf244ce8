"""Text operators: word counts, per-group top-k, term counting, TF-IDF and
vocabularies, all as DataFrame plans.

Counting always aggregates partially before the shuffle (Spark's map-side
combine), so a hot word costs one partial row per task, not one row per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.arrays import explode_value_counts
from sparkwright.functions.text import hashed_bucket, space_tokens
from sparkwright.operators.layout import stored


def word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of every space-separated token, most frequent first, ties
    by word in code-point order. Columns ``word``, ``n``."""
    words = lines.select(F.explode(space_tokens(value_col)).alias("word"))
    return (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("word").asc())
    )


def grouped_word_counts(
    lines: DataFrame, group_cols: list[str], value_col: str = "value"
) -> DataFrame:
    """Word counts per group (``group_cols`` + ``word``, ``n``), unordered."""
    words = lines.select(
        *group_cols, F.explode(space_tokens(value_col)).alias("word")
    )
    return words.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("n"))


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based,
    gap-free rank.

    ``row_number() <= k`` is planned with a partial per-partition group limit
    before the shuffle, so a hot group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(
        F.col(rank_name) <= k
    )


def row_term_counts(
    rows: DataFrame,
    terms: Column,
    keep: list[str],
    term_name: str = "term",
    count_name: str = "count",
) -> DataFrame:
    """Per row and distinct term, the term's count in that row (no shuffle)."""
    staged = rows.select(*keep, terms.alias("__terms"))
    return explode_value_counts(staged, "__terms", keep, term_name, count_name)


def hashed_term_frequencies(
    rows: DataFrame, terms: Column, keep: list[str], num_buckets: int
) -> DataFrame:
    """Per row and non-empty hash bucket, the number of the row's terms in it
    (``tf`` as double); colliding terms add up."""
    buckets = F.transform(terms, lambda t: hashed_bucket(t, num_buckets))
    counted = row_term_counts(rows, buckets, keep, "bucket", "tf")
    return counted.select(
        *keep, F.col("bucket").cast("int"), F.col("tf").cast("double")
    )


def tf_idf(rows: DataFrame, terms: Column, keep: list[str]) -> DataFrame:
    """``tf * ln((N + 1) / (df + 1))`` per row and distinct term.

    ``N`` counts every input row (rows without terms included); ``df`` is the
    number of rows containing the term. The document frequencies are joined
    back on the term from a stored table: Spark broadcasts it when the
    vocabulary is small, and otherwise can split a hot term over several tasks,
    which it can't when an aggregation feeds the join directly.
    """
    counted = row_term_counts(rows, terms, keep, "term", "tf")
    present = rows.select(F.explode(F.array_distinct(terms)).alias("term"))
    doc_freq = stored(
        present.groupBy("term").agg(F.count(F.lit(1)).alias("__df")), "document-frequencies"
    )
    n_rows = rows.select(F.count(F.lit(1))).scalar()
    return counted.join(doc_freq, "term").select(
        *keep,
        "term",
        "tf",
        (F.col("tf") * F.ln((n_rows + 1) / (F.col("__df") + 1))).alias("tf_idf"),
    )


def learn_vocabulary(
    term_counts: DataFrame, vocab_size: int, min_df: int
) -> DataFrame:
    """The ``vocab_size`` most frequent terms found in at least ``min_df`` rows.

    ``term_counts`` has one row per (row, term) with ``count``. Ranking is by
    total occurrences, then term, so the cut is deterministic. Returns
    ``term_index``, ``term`` (at most ``vocab_size`` rows).
    """
    stats = term_counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("count").alias("total")
    )
    top = (
        stats.where(F.col("df") >= min_df)
        .orderBy(F.col("total").desc(), F.col("term").asc())
        .limit(vocab_size)
    )
    w = Window.orderBy(F.col("total").desc(), F.col("term").asc())
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_index"), "term"
    )


def count_listed_terms(
    spark, rows: DataFrame, terms: Column, keep: list[str], vocabulary: list[tuple[int, str]]
) -> DataFrame:
    """Per row and listed term present in it: ``term_index``, ``term`` and
    ``count``. Each row's terms are first cut to the listed ones, so only
    those are counted; the (index, term) list is a small broadcast side."""
    listed = [t for _, t in vocabulary]
    kept = F.filter(terms, lambda t: t.isin(*listed)) if listed else F.array().cast("array<string>")
    counted = row_term_counts(rows, kept, keep)
    listed_frame = spark.createDataFrame(
        [(int(i), t) for i, t in vocabulary], "term_index int, term string"
    )
    return counted.join(F.broadcast(listed_frame), "term").select(
        *keep, "term_index", "term", "count"
    )
