"""Ratings jobs against DuckDB, plus the laws of the random and layout jobs."""

from __future__ import annotations

import glob
import math
import os

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from sparkwright.operators import store
from sparkwright.plans import ratings
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (ratings.ratings_load_validate, ratings.RATINGS_LOAD_VALIDATE_SQL, False),
    (ratings.distinct_ratings, ratings.DISTINCT_RATINGS_SQL, False),
    (ratings.ratings_global_stats, ratings.RATINGS_GLOBAL_STATS_SQL, False),
    (ratings.latest_rating_row, ratings.LATEST_RATING_ROW_SQL, False),
    (ratings.top_movies_by_count, ratings.TOP_MOVIES_BY_COUNT_SQL, True),
    (ratings.ratings_for_user, ratings.RATINGS_FOR_USER_SQL, False),
    (ratings.user_rated_movies, ratings.USER_RATED_MOVIES_SQL, False),
    (ratings.movie_rating_sums, ratings.MOVIE_RATING_SUMS_SQL, False),
    (ratings.movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL, False),
    (ratings.observed_rating_total, ratings.OBSERVED_RATING_TOTAL_SQL, False),
    (ratings.ratings_latest_upsert, ratings.RATINGS_LATEST_UPSERT_SQL, False),
    (ratings.compact_ratings_files, ratings.SAME_RATINGS_SQL, False),
    (ratings.rebalance_ratings, ratings.SAME_RATINGS_SQL, False),
    (ratings.ratings_text_roundtrip, ratings.SAME_RATINGS_SQL, False),
    (ratings.account_rating_profile, ratings.ACCOUNT_RATING_PROFILE_SQL, False),
    (ratings.related_movies, ratings.RELATED_MOVIES_SQL, False),
    (ratings.ratings_batch_map, ratings.RATINGS_BATCH_MAP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", None))
def test_ratings_jobs_match_sql(spark, sf_dir, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES[:11] + ORACLE_CASES[14:], ids=lambda x: getattr(x, "__name__", None))
def test_ratings_jobs_on_odd_rows(spark, data_root, job, sql, ordered):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


def _ratings(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/ratings.parquet")


def test_validation_reports_and_quarantines(spark, sf_dir, scratch):
    raw = _ratings(spark, sf_dir)
    report = ratings.load_and_validate(raw, os.path.join(scratch, "load"))
    assert report.n_read == raw.count()
    q = spark.read.parquet(report.quarantine_path)
    assert q.count() == report.n_quarantined > 0
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {
        "null rating", "rating out of range", "rating off the half-star grid", "bad ts", "missing id"
    }
    assert report.n_read == report.n_clean + report.n_repeated + report.n_quarantined


def test_upsert_is_idempotent_and_order_free(spark, sf_dir, scratch):
    raw = _ratings(spark, sf_dir)
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    one = os.path.join(scratch, "one")
    two = os.path.join(scratch, "two")
    full = ratings.merge_latest(one, raw)
    ratings.merge_latest(two, b)
    ratings.merge_latest(two, a)
    again = ratings.merge_latest(two, a)
    key = ["user_id", "movie_id"]
    assert full.exceptAll(again).count() == 0
    assert again.exceptAll(full).count() == 0
    assert full.count() == full.select(*key).distinct().count()
    # The third merge brought nothing new and wrote no rows.
    assert len(glob.glob(f"{two}/rows-*")) == len(store.finished_snapshots(spark, two)) == 2


def test_samples_and_split_laws(spark, sf_dir):
    raw = _ratings(spark, sf_dir)
    n = raw.count()
    s = ratings.ratings_sample_fraction(spark, sf_dir)
    k = s.count()
    assert abs(k - 0.4 * n) <= 4 * math.sqrt(0.24 * n)
    assert s.exceptAll(raw).count() == 0
    assert ratings.ratings_sample_fraction(spark, sf_dir).exceptAll(s).count() == 0
    per_movie = raw.groupBy("movie_id").count().where("count >= 1000")
    kept = s.groupBy("movie_id").agg(F.count(F.lit(1)).alias("k"))
    for row in per_movie.join(kept, "movie_id").collect():
        assert 0.35 <= row["k"] / row["count"] <= 0.45
    r = ratings.ratings_sample_replace(spark, sf_dir)
    assert abs(r.count() - 0.4 * n) <= 4 * math.sqrt(0.4 * n)
    assert r.join(raw.distinct(), ["user_id", "movie_id", "ts"], "left_anti").count() == 0
    split = ratings.ratings_random_split(spark, sf_dir)
    assert split.drop("split").exceptAll(raw).count() == 0
    assert raw.exceptAll(split.drop("split")).count() == 0
    test_share = split.where("split = 'test'").count() / n
    assert abs(test_share - 0.2) <= 4 * math.sqrt(0.16 / n)


def test_layout_file_counts(spark, sf_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        compacted = ratings.compact_ratings_files(spark, sf_dir, 3)
        rebalanced = ratings.rebalance_ratings(spark, sf_dir, 5)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    folder = compacted.inputFiles()
    assert 1 <= len(folder) <= 3
    counts = [spark.read.parquet(f).count() for f in rebalanced.inputFiles()]
    assert len(counts) == 5
    mean = sum(counts) / len(counts)
    assert all(0.8 * mean <= c <= 1.2 * mean for c in counts)


def test_text_roundtrip_fails_on_bad_line(spark, scratch):
    folder = os.path.join(scratch, "bad")
    os.makedirs(folder)
    # Made-up lines for the test: the second has only three fields.
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("1::2::3.5::100\n1::2::100\n")
    from sparkwright.sources.files import read_delimited

    with pytest.raises(Exception):
        read_delimited(spark, folder, ratings.RATING_SCHEMA, "::").collect()
    assert glob.glob(os.path.join(folder, "*.txt"))


def test_partition_helpers(spark):
    import pyarrow.compute as pc

    from sparkwright.operators.layout import map_partitions, tag_partition

    df = spark.createDataFrame([(i, f"n{i}") for i in range(20)], "id long, name string").repartition(4)
    tagged = tag_partition(df, "name", F.col("id") % 2 == 0).collect()
    assert len(tagged) == 10
    assert all(r["tagged"].startswith("[") and r["tagged"].endswith(r["name"]) for r in tagged)

    def doubled(batches):
        for b in batches:
            yield b.set_column(0, "id", pc.multiply(b.column(0), 2))

    out = map_partitions(df, doubled, "id long, name string")
    assert sorted(r["id"] for r in out.collect()) == [2 * i for i in range(20)]


def test_batch_function_may_return_any_number_of_rows(spark, sf_dir):
    def good_ones(batch):
        doubled = ratings.doubled(batch)
        return doubled.filter(pc.greater_equal(doubled.column("points"), 9.0))

    good = _ratings(spark, sf_dir).where("rating >= 4.5").count()
    assert ratings.ratings_batch_map(spark, sf_dir, good_ones).count() == good > 0
