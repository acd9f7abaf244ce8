"""Jobs over ``ratings``: one explicit movie rating per row
(``user_id``, ``movie_id``, ``rating`` float, ``ts`` epoch seconds).

The raw table is dirty (repeats, re-ratings, null or off-grid ratings, bad
times) and heavily skewed on ``movie_id``. Aggregations here combine map-side
before their shuffle, so a hot movie costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators import layout, observe, sampling, similarity
from sparkwright.operators.buckets import merge_rows
from sparkwright.session import checkpoint_root, read_table, run_folder
from sparkwright.sources.files import read_delimited, write_text_lines

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating float, ts bigint"
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]

# User whose rows ratings_for_user returns unless another is given.
DEFAULT_USER = 28


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)


# --------------------------------------------------------------------------
# validation


def invalid_reason() -> Column:
    """Why a ratings row is invalid, or null when it is valid.

    Valid: ids present, rating present, within 0.5..5.0 and a multiple of 0.5,
    and ts > 0."""
    rating, ts = F.col("rating"), F.col("ts")
    r2 = rating.cast("double") * 2
    return (
        F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), "missing id")
        .when(rating.isNull(), "null rating")
        .when((rating < 0.5) | (rating > 5.0), "rating out of range")
        .when(r2 != F.floor(r2), "rating off the half-star grid")
        .when(ts.isNull() | (ts <= 0), "bad ts")
    )


def is_valid() -> Column:
    """The validity rule as a conjunction of simple predicates, so the
    comparisons reach the Parquet scan and skip row groups."""
    rating, ts = F.col("rating"), F.col("ts")
    r2 = rating.cast("double") * 2
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & rating.isNotNull()
        & (rating >= 0.5)
        & (rating <= 5.0)
        & (r2 == F.floor(r2))
        & ts.isNotNull()
        & (ts > 0)
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Distinct valid rows (exact repeats collapse; re-ratings are kept)."""
    return raw.where(is_valid()).distinct()


@dataclass
class LoadReport:
    clean_path: str
    quarantine_path: str
    n_read: int
    n_clean: int
    n_repeated: int
    n_quarantined: int


def load_and_validate(raw: DataFrame, folder: str) -> LoadReport:
    """Write the clean ratings and a quarantine of invalid rows with their
    reason under ``folder`` and report the row counts.

    The counts are observed during the two writes rather than by separate
    counting jobs."""
    q_obs = Observation("quarantine")
    c_obs = Observation("clean")
    quarantine_path = f"{folder}/quarantine"
    clean_path = f"{folder}/clean"
    with observe.observing_session(raw) as bound:
        reasoned = bound.withColumn("reason", invalid_reason())
        quarantine = reasoned.observe(
            q_obs,
            F.count(F.lit(1)).alias("n_read"),
            F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
        ).where(F.col("reason").isNotNull())
        quarantine.write.mode("errorifexists").parquet(quarantine_path)
        clean = clean_ratings(bound).observe(c_obs, F.count(F.lit(1)).alias("n_clean"))
        clean.write.mode("errorifexists").parquet(clean_path)

    n_read = int(q_obs.get["n_read"])
    n_quarantined = int(q_obs.get["n_quarantined"])
    n_clean = int(c_obs.get["n_clean"])
    return LoadReport(
        clean_path=clean_path,
        quarantine_path=quarantine_path,
        n_read=n_read,
        n_clean=n_clean,
        n_repeated=n_read - n_quarantined - n_clean,
        n_quarantined=n_quarantined,
    )


def ratings_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings table: valid rows with exact repeats collapsed, written
    (with a quarantine of invalid rows) and read back."""
    load = load_and_validate(_ratings(spark, data_dir), run_folder(spark, "ratings_load"))
    figures = {
        "rows_read": load.n_read,
        "clean_rows": load.n_clean,
        "repeated_rows": load.n_repeated,
        "quarantined_rows": load.n_quarantined,
    }
    layout.report(spark, "ratings-load-report", figures)
    return spark.read.schema(RATING_SCHEMA).parquet(load.clean_path)


DUCK_VALID = """rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
  AND rating::DOUBLE * 2 = floor(rating::DOUBLE * 2) AND ts > 0
  AND user_id IS NOT NULL AND movie_id IS NOT NULL"""
DUCK_CLEAN = f"(SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings WHERE {DUCK_VALID})"

RATINGS_LOAD_VALIDATE_SQL = f"SELECT * FROM {DUCK_CLEAN}"


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with exact repeated rows removed (null equals null)."""
    return _ratings(spark, data_dir).distinct()


DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"


# --------------------------------------------------------------------------
# aggregates


def ratings_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, rated-row count, largest rating and largest ts."""
    return _ratings(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.max("rating").alias("max_rating"),
        F.max("ts").alias("max_ts"),
    )


RATINGS_GLOBAL_STATS_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated,
       max(rating) AS max_rating, max(ts) AS max_ts FROM ratings
"""


def latest_rating_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row with the greatest ts (ties: smallest user, smallest movie,
    greatest rating with null last). A distributed top-1, not a sort."""
    return (
        _ratings(spark, data_dir)
        .orderBy(
            F.col("ts").desc(),
            F.col("user_id").asc(),
            F.col("movie_id").asc(),
            F.col("rating").desc_nulls_last(),
        )
        .limit(1)
    )


LATEST_RATING_ROW_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
ORDER BY ts DESC, user_id, movie_id, rating DESC NULLS LAST LIMIT 1
"""


def top_movies_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most rows (ties by movie id), ranked.

    Counting combines map-side; the cut is a distributed top-k (each task
    keeps its best ``k``), and only those ``k`` rows are ranked."""
    counts = _ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = [F.col("n").desc(), F.col("movie_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "movie_id", "n"
    ).orderBy("rank")


TOP_MOVIES_BY_COUNT_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, movie_id))::INTEGER AS rank,
       movie_id, count(*)::BIGINT AS n
FROM ratings GROUP BY movie_id ORDER BY n DESC, movie_id LIMIT 10
"""


def ratings_for_user(
    spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER
) -> DataFrame:
    """Every row of one user, unchanged (the filter reaches the Parquet scan)."""
    return _ratings(spark, data_dir).where(F.col("user_id") == F.lit(user_id))


RATINGS_FOR_USER_SQL = f"SELECT * FROM ratings WHERE user_id = {DEFAULT_USER}"


def user_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted movie id of each of their rows, repeats kept.

    Rows are first counted per (user, movie) map-side, so the shuffle carries
    one row per distinct pair; the list is expanded from those counts."""
    pairs = _ratings(spark, data_dir).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("k")
    )
    grouped = pairs.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("movie_id", "k"))).alias("runs")
    )
    return grouped.select(
        "user_id",
        F.flatten(
            F.transform("runs", lambda r: F.array_repeat(r["movie_id"], r["k"].cast("int")))
        ).alias("movie_ids"),
    )


USER_RATED_MOVIES_SQL = """
SELECT user_id, list_sort(list(movie_id)) AS movie_ids FROM ratings GROUP BY user_id
"""


def movie_rating_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, the sum and count of non-null ratings, checkpointed to the
    session's checkpoint folder so later steps reuse it without recomputing."""
    sums = _ratings(spark, data_dir).groupBy("movie_id").agg(
        F.coalesce(F.sum(F.col("rating").cast("double")), F.lit(0.0)).alias("rating_sum"),
        F.count("rating").alias("n"),
    )
    checkpoint_root(spark)
    return layout.cut_lineage(sums)


MOVIE_RATING_SUMS_SQL = """
SELECT movie_id, coalesce(sum(rating::DOUBLE), 0)::DOUBLE AS rating_sum,
       count(rating)::BIGINT AS n FROM ratings GROUP BY movie_id
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie over clean rows: ratings, distinct raters, mean and sample
    standard deviation (null for a single rating)."""
    clean = clean_ratings(_ratings(spark, data_dir))
    return clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.stddev_samp(F.col("rating").cast("double")).alias("stddev_rating"),
    )


MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
       avg(rating::DOUBLE) AS mean_rating,
       CASE WHEN count(*) > 1 THEN stddev_samp(rating::DOUBLE) END AS stddev_rating
FROM {DUCK_CLEAN} GROUP BY movie_id
"""


def observed_rating_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the ratings to a table and report, from the same scan, the rows
    written and the total of their non-null ratings."""
    totals = observe.copy_with_totals(
        _ratings(spark, data_dir), "rating", run_folder(spark, "ratings_copy")
    )
    return spark.createDataFrame(
        [(totals.n_rows, totals.total)], "n_rows bigint, rating_total double"
    )


OBSERVED_RATING_TOTAL_SQL = """
SELECT count(*)::BIGINT AS n_rows, sum(rating::DOUBLE) AS rating_total FROM ratings
"""


# --------------------------------------------------------------------------
# latest-rating upsert


LATEST_SCHEMA = (
    "user_id bigint, movie_id bigint, rating float, ts bigint, versions array<struct<ts: bigint, rating: float>>"
)


def latest_per_key(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie) with its newest rating (ties: the greatest) and
    all its distinct ``versions``."""
    versions = ratings.groupBy("user_id", "movie_id").agg(F.collect_set(F.struct("ts", "rating")).alias("versions"))
    newest = F.array_max("versions")
    return versions.select("user_id", "movie_id", newest["rating"].alias("rating"), newest["ts"].alias("ts"), "versions")


def merge_latest(store_folder: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of ratings into the table at ``store_folder``, which has
    one row per (user, movie).

    Merging the same rows twice, in another order or in other batches gives the
    same table. A merge reads and writes only the buckets of users it has new
    ratings of. Returns the latest rating per (user, movie) and the number of
    distinct ones."""
    table = merge_rows(
        store_folder,
        batch.select(*RATING_COLUMNS).where(is_valid()),
        ["user_id"],
        LATEST_SCHEMA,
        latest_per_key,
        lambda rows: rows.select("user_id", "movie_id", F.inline("versions")).select(*RATING_COLUMNS),
    )
    return table.select("user_id", "movie_id", "rating", "ts", F.size("versions").cast("long").alias("n_versions"))


def ratings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all ratings into a fresh keyed store and return its latest view."""
    return merge_latest(run_folder(spark, "ratings_latest"), _ratings(spark, data_dir))


RATINGS_LATEST_UPSERT_SQL = f"""
SELECT user_id, movie_id,
       arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*)::BIGINT AS n_versions
FROM {DUCK_CLEAN} GROUP BY user_id, movie_id
"""


def account_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with its rating activity: movies rated, mean of the latest
    rating of each, and the time of the last one.

    Ratings are summed up per user before the join, so an account meets one
    row whatever its number of ratings."""
    activity = ratings_latest_upsert(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.max("ts").alias("last_ts"),
    )
    accounts = read_table(spark, data_dir, "user_accounts").select("user_id", "user_name")
    return accounts.join(activity, "user_id", "left").select(
        "user_id", "user_name", F.coalesce("n_movies", F.lit(0)).alias("n_movies"), "mean_rating", "last_ts"
    )


ACCOUNT_RATING_PROFILE_SQL = f"""
SELECT a.user_id, any_value(a.user_name) AS user_name, count(r.movie_id)::BIGINT AS n_movies,
       avg(r.rating::DOUBLE) AS mean_rating, max(r.ts) AS last_ts
FROM user_accounts a LEFT JOIN ({RATINGS_LATEST_UPSERT_SQL}) r USING (user_id) GROUP BY a.user_id
"""


def related_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies whose raters overlap most with each movie's own."""
    raters = clean_ratings(_ratings(spark, data_dir)).select("movie_id", "user_id").distinct()
    found = similarity.top_overlaps(raters, "movie_id", "user_id", k)
    return found.withColumnRenamed("other", "related_movie_id")


RELATED_MOVIES_SQL = f"""
WITH r AS (SELECT DISTINCT movie_id, user_id FROM {DUCK_CLEAN}),
n AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS related_movie_id, count(*)::BIGINT AS n_shared
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
o AS (SELECT p.*, n_shared / (x.n + y.n - n_shared)::DOUBLE AS overlap
      FROM p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = related_movie_id)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id
         ORDER BY overlap DESC, n_shared DESC, related_movie_id))::INTEGER AS rank,
       related_movie_id, n_shared, overlap
FROM o QUALIFY rank <= 10
"""


# --------------------------------------------------------------------------
# sampling and layout


def ratings_sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row kept independently with probability 0.4 (seed 1)."""
    return sampling.bernoulli_sample(_ratings(spark, data_dir), 0.4, 1)


def ratings_sample_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample with replacement at fraction 0.4 (seed 1)."""
    return sampling.poisson_sample(_ratings(spark, data_dir), 0.4, 1)


def ratings_random_split(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Every row tagged ``train`` (80%) or ``test`` (20%) at random."""
    return sampling.label_random_split(
        _ratings(spark, data_dir), {"train": 0.8, "test": 0.2}, seed
    )


def compact_ratings_files(
    spark: SparkSession, data_dir: str, max_files: int = 3
) -> DataFrame:
    """The ratings rewritten into at most ``max_files`` files, no shuffle."""
    return layout.compact_files(
        _ratings(spark, data_dir), max_files, run_folder(spark, "ratings_compact")
    )


def rebalance_ratings(
    spark: SparkSession, data_dir: str, num_files: int = 8
) -> DataFrame:
    """The ratings rewritten into ``num_files`` near-equal files, whatever the
    movie skew."""
    return layout.rebalance_files(
        _ratings(spark, data_dir), num_files, run_folder(spark, "ratings_rebalance")
    )


def doubled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of ratings on a ten-point scale."""
    points = pc.multiply(pc.cast(batch.column("rating"), pa.float64()), 2.0)
    columns = [batch.column("user_id"), batch.column("movie_id"), points, batch.column("ts")]
    return pa.RecordBatch.from_arrays(columns, names=["user_id", "movie_id", "points", "ts"])


def ratings_batch_map(
    spark: SparkSession, data_dir: str, function: Callable[[pa.RecordBatch], pa.RecordBatch] = doubled
) -> DataFrame:
    """The ratings mapped by ``function``, which is called once per batch of
    rows and returns any number of rows with ``user_id``, ``movie_id``,
    ``points`` and ``ts``."""
    ratings = _ratings(spark, data_dir)
    schema = "user_id bigint, movie_id bigint, points double, ts bigint"
    return layout.map_partitions(ratings, lambda batches: map(function, batches), schema)


RATINGS_BATCH_MAP_SQL = "SELECT user_id, movie_id, CAST(rating AS DOUBLE) * 2 AS points, ts FROM ratings"


def half_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings in whole half-stars, a batch at a time."""
    for batch in batches:
        stars = pc.multiply(pc.cast(batch.column("rating"), pa.float64()), 2.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("user_id"), batch.column("movie_id"), pc.cast(pc.floor(stars), pa.int32())],
            names=["user_id", "movie_id", "half_stars"],
        )


def ratings_half_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating counted in half-stars, by a function that is applied to
    whole batches of rows."""
    ratings = _ratings(spark, data_dir).select("user_id", "movie_id", "rating")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ratings.schema.fields[:2])
    return layout.map_partitions(ratings, half_stars, f"{kinds}, half_stars int")


RATINGS_HALF_STARS_SQL = """
SELECT user_id, movie_id, CAST(floor(CAST(rating AS DOUBLE) * 2) AS INTEGER) AS half_stars FROM ratings
"""

SAME_RATINGS_SQL = "SELECT user_id, movie_id, rating, ts FROM ratings"


def ratings_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``user::movie::rating::ts`` lines (null rating as an empty field)
    and read them back fail-fast with the declared schema."""
    folder = run_folder(spark, "ratings_text")
    lines = _ratings(spark, data_dir).select(
        F.concat_ws(
            "::",
            F.col("user_id").cast("string"),
            F.col("movie_id").cast("string"),
            F.coalesce(F.col("rating").cast("string"), F.lit("")),
            F.col("ts").cast("string"),
        ).alias("line")
    )
    write_text_lines(lines, "line", folder)
    return read_delimited(spark, folder, RATING_SCHEMA, "::")
