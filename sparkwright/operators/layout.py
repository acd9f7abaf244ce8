"""Table layout jobs: fewer files, evenly spread files, routed shards and
lineage cuts.

All of them are plain DataFrame writes; Spark's own shuffle (or its absence,
for ``coalesce``) does the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under ``spark.checkpoint.dir``.

    Later steps read the stored rows, so a lost executor costs no more than
    its own tasks, and Spark knows the table's size: small tables are
    broadcast under the session's threshold, and joins of larger ones can be
    split where a key is hot."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def report(spark: SparkSession, name: str, figures: dict[str, float]) -> DataFrame:
    """Figures of a run as a stored table of ``figure`` and ``value``, in a
    fresh folder beside the run's other tables."""
    rows = [(figure, float(value)) for figure, value in figures.items()]
    return stored(spark.createDataFrame(rows, "figure string, value double").coalesce(1), name)


def compact_files(df: DataFrame, max_files: int, folder: str) -> DataFrame:
    """Rewrite ``df`` into at most ``max_files`` Parquet files without a
    shuffle (partitions are merged where they are). Returns the written table."""
    df.coalesce(max_files).write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def rebalance_files(df: DataFrame, num_files: int, folder: str) -> DataFrame:
    """Rewrite ``df`` into ``num_files`` files of near-equal row counts.

    Round-robin repartitioning ignores every key, so a hot key cannot make one
    file larger than the others. Returns the written table."""
    df.repartition(num_files).write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def threshold_shard(key: Column, num_shards: int) -> Column:
    """Shard rule: an integer key greater than 1 goes to the last shard, any
    other key (null included) to shard 0."""
    return F.when(key > 1, F.lit(num_shards - 1)).otherwise(F.lit(0)).cast("int")


def write_sharded(df: DataFrame, shard: Column, folder: str) -> DataFrame:
    """Write ``df`` partitioned on disk by ``shard`` (one folder per shard).

    The rebalance hint gathers each shard's rows, and adaptive execution cuts
    a large shard into as many writers as its size calls for. Returns the
    written table with its ``shard`` column."""
    staged = df.withColumn("shard", shard).hint("rebalance", "shard")
    staged.write.mode("errorifexists").partitionBy("shard").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def shard_profile(sharded: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Row count and largest key of each shard 0..num_shards-1, empty shards
    included."""
    spark = sharded.sparkSession
    all_shards = spark.range(num_shards).select(F.col("id").cast("int").alias("shard"))
    stats = sharded.groupBy(F.col("shard").cast("int").alias("shard")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(key).alias(f"max_{key}")
    )
    return (
        all_shards.join(stats, "shard", "left")
        .select(
            "shard",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.col(f"max_{key}"),
        )
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the session's reliable checkpoint folder, so
    later steps read the stored result instead of recomputing its inputs."""
    return df.checkpoint(eager=True)


def tag_partition(df: DataFrame, name_col: str, keep: Column | None = None) -> DataFrame:
    """Rows (optionally only those matching ``keep``) with ``tagged`` =
    ``[<partition>]<name>``, the in-memory partition each row sits in."""
    rows = df.where(keep) if keep is not None else df
    return rows.withColumn(
        "tagged", F.format_string("[%d]%s", F.spark_partition_id(), F.col(name_col))
    )


def map_partitions(df: DataFrame, fn, schema: str) -> DataFrame:
    """Apply a user function to whole partitions as Arrow record batches
    (``fn`` takes and yields ``pyarrow.RecordBatch``); Python sees batches,
    never single rows."""
    return df.mapInArrow(fn, schema)
