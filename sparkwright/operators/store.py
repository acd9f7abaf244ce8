"""A keyed table kept as immutable snapshots on a shared file system.

Each write adds a snapshot folder (``snapshot-000001``, ...) and never rewrites
a finished one, so a failed or retried write leaves the earlier ones intact. A
snapshot holds the complete table (``read_latest``) or the rows that changed
(``read_newest_rows``). Changes are merged into one folder every now and then,
so readers never meet more than ``MERGE_EVERY`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "snapshot-"
#: Snapshots of changed rows after which they are merged.
MERGE_EVERY = 16


def file_system(spark: SparkSession, folder: str):
    """The file system that holds ``folder``, and its path there."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def finished_snapshots(
    spark: SparkSession, folder: str, include_unfinished: bool = False
) -> list[int]:
    """Snapshot numbers under ``folder`` whose write completed (or all of
    them, with ``include_unfinished``)."""
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        return []
    numbers = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS"
            )
            if include_unfinished or fs.exists(marker):
                numbers.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(numbers)


def snapshot_path(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/{SNAPSHOT_PREFIX}{number:06d}"


def read_latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest finished snapshot, or an empty table of ``schema``."""
    numbers = finished_snapshots(spark, folder)
    if not numbers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(folder, numbers[-1]))


def read_newest_rows(
    spark: SparkSession, folder: str, schema: str, keys: list[str]
) -> DataFrame:
    """Each key's row from the newest finished snapshot that holds the key, or
    an empty table of ``schema``."""
    merged = finished_snapshots(spark, merged_folder(folder))[-1:]
    later = [n for n in finished_snapshots(spark, folder) if not merged or n > merged[0]]
    paths = [snapshot_path(merged_folder(folder), n) for n in merged] + [snapshot_path(folder, n) for n in later]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    number = F.regexp_extract("_metadata.file_path", SNAPSHOT_PREFIX + r"(\d+)/[^/]*$", 1)
    newest = F.max_by(F.struct(*rows.columns), number.cast("long"))
    return rows.groupBy(*keys).agg(newest.alias("row")).select("row.*")


def merged_folder(folder: str) -> str:
    """Where the merged rows of a table of changes lie."""
    return f"{folder.rstrip('/')}/merged"


def merge_changes(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> None:
    """Merge the newest rows into one snapshot, numbered like the last one it
    covers, once ``MERGE_EVERY`` snapshots of changes have come together."""
    merged = finished_snapshots(spark, merged_folder(folder))[-1:]
    later = [n for n in finished_snapshots(spark, folder) if not merged or n > merged[0]]
    if len(later) >= MERGE_EVERY:
        write_numbered(read_newest_rows(spark, folder, schema, keys), merged_folder(folder), later[-1])


def write_numbered(df: DataFrame, folder: str, number: int) -> str:
    """Write ``df`` as snapshot ``number`` unless that snapshot is already
    committed; an unfinished folder of the same number is this writer's own
    failed attempt and is rewritten. Used by streaming batch writers, whose
    batch ids are replayed after a restart."""
    spark = df.sparkSession
    target = snapshot_path(folder, number)
    if number in finished_snapshots(spark, folder):
        return target
    df.write.mode("overwrite").parquet(target)
    return target
