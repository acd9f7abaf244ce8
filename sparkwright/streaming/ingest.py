"""Exactly-once ingest of message-log records into a table, with a per-batch
offset audit written beside it.

Each micro-batch:

1. drops copies within the batch (same topic, partition and offset);
2. drops records already stored by earlier batches: the audits name the
   batches whose offset ranges overlap this one's, and only those are read;
3. writes the new records to ``<table>/batch=<id>`` and the audit of those
   records to ``<audit>/batch=<id>``. A committed table folder is never written
   again, since streams may have read it; a missing audit is made from it.

Offsets and batch ids live in the query's checkpoint, so a restart replays an
unfinished batch with the same id and the same records, and the result does
not depend on how records fall into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]
STORED_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key string, value string, batch bigint"
)
AUDIT_SCHEMA = (
    "topic string, partition int, from_offset bigint, until_offset bigint, n_records bigint, batch bigint"
)


def utf8(c: Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(c.cast("string"))


def decode_records(records: DataFrame) -> DataFrame:
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"),
    )


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder + "/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def _exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


@dataclass
class IngestPaths:
    table: str
    audit: str
    checkpoint: str


def ingest_batch(paths: IngestPaths):
    """The ``foreachBatch`` function of the exactly-once ingest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{paths.table}/batch={batch_id}"
        audit_target = f"{paths.audit}/batch={batch_id}"
        if not _committed(spark, target):
            store_new_records(batch, batch_id, paths, target)
        if not _committed(spark, audit_target):
            write_audit(spark, target, audit_target)

    return write


def overlapping_batches(fresh: DataFrame, batch_id: int, audit: str) -> list[int]:
    """Earlier batches that stored offsets within the ranges of ``fresh``. Log
    offsets rise, so only those that redelivered records came from do."""
    spark = fresh.sparkSession
    ranges = fresh.groupBy("topic", "partition").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")
    )
    overlap = (F.col("from_offset") <= F.col("high")) & (F.col("until_offset") > F.col("low"))
    earlier = spark.read.schema(AUDIT_SCHEMA).parquet(audit).where(F.col("batch") < batch_id)
    found = earlier.join(ranges, ["topic", "partition"]).where(overlap)
    return [row["batch"] for row in found.select("batch").distinct().collect()]


def store_new_records(batch: DataFrame, batch_id: int, paths: IngestPaths, target: str) -> None:
    """Write the records of ``batch`` that no earlier batch has stored."""
    spark = batch.sparkSession
    fresh = decode_records(batch).dropDuplicates(RECORD_KEY).persist()
    new = fresh
    if _exists(spark, paths.audit):
        earlier = overlapping_batches(fresh, batch_id, paths.audit)
        if earlier:
            stored = spark.read.schema(STORED_SCHEMA).parquet(paths.table)
            known = stored.where(F.col("batch").isin(earlier)).select(*RECORD_KEY)
            new = fresh.join(known, RECORD_KEY, "left_anti")
    new.write.mode("overwrite").parquet(target)
    fresh.unpersist()


def write_audit(spark: SparkSession, target: str, audit_target: str) -> None:
    """Write the offset ranges and record counts of one stored batch."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(target)
    audit = stored.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("n_records"),
    )
    audit.write.mode("overwrite").parquet(audit_target)


def run_ingest(records: DataFrame, paths: IngestPaths, available_now: bool = True):
    """Start the ingest of a record stream; with ``available_now`` it runs
    until every available record is stored, then stops."""
    writer = (
        records.writeStream.foreachBatch(ingest_batch(paths))
        .option("checkpointLocation", paths.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stored_records(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table (with the batch that stored each record)."""
    return spark.read.schema(STORED_SCHEMA).parquet(table)


def merged_audit(spark: SparkSession, audit: str) -> DataFrame:
    """Per-batch audits merged per (topic, partition) by min, max and sum."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit).groupBy("topic", "partition").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("n_records").alias("n_records"),
    )


def stored_stream(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table read as a stream: each committed batch folder is
    picked up once, so downstream jobs see every record exactly once."""
    return spark.readStream.schema(STORED_SCHEMA).parquet(table)


def offset_gaps(stored: DataFrame) -> DataFrame:
    """Missing offset ranges per (topic, partition) between the smallest and
    largest stored offset: ``gap_from`` (first missing), ``gap_until`` (next
    present offset) and ``n_missing``.

    Gap edges come from two anti-joins (an offset whose successor, or
    predecessor, is not stored), so every record is handled by key; only the
    edges, one pair per gap, are ranked within their partition to pair a
    gap's start with its end."""
    offs = stored.select("topic", "partition", "offset").distinct()
    prv = offs.select("topic", "partition", (F.col("offset") + 1).alias("offset"))
    bounds = offs.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    starts = (
        offs.withColumn("offset", F.col("offset") + 1)
        .join(offs, ["topic", "partition", "offset"], "left_anti")
        .join(bounds, ["topic", "partition"])
        .where(F.col("offset") <= F.col("hi"))
        .select("topic", "partition", F.col("offset").alias("edge"))
    )
    ends = (
        offs.join(prv, ["topic", "partition", "offset"], "left_anti")
        .join(bounds, ["topic", "partition"])
        .where(F.col("offset") > F.col("lo"))
        .select("topic", "partition", F.col("offset").alias("edge"))
    )
    w = Window.partitionBy("topic", "partition").orderBy("edge")
    s = starts.withColumn("i", F.row_number().over(w))
    e = ends.withColumn("i", F.row_number().over(w)).withColumnRenamed("edge", "gap_until")
    return s.join(e, ["topic", "partition", "i"]).select(
        "topic",
        "partition",
        F.col("edge").alias("gap_from"),
        "gap_until",
        (F.col("gap_until") - F.col("edge")).alias("n_missing"),
    )
