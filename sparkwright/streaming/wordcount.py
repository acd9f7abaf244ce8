"""Streaming word counts: tumbling and sliding windows of record time,
running totals, per-window top words, keyed running state and per-file
batches.

Windowed and running counts are stateful streaming aggregations kept in the
query's checkpointed state store. Every batch writes a numbered snapshot (a
replayed batch id rewrites nothing that is already committed): the windowed and
keyed jobs only the rows that the batch changed, of which readers take the
newest per key, and the running totals the complete result. Late
records are never dropped: no watermark is set, so the state keeps every
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright.functions.text import space_tokens
from sparkwright.operators import store


def words_of(records: DataFrame, topic: str = "wordfeed") -> DataFrame:
    """One row per word (space-split, empty tokens dropped) of the records of
    ``topic`` with a value, with the record's ``timestamp``."""
    return records.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        "timestamp", F.explode(space_tokens("value")).alias("word")
    )


def run_to_snapshots(
    aggregated: DataFrame,
    folder: str,
    checkpoint: str,
    output_mode: str = "complete",
    keys: list[str] | None = None,
) -> None:
    """Run a streaming aggregation over everything available. Each batch's
    rows, all (``complete``) or the changed ones (``update``), become the
    snapshot of its batch id. With ``keys``, changes are merged now and then."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aggregated.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_numbered(batch, folder, batch_id)
        if keys:
            store.merge_changes(batch.sparkSession, folder, schema, keys)

    query = (
        aggregated.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def windowed_counts(records: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Word counts per event-time window ``[start, start + duration)``,
    sliding by ``slide`` when given."""
    words = words_of(records)
    w = F.window("timestamp", duration, slide) if slide else F.window("timestamp", duration)
    return words.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )


def running_counts(records: DataFrame) -> DataFrame:
    """Word totals since the stream began."""
    return words_of(records).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each window (ties by word)."""
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= k
    ).select("window_start", "rank", "word", "n")


def keyed_state(records: DataFrame, topic: str = "wordfeed") -> DataFrame:
    """Running state per message key: records, words in their values, and
    the value and time of the latest record (greatest timestamp, then
    partition, then offset). A built-in streaming aggregation, so the state
    is kept and restored by the state store."""
    rows = records.where((F.col("topic") == topic) & F.col("key").isNotNull())
    latest = F.struct("timestamp", "partition", "offset")
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.coalesce(F.size(space_tokens("value")), F.lit(0))).cast("long").alias("n_words"),
        F.max_by(F.struct(F.col("value").alias("v"), F.col("timestamp").alias("t")), latest).alias("last"),
    ).select(
        "key", "n_records", "n_words",
        F.col("last.v").alias("last_value"), F.col("last.t").alias("last_timestamp"),
    )


def file_batch_counts_writer(folder: str):
    """``foreachBatch`` function: the batch's own word counts per file,
    appended as ``<folder>/batch=<id>`` (skipped if already committed)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch={batch_id}"
        spark = batch.sparkSession
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(target + "/_SUCCESS")
        fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(marker):
            return
        counts = batch.select("file_name", F.explode(space_tokens("value")).alias("word")).groupBy(
            "file_name", "word"
        ).agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(target)

    return write


def start_file_batch_counts(lines: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Start to count each arriving file's words as its own batch; the query ends
    after the files present."""
    return (
        lines.writeStream.foreachBatch(file_batch_counts_writer(folder))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
