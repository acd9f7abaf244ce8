"""Streaming jobs over message-log records (``topic_records``) and arriving
text files.

The record jobs share one layout: an exactly-once ingest stream stores each
distinct record once (``streaming.ingest``), and the counting streams read
that stored table as a stream, so a redelivered copy is never counted twice.
Each job runs its streams with ``availableNow`` triggers (everything present,
then stop) and returns the stored result as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import store
from sparkwright.plans import labeled
from sparkwright.session import read_table, run_folder, table_path
from sparkwright.streaming import delivery, ingest, state, wordcount
from sparkwright.streaming.sources import file_records, text_files

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, word string, n bigint"
WINDOW_KEY = ["window_start", "word"]


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's records as a stream, whether their table is a single file or a
    folder of part files."""
    table = table_path(data_dir, "topic_records")
    fs, path = store.file_system(spark, table)
    if fs.getFileStatus(path).isDirectory():
        return file_records(spark, table, "*")
    return file_records(spark, data_dir, path.getName())


def ingest_topic_records(spark: SparkSession, data_dir: str) -> ingest.IngestPaths:
    """Ingest the record files of ``data_dir`` into a fresh stored table."""
    base = run_folder(spark, "topic_ingest")
    paths = ingest.IngestPaths(f"{base}/table", f"{base}/audit", f"{base}/checkpoint")
    ingest.run_ingest(topic_records(spark, data_dir), paths)
    return paths


def topic_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record once, key and value decoded as text."""
    paths = ingest_topic_records(spark, data_dir)
    return ingest.stored_records(spark, paths.table).select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )


# DuckDB marks each invalid UTF-8 byte with '?'; the record texts hold no '?'
# of their own, so mapping it to U+FFFD states the same decoding.
_DUCK_KEY = "replace(decode(key, 'replace'), '?', '\uFFFD')"
_DUCK_VALUE = "replace(decode(value, 'replace'), '?', '\uFFFD')"

TOPIC_DEDUP_INGEST_SQL = f"""
SELECT DISTINCT topic, partition, "offset", "timestamp",
       {_DUCK_KEY} AS key, {_DUCK_VALUE} AS value FROM topic_records
"""


def topic_partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range and distinct record count per (topic, partition), merged
    from the audits written beside each ingested batch."""
    paths = ingest_topic_records(spark, data_dir)
    return ingest.merged_audit(spark, paths.audit)


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset")::BIGINT AS n_records
FROM topic_records GROUP BY topic, partition
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing from the ingested table per (topic, partition),
    between its smallest and largest stored offset."""
    paths = ingest_topic_records(spark, data_dir)
    return ingest.offset_gaps(ingest.stored_records(spark, paths.table))


TOPIC_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
s AS (SELECT topic, partition, "offset" + 1 AS edge,
             row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS i
      FROM o WHERE ("offset" + 1) NOT IN (SELECT "offset" FROM o o2 WHERE o2.topic = o.topic AND o2.partition = o.partition)
        AND "offset" < (SELECT max("offset") FROM o o3 WHERE o3.topic = o.topic AND o3.partition = o.partition)),
e AS (SELECT topic, partition, "offset" AS gap_until,
             row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS i
      FROM o WHERE ("offset" - 1) NOT IN (SELECT "offset" FROM o o2 WHERE o2.topic = o.topic AND o2.partition = o.partition)
        AND "offset" > (SELECT min("offset") FROM o o3 WHERE o3.topic = o.topic AND o3.partition = o.partition))
SELECT s.topic, s.partition, s.edge AS gap_from, e.gap_until, e.gap_until - s.edge AS n_missing
FROM s JOIN e USING (topic, partition, i)
"""


def watch_gaps(records: DataFrame, base: str) -> DataFrame:
    """Offset ranges that are missing from a record stream so far. Progress and
    the offsets seen are kept under ``base``, so a later call goes on."""
    offsets = records.select("topic", "partition", "offset")
    changes = state.fold_by_key(
        offsets, ["topic", "partition"], state.watch_offsets, state.SEEN_SCHEMA, state.GAP_SCHEMA
    )
    table = state.append_to_table(changes, f"{base}/gaps", f"{base}/checkpoint")
    gap = ["topic", "partition", "gap_from", "gap_until"]
    return table.groupBy(*gap).agg(F.sum("n_missing").alias("n_missing")).where("n_missing > 0")


def stream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gaps of ``topic_offset_gaps``, found while the records arrive."""
    paths = ingest_topic_records(spark, data_dir)
    return watch_gaps(ingest.stored_stream(spark, paths.table), run_folder(spark, "stream_gaps"))


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost, redelivered and late records per partition of the log, counted while
    it is read, copies included. Missing ranges are reported as they appear."""
    return delivery.watch_delivery(topic_records(spark, data_dir), run_folder(spark, "delivery_audit"))


STREAM_DELIVERY_AUDIT_SQL = """
WITH o AS (SELECT topic, partition, "offset", min("timestamp") AS t, count(*) AS n FROM topic_records GROUP BY ALL),
l AS (SELECT *, epoch_us(max(t) OVER (PARTITION BY topic, partition ORDER BY "offset")) - epoch_us(t) AS late FROM o)
SELECT topic, partition, count(*)::BIGINT AS n_records, (sum(n) - count(*))::BIGINT AS n_redelivered,
       max("offset") - min("offset") + 1 - count(*) AS n_missing, max(late) AS max_late_us
FROM l GROUP BY topic, partition
"""


def classify_records(records: DataFrame, model_path: str, base: str) -> DataFrame:
    """Append the scores of a stream's ``wordfeed`` texts, by the model saved at
    ``model_path``, to the table under ``base``. A later call scores what is new."""
    texts = records.where("topic = 'wordfeed' AND value IS NOT NULL").withColumnRenamed("value", "text")
    model = labeled.PipelineModel.load(model_path)
    scored = labeled.with_text_scores(texts, model, "partition", "offset", "timestamp", "text")
    return state.append_to_table(scored, f"{base}/scores", f"{base}/checkpoint")


def stream_text_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct text record scored as it arrives, with the text classifier
    that the labelled lines train."""
    model_path = run_folder(spark, "text_model")
    labeled.save_text_model(labeled.parse_training_lines(read_table(spark, data_dir, "labeled_lines")).good, model_path)
    paths = ingest_topic_records(spark, data_dir)
    return classify_records(ingest.stored_stream(spark, paths.table), model_path, run_folder(spark, "stream_scores"))


def _counted(
    spark: SparkSession, data_dir: str, name: str, build, schema: str, keys: list[str] | None = None
) -> DataFrame:
    """Result of a counting stream. With ``keys``, each batch stores only the
    rows it changed."""
    paths = ingest_topic_records(spark, data_dir)
    base = run_folder(spark, name)
    snapshots = f"{base}/snapshots"
    aggregated = build(ingest.stored_stream(spark, paths.table))
    mode = "update" if keys else "complete"
    wordcount.run_to_snapshots(aggregated, snapshots, f"{base}/checkpoint", mode, keys)
    if keys:
        return store.read_newest_rows(spark, snapshots, schema, keys)
    return store.read_latest(spark, snapshots, schema)


def stream_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per tumbling 30-second window of record time."""
    return _counted(
        spark,
        data_dir,
        "stream_tumbling",
        lambda s: wordcount.windowed_counts(s, "30 seconds"),
        WINDOW_SCHEMA,
        WINDOW_KEY,
    )


_DUCK_WORDS = f"""
(SELECT "timestamp" AS ts, unnest(string_split({_DUCK_VALUE}, ' ')) AS word
 FROM (SELECT DISTINCT * FROM topic_records) WHERE topic = 'wordfeed' AND value IS NOT NULL)"""

STREAM_BATCH_WORD_COUNT_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 30) * 30) AS window_start,
       to_timestamp(floor(epoch(ts) / 30) * 30 + 30) AS window_end, word, count(*)::BIGINT AS n
FROM {_DUCK_WORDS} WHERE word <> '' GROUP BY ALL
"""


def stream_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 15-second window sliding every 5 seconds."""
    return _counted(
        spark,
        data_dir,
        "stream_sliding",
        lambda s: wordcount.windowed_counts(s, "15 seconds", "5 seconds"),
        WINDOW_SCHEMA,
        WINDOW_KEY,
    )


STREAM_SLIDING_WORD_COUNT_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 15) AS window_end, word, count(*)::BIGINT AS n
FROM (SELECT word, floor(epoch(ts) / 5) * 5 - k * 5 AS s
      FROM {_DUCK_WORDS}, (VALUES (0), (1), (2)) o(k) WHERE word <> '')
GROUP BY ALL
"""


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals over every record read, after the last batch."""
    return _counted(spark, data_dir, "stream_running", wordcount.running_counts, "word string, n bigint")


STREAM_RUNNING_WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM {_DUCK_WORDS} WHERE word <> '' GROUP BY word"


def stream_window_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of each 30-second window, ranked."""
    return wordcount.top_words(stream_batch_word_count(spark, data_dir), k)


STREAM_WINDOW_TOP_WORDS_SQL = f"""
SELECT window_start, rank::INTEGER AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank FROM (
    SELECT to_timestamp(floor(epoch(ts) / 30) * 30) AS window_start, word, count(*)::BIGINT AS n
    FROM {_DUCK_WORDS} WHERE word <> '' GROUP BY ALL))
WHERE rank <= 10
"""


def stream_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running state per message key."""
    return _counted(
        spark,
        data_dir,
        "stream_keyed_state",
        wordcount.keyed_state,
        "key string, n_records bigint, n_words bigint, last_value string, last_timestamp timestamp",
        ["key"],
    )


STREAM_KEYED_STATE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'wordfeed' AND key IS NOT NULL)
SELECT {_DUCK_KEY} AS key, count(*)::BIGINT AS n_records,
       sum(coalesce(len(list_filter(string_split({_DUCK_VALUE}, ' '), lambda w: w <> '')), 0))::BIGINT AS n_words,
       arg_max_null({_DUCK_VALUE}, ("timestamp", partition, "offset")) AS last_value,
       max("timestamp") AS last_timestamp
FROM r GROUP BY ALL
"""


def file_batch_word_count(spark: SparkSession, *watch_folders: str) -> DataFrame:
    """Watch ``watch_folders`` (in each, one ``file_name=<name>`` folder per text
    file) and count each newly arriving file's words as its own batch; progress
    is kept in a checkpoint so a finished file is never counted again. Returns
    the per-file counts stored so far.

    Every folder has a stream of its own and they run side by side, since a
    batch of one file leaves most of a cluster idle."""
    base = run_folder(spark, "file_batches")
    queries = [
        wordcount.start_file_batch_counts(
            text_files(spark, folder, 1, "value string, file_name string"), f"{base}/counts/stream={i}", f"{base}/checkpoints/{i}"
        )
        for i, folder in enumerate(watch_folders)
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    stored = spark.read.schema("file_name string, word string, n bigint").parquet(f"{base}/counts")
    # A file split over several batches (several part files) adds up.
    return stored.groupBy("file_name", "word").agg(F.sum("n").alias("n"))


#: Folders that text files are dealt to, each watched by a stream.
WATCHED_FOLDERS = 8


def write_text_files(spark: SparkSession, data_dir: str) -> list[str]:
    """One text file per ``file_name`` of ``text_lines``, lines in line order.
    Returns the folders that the files are dealt to."""
    folder = run_folder(spark, "text_files")
    (
        read_table(spark, data_dir, "text_lines")
        .repartition("file_name")
        .withColumn("watched", F.pmod(F.hash("file_name"), F.lit(WATCHED_FOLDERS)))
        .sortWithinPartitions("watched", "file_name", "line_no")
        .select("watched", "file_name", "value")
        .write.partitionBy("watched", "file_name")
        .text(folder)
    )
    fs, path = store.file_system(spark, folder)
    return [status.getPath().toString() for status in fs.listStatus(path) if status.isDirectory()]


def text_lines_batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_batch_word_count`` of the files that ``text_lines`` came from."""
    return file_batch_word_count(spark, *write_text_files(spark, data_dir))


FILE_BATCH_WORD_COUNT_SQL = """
SELECT file_name, word, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY file_name, word
"""
