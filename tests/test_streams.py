"""Streaming jobs: equal to batch SQL over the same records, and unchanged by
batching, restarts and replays."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkwright.operators import store
from sparkwright.plans import streams
from sparkwright.streaming import ingest, wordcount
from sparkwright.streaming.sources import RECORD_SCHEMA, file_records
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (streams.topic_dedup_ingest, streams.TOPIC_DEDUP_INGEST_SQL),
    (streams.topic_partition_offsets, streams.TOPIC_PARTITION_OFFSETS_SQL),
    (streams.stream_batch_word_count, streams.STREAM_BATCH_WORD_COUNT_SQL),
    (streams.stream_sliding_word_count, streams.STREAM_SLIDING_WORD_COUNT_SQL),
    (streams.stream_running_word_count, streams.STREAM_RUNNING_WORD_COUNT_SQL),
    (streams.stream_window_top_words, streams.STREAM_WINDOW_TOP_WORDS_SQL),
    (streams.stream_keyed_state, streams.STREAM_KEYED_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", None))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), d, sql)


@pytest.fixture(scope="module")
def layouts(spark, sf_dir):
    """The same records as a single file and as a folder of part files."""
    base = tempfile.mkdtemp(prefix="sparkwright-layouts-")
    # Made-up records; offsets 7 to 9 of each partition are missing.
    rows = [
        (f"k{o % 3}".encode(), f"w{o % 4} w{p} x".encode(), "wordfeed", p, o, datetime(2024, 5, 1, 12, 0, 3 * o))
        for p in range(2) for o in range(16) if not 7 <= o < 10
    ]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    for name in ("file", "parts"):
        os.makedirs(f"{base}/{name}")
        os.symlink(f"{sf_dir}/labeled_lines.parquet", f"{base}/{name}/labeled_lines.parquet")
    records.repartition(3).write.parquet(f"{base}/parts/topic_records.parquet")
    records.coalesce(1).write.parquet(f"{base}/written")
    os.link(_files(f"{base}/written")[0], f"{base}/file/topic_records.parquet")
    return f"{base}/file", f"{base}/parts"


def assert_layouts_agree(spark, layouts, job):
    """``job`` finds the same rows in a single file and in part files."""
    one, parts = (sorted(map(str, job(spark, folder).collect())) for folder in layouts)
    assert one == parts and one


def test_keyed_state_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.stream_keyed_state)


def test_delivery_audit_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.stream_delivery_audit)


def test_tumbling_counts_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.stream_batch_word_count)


def test_streamed_gaps_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.stream_offset_gaps)


def test_running_counts_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.stream_running_word_count)


def test_sliding_counts_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.stream_sliding_word_count)


def test_top_words_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.stream_window_top_words)


def test_text_scores_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.stream_text_classify)


def test_ingested_records_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.topic_dedup_ingest)


def test_offset_gaps_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.topic_offset_gaps)


def test_partition_offsets_of_part_files(spark, layouts):
    assert_layouts_agree(spark, layouts, streams.topic_partition_offsets)


def _split_records(spark, sf_dir, folder, parts):
    """Write the records as ``parts`` files; the last file repeats a slice of
    the first, as a redelivery would."""
    records = spark.read.parquet(f"{sf_dir}/topic_records.parquet")
    chunks = records.randomSplit([1.0] * parts, seed=3)
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    chunks[0].limit(50).coalesce(1).write.parquet(os.path.join(folder, f"part{parts}"))


def _files(folder):
    out = []
    for root, _, names in os.walk(folder):
        out += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    return sorted(out)


def test_ingest_survives_restarts_and_batching(spark, sf_dir, scratch):
    src = os.path.join(scratch, "src")
    _split_records(spark, sf_dir, src, 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = ingest.IngestPaths(*(os.path.join(scratch, n) for n in ("table", "audit", "ck")))
    files = _files(src)
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, f"r{i}.parquet"))
        stream = file_records(spark, landing, "*.parquet", max_files_per_trigger=1)
        ingest.run_ingest(stream, paths)
    ingest.run_ingest(file_records(spark, landing, "*.parquet"), paths)
    stored = ingest.stored_records(spark, paths.table)
    assert stored.count() == stored.select(*ingest.RECORD_KEY).distinct().count()
    truth = spark.read.parquet(f"{sf_dir}/topic_records.parquet").select(*ingest.RECORD_KEY).distinct()
    assert stored.select(*ingest.RECORD_KEY).exceptAll(truth).count() == 0
    assert truth.exceptAll(stored.select(*ingest.RECORD_KEY)).count() == 0
    audit = ingest.merged_audit(spark, paths.audit)
    direct = truth.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    joined = audit.join(direct, ["topic", "partition"])
    assert joined.where(F.col("n") != F.col("n_records")).count() == 0


def test_running_counts_equal_after_restart(spark, sf_dir, scratch):
    src = os.path.join(scratch, "src")
    _split_records(spark, sf_dir, src, 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = ingest.IngestPaths(*(os.path.join(scratch, n) for n in ("table", "audit", "ck")))
    snaps, ck = os.path.join(scratch, "snaps"), os.path.join(scratch, "ck2")
    for i, f in enumerate(_files(src)):
        os.link(f, os.path.join(landing, f"r{i}.parquet"))
        ingest.run_ingest(file_records(spark, landing, "*.parquet"), paths)
        counts = wordcount.running_counts(ingest.stored_stream(spark, paths.table))
        wordcount.run_to_snapshots(counts, snaps, ck)
    got = store.read_latest(spark, snaps, "word string, n bigint")
    expected = streams.stream_running_word_count(spark, sf_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_windowed_counts_equal_after_restart(spark, sf_dir, scratch):
    src, landing = os.path.join(scratch, "src"), os.path.join(scratch, "landing")
    _split_records(spark, sf_dir, src, 2)
    os.makedirs(landing)
    paths = ingest.IngestPaths(*(os.path.join(scratch, n) for n in ("table", "audit", "ck")))
    snaps, ck = os.path.join(scratch, "snaps"), os.path.join(scratch, "ck2")
    for i, f in enumerate(_files(src)):
        os.link(f, os.path.join(landing, f"r{i}.parquet"))
        ingest.run_ingest(file_records(spark, landing, "*.parquet"), paths)
        counts = wordcount.windowed_counts(ingest.stored_stream(spark, paths.table), "30 seconds")
        wordcount.run_to_snapshots(counts, snaps, ck, "update")
    got = store.read_newest_rows(spark, snaps, streams.WINDOW_SCHEMA, streams.WINDOW_KEY)
    assert len(store.finished_snapshots(spark, snaps)) > 1
    assert_same_rows(got, sf_dir, streams.STREAM_BATCH_WORD_COUNT_SQL)


def test_newest_rows_come_from_the_last_snapshot_with_their_key(spark, scratch):
    for number, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", None)]]):
        store.write_numbered(spark.createDataFrame(rows, "word string, n long"), scratch, number)
    got = store.read_newest_rows(spark, scratch, "word string, n long", ["word"])
    assert sorted(tuple(r) for r in got.collect()) == [("a", 2), ("b", 1), ("c", None)]


def test_changes_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "MERGE_EVERY", 3)
    schema = "word string, n long"
    for number in range(8):
        rows = [(f"w{number % 3}", number), (f"only{number}", number)]
        store.write_numbered(spark.createDataFrame(rows, schema), scratch, number)
        store.merge_changes(spark, scratch, schema, ["word"])
    assert store.finished_snapshots(spark, store.merged_folder(scratch)) == [2, 5]
    newest = store.read_newest_rows(spark, scratch, schema, ["word"])
    files = {os.path.basename(os.path.dirname(f)) for f in newest.inputFiles()}
    assert files == {store.SNAPSHOT_PREFIX + f"{n:06d}" for n in (5, 6, 7)}
    expected = {f"only{k}": k for k in range(8)} | {"w0": 6, "w1": 7, "w2": 5}
    assert dict(map(tuple, newest.collect())) == expected


def test_file_batches_count_each_file_once(spark, scratch):
    watch = os.path.join(scratch, "watch")
    # Made-up text files, one per file_name folder.
    for name, text in [("a.txt", "x y  x\nz\r\n"), ("b.txt", "y\n\n")]:
        d = os.path.join(watch, f"file_name={name}")
        os.makedirs(d)
        with open(os.path.join(d, "part-0.txt"), "w", newline="") as fh:
            fh.write(text)
    got = {(r[0], r[1]): r[2] for r in streams.file_batch_word_count(spark, watch).collect()}
    assert got == {("a.txt", "x"): 2, ("a.txt", "y"): 1, ("a.txt", "z\r"): 1, ("b.txt", "y"): 1}


def test_watched_folders_are_counted_side_by_side(spark, scratch):
    # Made-up text files in two folders; a name of digits only stays text.
    for folder, name, text in [("one", "007", "x y x\n"), ("two", "b.txt", "y\n"), ("two", "c.txt", "y y\n")]:
        d = os.path.join(scratch, folder, f"file_name={name}")
        os.makedirs(d)
        with open(os.path.join(d, "part-0.txt"), "w") as fh:
            fh.write(text)
    counts = streams.file_batch_word_count(spark, *(os.path.join(scratch, f) for f in ("one", "two")))
    assert sorted(map(tuple, counts.collect())) == [("007", "x", 2), ("007", "y", 1), ("b.txt", "y", 1), ("c.txt", "y", 2)]
    # Each file is a batch of its own.
    batches = {f.split("/counts/")[1].rsplit("/", 1)[0] for f in counts.inputFiles()}
    assert batches == {"stream=0/batch=0", "stream=1/batch=0", "stream=1/batch=1"}


def test_offset_gaps_on_made_up_offsets(spark):
    # Made-up stored offsets for the test: gaps 3..4 and 8 in partition 0.
    rows = [("t", 0, o) for o in (1, 2, 5, 6, 7, 9)] + [("t", 1, o) for o in (10, 11)]
    stored = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = sorted(tuple(r) for r in ingest.offset_gaps(stored).collect())
    assert got == [("t", 0, 3, 5, 2), ("t", 0, 8, 9, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_offset_gaps_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(streams.topic_offset_gaps(spark, d), d, streams.TOPIC_OFFSET_GAPS_SQL)


def test_replay_after_a_lost_audit_counts_nothing_twice(spark, sf_dir, scratch):
    paths = ingest.IngestPaths(*(os.path.join(scratch, n) for n in ("table", "audit", "ck")))
    batch = spark.read.parquet(f"{sf_dir}/topic_records.parquet")
    ingest.store_new_records(batch, 0, paths, f"{paths.table}/batch=0")

    def read_on() -> int:
        query = (
            ingest.stored_stream(spark, paths.table)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{scratch}/reader")
            .trigger(availableNow=True)
            .start(f"{scratch}/seen")
        )
        query.awaitTermination()
        return spark.read.parquet(f"{scratch}/seen").count()

    seen = read_on()
    # The job stopped before it wrote the audit; the batch is replayed.
    ingest.ingest_batch(paths)(batch, 0)
    assert read_on() == seen == batch.select(*ingest.RECORD_KEY).distinct().count()
    assert ingest.merged_audit(spark, paths.audit).agg(F.sum("n_records")).first()[0] == seen


def test_redelivered_records_are_looked_up_in_their_batches_only(spark, scratch):
    # Made-up offsets: the third batch repeats records of the second.
    paths = ingest.IngestPaths(*(os.path.join(scratch, n) for n in ("table", "audit", "ck")))

    def offsets(*found):
        return spark.createDataFrame([(k,) for k in found], "offset long").selectExpr(
            "cast(null as binary) key", "cast('v' as binary) value", "'t' topic", "0 partition", "offset",
            "timestamp'2024-05-01' timestamp",
        )

    for number, found in enumerate([(0, 1, 2), (3, 4, 5), (4, 5, 6)]):
        ingest.ingest_batch(paths)(offsets(*found), number)
    fresh = ingest.decode_records(offsets(4, 5, 6))
    assert ingest.overlapping_batches(fresh, 2, paths.audit) == [1]
    assert sorted(r.offset for r in ingest.stored_records(spark, paths.table).collect()) == list(range(7))
