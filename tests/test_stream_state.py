"""Streams with a user function's state, and with a saved model."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.plans import labeled, streams
from sparkwright.streaming import ingest, state
from tests.oracle import assert_same_rows


def test_ranges_of_offsets_merge():
    draw, seen = random.Random(4), set()
    starts = ends = np.empty(0, np.int64)
    for _ in range(30):
        offsets = draw.sample(range(60), 3)
        seen.update(offsets)
        starts, ends = state.merge_offsets(starts, ends, np.array(offsets, np.int64))
        assert [k for a, b in zip(starts.tolist(), ends.tolist()) for k in range(a, b)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()


def in_two_parts(spark, sf_dir, scratch):
    """The records without some offsets, as two folders of one table; the second
    part fills some gaps of the first."""
    records = ingest.decode_records(spark.read.parquet(f"{sf_dir}/topic_records.parquet"))
    kept = records.dropDuplicates(ingest.RECORD_KEY).where("offset % 97 > 2")
    table = f"{scratch}/table"

    def add(part: int):
        rows = kept.where(F.pmod(F.hash("offset"), F.lit(2)) == part)
        rows.coalesce(2).write.parquet(f"{table}/batch={part}")
        return ingest.stored_stream(spark, table)

    return kept, table, add


def test_gaps_add_up_after_a_restart(spark, sf_dir, scratch):
    kept, table, add = in_two_parts(spark, sf_dir, scratch)
    for part in (0, 1):
        found = streams.watch_gaps(add(part), f"{scratch}/watch")
        expected = ingest.offset_gaps(spark.read.parquet(table))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert found.count() > 0


def test_gaps_match_sql(spark, sf_dir):
    assert_same_rows(streams.stream_offset_gaps(spark, sf_dir), sf_dir, streams.TOPIC_OFFSET_GAPS_SQL)


def test_scores_survive_a_restart(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/labeled_lines.parquet")
    model = labeled.save_text_model(labeled.parse_training_lines(lines).good, f"{scratch}/model")
    kept, _, add = in_two_parts(spark, sf_dir, scratch)
    for part in (0, 1, None):
        stream = add(part) if part is not None else ingest.stored_stream(spark, f"{scratch}/table")
        found = streams.classify_records(stream, f"{scratch}/model", f"{scratch}/scores")
    texts = kept.where("topic = 'wordfeed' AND value IS NOT NULL").withColumnRenamed("value", "text")
    expected = labeled.with_text_scores(texts, model, "partition", "offset", "text").collect()
    rows = {(r.partition, r.offset): r for r in found.collect()}
    assert len(rows) == found.count() == len(expected)
    for r in expected:
        got = rows[r.partition, r.offset]
        assert got.text == r.text and got.probability == pytest.approx(r.probability, abs=1e-9)
        assert got.prediction == float(got.probability > 0.5) and 0 <= got.probability <= 1


def test_every_text_record_is_scored_once(spark, data_root):
    odd = f"{data_root}/odd"
    found = streams.stream_text_classify(spark, odd).select("partition", "offset", "timestamp", "text")
    sql = f"""SELECT partition, "offset", "timestamp", value AS text FROM ({streams.TOPIC_DEDUP_INGEST_SQL})
              WHERE topic = 'wordfeed' AND value IS NOT NULL"""
    assert_same_rows(found, odd, sql)
