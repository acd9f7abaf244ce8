"""The delivery audit of a message log against plain Python and SQL."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from sparkwright.plans import streams
from sparkwright.streaming import delivery
from sparkwright.streaming.sources import RECORD_SCHEMA, file_records
from tests.oracle import assert_same_rows


def plain_runs(times):
    """Runs of consecutive offsets, from the time of each offset."""
    runs = []
    for offset in sorted(times):
        if not runs or runs[-1][-1] != offset - 1:
            runs.append([])
        runs[-1].append(offset)
    late = lambda run: max(max(times[a] for a in run[: i + 1]) - times[b] for i, b in enumerate(run))
    return [(r[0], r[-1] + 1, min(times[o] for o in r), max(times[o] for o in r), late(r)) for r in runs]


def test_runs_do_not_depend_on_batches():
    draw = random.Random(8)
    for _ in range(40):
        times = {o: 1_700_000_000_000_000 + o * 5 + draw.randrange(40) for o in draw.sample(range(60), 45)}
        rows = [*times, *draw.choices(list(times), k=12)]
        draw.shuffle(rows)
        runs = pd.DataFrame({c: np.empty(0, np.int64) for c in delivery.RUN})
        while rows:
            batch, rows = rows[: (size := draw.randrange(1, 20))], rows[size:]
            runs = delivery.add_records(runs, np.array(batch), np.array([times[o] for o in batch]))
        assert list(runs[delivery.RUN].itertuples(index=False, name=None)) == plain_runs(times)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(streams.stream_delivery_audit(spark, d), d, streams.STREAM_DELIVERY_AUDIT_SQL)


def test_audit_goes_on_after_a_restart(spark, scratch, monkeypatch):
    monkeypatch.setattr(delivery, "BLOCK", 10)
    start = datetime(2024, 5, 1)

    def deliver(*offsets):
        # Made-up records, offset 22 twenty seconds late.
        rows = [(None, None, "t", 0, o, start + timedelta(seconds=o - 20 * (o == 22))) for o in offsets]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        found = delivery.watch_delivery(file_records(spark, f"{scratch}/log"), f"{scratch}/audit")
        gaps = delivery.reported_gaps(spark, f"{scratch}/audit").collect()
        return tuple(found.first()), sorted((r.gap_from, r.gap_until) for r in gaps)

    assert deliver(3, 4, 5, 8, 31, 31) == (("t", 0, 5, 1, 24, 0), [(6, 8), (9, 31)])
    # Fills the first gap, splits the second and repeats a record.
    gaps = [(6, 8), (9, 22), (9, 31), (23, 31)]
    assert deliver(5, 6, 7, 22) == (("t", 0, 8, 2, 21, 6_000_000), gaps)
    assert deliver(32) == (("t", 0, 9, 2, 21, 6_000_000), gaps)
