"""What a message log has delivered so far, kept while it is consumed.

State is held per topic, partition and block of offsets, as the runs of offsets
seen without a gap between them, each with its earliest and latest record time.
A busy partition therefore has many keys, and a key's state grows with its gaps
and not with its records. Runs can be merged in any order, so neither the order
of arrival nor the cut into batches matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators import store
from sparkwright.streaming.state import fold_by_key

#: Offsets of a partition that share one state.
BLOCK = 1_000_000
BLOCK_KEY = ["topic", "partition", "block"]
RUN = ["starts", "ends", "earliest", "latest", "late"]
STATE_SCHEMA = ", ".join(f"{c} array<bigint>" for c in RUN) + ", n_rows bigint"
BLOCK_SCHEMA = f"topic string, partition int, block bigint, {STATE_SCHEMA}"
PARTITION = ["topic", "partition"]
GAP = [*PARTITION, "gap_from", "gap_until"]
GAP_SCHEMA = "topic string, partition int, gap_from bigint, gap_until bigint, n_missing bigint"


def add_records(runs: pd.DataFrame, offsets: np.ndarray, times: np.ndarray) -> pd.DataFrame:
    """Runs of offsets (``ends`` excluded) with further records added; records
    whose offset is in a run already are copies and change nothing.

    ``late`` is the most by which a record's time lies before that of one with a
    smaller offset in the same run."""
    offsets, first = np.unique(offsets, return_index=True)
    times = times[first]
    if len(runs):
        run = np.searchsorted(runs["starts"], offsets, "right") - 1
        new = (run < 0) | (offsets >= runs["ends"].to_numpy()[run])
        offsets, times = offsets[new], times[new]
    single = pd.DataFrame(dict(zip(RUN, (offsets, offsets + 1, times, times, np.zeros_like(times)))))
    rows = pd.concat([runs, single]).sort_values("starts", ignore_index=True)
    run = (rows["starts"] != rows["ends"].shift(fill_value=-1)).cumsum()
    before = rows.groupby(run)["latest"].cummax().shift(fill_value=0).where(run == run.shift(), rows["earliest"])
    rows["late"] = np.maximum(rows["late"], before - rows["earliest"])
    return rows.groupby(run).agg({"starts": "min", "ends": "max", "earliest": "min", "latest": "max", "late": "max"})


def watch_block(key: tuple, rows: Iterator[pd.DataFrame], seen: tuple | None) -> tuple[tuple, pd.DataFrame]:
    """A ``Fold`` over the records of one block; emits its whole state."""
    *runs, n_rows = seen or (*([] for _ in RUN), 0)
    runs = pd.DataFrame({c: np.array(values, np.int64) for c, values in zip(RUN, runs)})
    for batch in rows:
        runs = add_records(runs, batch["offset"].to_numpy(np.int64), batch["time"].to_numpy(np.int64))
        n_rows += len(batch)
    state = (*(runs[c].tolist() for c in RUN), n_rows)
    emitted = pd.DataFrame([[*key, *state]], columns=[*BLOCK_KEY, *RUN, "n_rows"])
    return state, emitted.astype({"partition": "int32"})


def seen_runs(blocks: DataFrame) -> DataFrame:
    """The runs of all blocks, one per row, with the start of the partition's
    next run and the latest time before it."""
    runs = blocks.select(*PARTITION, F.inline(F.arrays_zip(*RUN)))
    order = Window.partitionBy(*PARTITION).orderBy("starts")
    return runs.withColumns({
        "next_start": F.lead("starts").over(order),
        "latest_before": F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -1)),
    })


def missing_offsets(blocks: DataFrame) -> DataFrame:
    """Ranges of offsets that no record has, between others of their partition."""
    return seen_runs(blocks).where("next_start > ends").select(
        *PARTITION, F.col("ends").alias("gap_from"), F.col("next_start").alias("gap_until"),
        (F.col("next_start") - F.col("ends")).alias("n_missing"),
    )


def delivery_summary(blocks: DataFrame) -> DataFrame:
    """Per partition: distinct records, copies beyond the first, missing offsets
    and the greatest delay in microseconds."""
    n_rows = blocks.groupBy(*PARTITION).agg(F.sum("n_rows").alias("n_rows"))
    late = F.greatest("late", F.col("latest_before") - F.col("earliest"))
    runs = seen_runs(blocks).groupBy(*PARTITION).agg(
        F.sum(F.col("ends") - F.col("starts")).alias("n_records"),
        (F.max("ends") - F.min("starts")).alias("span"),
        F.max(late).alias("max_late_us"),
    )
    return runs.join(n_rows, PARTITION).select(
        *PARTITION,
        "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("n_redelivered"),
        (F.col("span") - F.col("n_records")).alias("n_missing"),
        "max_late_us",
    )


def read_blocks(spark: SparkSession, base: str) -> DataFrame:
    return store.read_newest_rows(spark, f"{base}/blocks", BLOCK_SCHEMA, BLOCK_KEY)


def reported_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Every range that was missing after some batch, reported once, even if late
    records have filled it since."""
    return store.read_newest_rows(spark, f"{base}/gaps", GAP_SCHEMA, GAP)


def watch_delivery(records: DataFrame, base: str) -> DataFrame:
    """Consume the records of a stream that are available and return the summary
    of all consumed so far. State, progress and reports are kept under ``base``,
    so a later call goes on where this one ended."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store.write_numbered(batch, f"{base}/blocks", batch_id + 1)
        store.merge_changes(spark, f"{base}/blocks", BLOCK_SCHEMA, BLOCK_KEY)
        new = missing_offsets(read_blocks(spark, base)).join(reported_gaps(spark, base), GAP, "left_anti")
        store.write_numbered(new, f"{base}/gaps", batch_id + 1)
        store.merge_changes(spark, f"{base}/gaps", GAP_SCHEMA, GAP)

    rows = records.select(
        *PARTITION, F.floor(F.col("offset") / BLOCK).alias("block"), "offset", F.unix_micros("timestamp").alias("time")
    )
    blocks = fold_by_key(rows, BLOCK_KEY, watch_block, STATE_SCHEMA, BLOCK_SCHEMA, "update")
    query = (
        blocks.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return delivery_summary(read_blocks(records.sparkSession, base))
