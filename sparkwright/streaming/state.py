"""User-defined state per key, kept in a stream's checkpoint.

``fold_by_key`` runs a caller's function over the new rows of every key and
the state that the function left behind. The state lives in the query's state
store, so a restart goes on from the last finished batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Takes a key, the new rows of that key in batches and its state (None at
#: first); returns the new state and the rows to emit.
Fold = Callable[[tuple, Iterator[pd.DataFrame], tuple | None], tuple[tuple, pd.DataFrame]]


def fold_by_key(
    stream: DataFrame, keys: list[str], fold: Fold, state_schema: str, schema: str, mode: str = "append"
) -> DataFrame:
    """The rows that ``fold`` emits, in output mode ``mode``. State never expires."""

    def update(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        after, emitted = fold(key, rows, state.get if state.exists else None)
        state.update(after)
        yield emitted

    return stream.groupBy(*keys).applyInPandasWithState(
        update, schema, state_schema, mode, GroupStateTimeout.NoTimeout
    )


def append_to_table(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Append every row of ``stream`` that is available to the table in
    ``folder`` once, and return the table. The checkpoint remembers what was
    read, so a later call appends what is new."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(folder)


SEEN_SCHEMA = "starts array<bigint>, ends array<bigint>"
GAP_SCHEMA = "topic string, partition int, gap_from bigint, gap_until bigint, n_missing bigint"


def merge_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of seen offsets (``ends`` excluded) with further offsets added."""
    starts, ends = np.concatenate((starts, offsets)), np.concatenate((ends, offsets + 1))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[np.concatenate(([0], apart + 1))], ends[np.concatenate((apart, [len(ends) - 1]))]


def watch_offsets(key: tuple, rows: Iterator[pd.DataFrame], seen: tuple | None) -> tuple[tuple, pd.DataFrame]:
    """A ``Fold`` over (topic, partition): gaps between the offsets seen so far.

    A gap that appears is emitted with its number of missing offsets. One that
    late records fill or split is emitted again with that number negative, so
    the numbers of a gap add up to what is still missing."""
    starts, ends = (np.array(side, np.int64) for side in seen or ((), ()))
    before = set(zip(ends[:-1].tolist(), starts[1:].tolist()))
    for batch in rows:
        starts, ends = merge_offsets(starts, ends, batch["offset"].to_numpy(np.int64))
    after = set(zip(ends[:-1].tolist(), starts[1:].tolist()))
    changes = [(*gap, gap[1] - gap[0]) for gap in sorted(after - before)]
    changes += [(*gap, gap[0] - gap[1]) for gap in sorted(before - after)]
    emitted = pd.DataFrame(changes, columns=["gap_from", "gap_until", "n_missing"], dtype="int64")
    emitted.insert(0, "topic", key[0])
    emitted.insert(1, "partition", np.int32(key[1]))
    return (starts.tolist(), ends.tolist()), emitted
