"""Packing tokenised documents into sequences of fixed length.

Documents are tokenised once, where they lie, and only the lengths of their
pieces matter afterwards. The packing is found on the histogram of lengths,
which never has more entries than a sequence has tokens:

1. patterns of up to three lengths that fill a sequence exactly are
   enumerated, and repeat counts are fitted to the histogram by non-negative
   least squares;
2. the counts are rounded to what the histogram holds;
3. what is left over is packed best-fit, longest first, whole runs of equal
   lengths at a time.

The result says, for each length, which sequence and offset its 1st, 2nd, 3rd
... piece takes. Pieces are numbered within their length by counts per written
part, so no task sees all pieces of one length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.wordpieces import WordTokenizer
from sparkwright.operators.layout import stored

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0
#: Passes of the least-squares fit.
FIT_PASSES = 80
#: Bits that hold a piece's number within its length in a look-up key.
RANK_BITS = 48


def exact_patterns(present: np.ndarray) -> np.ndarray:
    """Rows of three lengths, longest first, that fill a sequence exactly.

    ``present`` says which lengths from 0 to the capacity occur; length 0
    stands for no document."""
    capacity = len(present) - 1
    found = [np.empty((0, 3), np.int64)]
    for first in range(-(-capacity // 3), capacity):
        if present[first]:
            rest = capacity - first
            second = np.arange(-(-rest // 2), min(first, rest) + 1)
            second = second[present[second] & present[rest - second]]
            found.append(np.stack([np.full_like(second, first), second, rest - second], axis=1))
    return np.concatenate(found)


def fit_repeats(counts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Non-negative least-squares repeat counts of ``patterns`` against the
    histogram ``counts``, by coordinate descent.

    Each pass moves those patterns that lower the error most and share no
    length, so their best steps don't depend on each other."""
    left = counts.astype(float)
    left[0] = 0
    same = (patterns[:, :, None] == patterns[:, None, :]) & (patterns[:, :, None] > 0)
    norm = same.sum(axis=(1, 2))
    repeats = np.zeros(len(patterns))
    for _ in range(FIT_PASSES):
        step = np.maximum(left[patterns].sum(axis=1) / norm, -repeats)
        gain = step * step * norm
        top = np.argpartition(-gain, min(2 * len(counts), len(gain) - 1))[: 2 * len(counts)]
        top = top[gain[top] > 0.25]
        taken, chosen = set(), []
        for k in top[np.argsort(-gain[top], kind="stable")].tolist():
            lengths = set(patterns[k].tolist()) - {0}
            if taken.isdisjoint(lengths):
                taken |= lengths
                chosen.append(k)
        if not chosen:
            break
        repeats[chosen] += step[chosen]
        np.subtract.at(left, patterns[chosen].ravel(), np.repeat(step[chosen], 3))
        left[0] = 0
    return repeats


class Layout:
    """Slots of a packing: ``count`` pieces of one length, from the ``first``
    on, go to consecutive sequences from ``sequence`` on, all at ``offset``."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.next_piece = np.zeros(len(counts), np.int64)
        self.sequences = 0
        self.slots: list[tuple[int, int, int, int]] = []

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.slots.append((length, int(self.next_piece[length]), sequence, offset))
        self.next_piece[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def pack_histogram(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack pieces whose lengths have the histogram ``counts`` (index 0 unused,
    the last index is a sequence's capacity).

    Returns slots as rows of length, first piece, sequence and offset, sorted,
    and the number of sequences."""
    layout, capacity = Layout(counts), len(counts) - 1
    present = counts > 0
    present[0] = True
    patterns = exact_patterns(present)
    repeats = np.rint(fit_repeats(counts, patterns)) if len(patterns) else np.empty(0)
    for k in np.argsort(-repeats, kind="stable").tolist():
        if repeats[k] < 1:
            break
        lengths = [n for n in patterns[k].tolist() if n]
        times = min(int(repeats[k]), *(int(layout.left[n]) // lengths.count(n) for n in lengths))
        if times:
            sequence, offset = layout.open(times), 0
            for length in lengths:
                layout.place(length, times, sequence, offset)
                offset += length
    best_fit(layout, capacity)
    return np.array(sorted(layout.slots), np.int64).reshape(-1, 4), layout.sequences


def best_fit(layout: Layout, capacity: int) -> None:
    """Place what is left, longest first, where it fits most tightly.

    Sequences with the same room are kept as runs, so the work follows the
    number of distinct lengths, not of pieces."""
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    has_room = np.zeros(capacity + 1, bool)

    def add_run(room: int, sequence: int, count: int) -> None:
        if room and count:
            runs[room].append((sequence, count))
            has_room[room] = True

    for length in range(capacity, 0, -1):
        while left := int(layout.left[length]):
            fitting = np.flatnonzero(has_room[length:])
            if len(fitting):
                room = length + int(fitting[0])
                sequence, count = runs[room].pop()
                has_room[room] = bool(runs[room])
                times = min(left, count)
                add_run(room, sequence + times, count - times)
            else:
                room, times = capacity, -(-left // (capacity // length))
                sequence = layout.open(times)
            layout.place(length, times, sequence, capacity - room)
            add_run(room - length, sequence, times)


def pieces(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents in ``batches`` (columns id and text), each with
    the CRC-32 of its ids and its number among this task's pieces of its
    length."""
    tokenizer = WordTokenizer(tokenizer_path)
    part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in batches:
        done = 0
        for ids, ends in tokenizer.encode(batch.column(1)):
            ids = np.insert(ids, ends, END_ID).astype("<u4")
            ends = ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            cuts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), cuts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            begin = (ends - sizes)[doc] + start
            sums = [
                zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())
            ]
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc + done)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(sums, pa.int64()),
                    pa.array(np.full(len(doc), part), pa.int32()),
                    pa.array(nth, pa.int64()),
                ],
                names=["id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )
            done += len(sizes)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Where every piece of every document goes.

    A document is its token ids and an end id; only one longer than
    ``capacity`` is cut. Returns the id, ``piece``, ``start`` and ``length`` in
    the document, ``ids_crc32`` of the piece's ids, ``sequence_id`` and
    ``offset``; sequences are filled from 0 without gaps. Null and empty texts
    are documents of the end id alone; repeated rows and rows without an id are
    packed like any other."""
    kind = docs.schema[id_col].dataType.simpleString()
    cut = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            lambda batches: pieces(batches, tokenizer_path, capacity),
            f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long",
        ),
        "pieces",
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        cut.groupBy("length", "part")
        .count()
        .withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))),
        "piece-counts",
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in parts.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    slots, _ = pack_histogram(counts)
    keys = slots[:, 0] << RANK_BITS | slots[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy()
        slot = np.searchsorted(keys, length.to_numpy() << RANK_BITS | number, "right") - 1
        _, first, sequence, offset = slots[slot].T
        return pa.StructArray.from_arrays(
            [pa.array(sequence + number - first), pa.array(offset)], ["sequence_id", "offset"]
        )

    return (
        cut.join(parts.drop("count"), ["length", "part"])
        .select(
            F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
            place("length", F.col("nth") + F.col("before")).alias("place"),
        )
        .select(id_col, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )
