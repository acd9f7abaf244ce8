"""Runs of words that repeat again and again, and texts without the repeats.

A run is a stretch of words in which every word equals the one a period later,
and that neither neighbour extends. It is found from the suffix array of its
text, that array's inverse and the words that neighbouring suffixes share. All
suffixes that share their first ``depth`` words are neighbours there, an
interval. Where two of them, parted behind those words, start ``depth`` words
apart, the text holds a square: the same ``depth`` words twice in a row, at the
end of a run. Looking up in the inverse array where a suffix's neighbours in
the text went takes no tree, and only the smaller part of each interval is
looked at. Squares are then rotated to the left while the words agree, which
gives the whole runs.

A run of three periods repeats two thirds of itself, so a text without a
passage of that length that occurs twice is done after a few passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwright.llm.words import each_text

#: What ``collapse`` returns.
RUNS_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def passage_ranks(words: np.ndarray, enough: int) -> list[np.ndarray]:
    """Ranks of the passages of 1, 2, 4 ... words at every place, until all
    differ; empty if they do at ``enough`` words or fewer.

    A passage cut short by the end of the text ranks before longer ones. Each
    array has a last element of -1, the place behind the text."""
    ranks, width, count = [np.append(words, -1)], 1, len(words)
    while ranks[-1].max() < count - 1:
        last = ranks[-1]
        behind = np.full(count, -1)
        behind[: max(count - width, 0)] = last[width:count]
        _, rank = np.unique(last[:-1] * (count + 1) + behind, return_inverse=True)
        ranks.append(np.append(rank, -1))
        width *= 2
    return ranks if width > enough else []


def interval_parts(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every boundary between neighbouring suffixes, the first and the last
    boundary around it that its interval does not cross.

    ``shared[k]`` is the number of words that suffixes ``k - 1`` and ``k`` have
    in common, 0 at both ends."""
    first, last, open_ones = [0] * len(shared), [len(shared) - 1] * len(shared), [0]
    for k in range(1, len(shared)):
        while shared[open_ones[-1]] > shared[k]:
            last[open_ones.pop()] = k
        first[k] = open_ones[-1]
        open_ones.append(k)
    return np.array(first), np.array(last)


def branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of the last square of every run."""
    inverse = ranks[-1][:-1]
    count = len(inverse)
    order = np.argsort(inverse)
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(count + 1, np.int64)
    for level in reversed(range(len(ranks))):
        same = ranks[level][left] == ranks[level][right]
        shared[1:count] += same.astype(np.int64) << level
        left += same.astype(np.int64) << level
        right += same.astype(np.int64) << level
    first, last = interval_parts(shared.tolist())
    edge = np.flatnonzero(shared)
    depth, low, high = shared[edge], first[edge], last[edge]
    left_smaller = edge - low <= high - edge
    begin, size = np.where(left_smaller, low, edge), np.minimum(edge - low, high - edge)
    # Every suffix of the smaller part, and the bounds of the other part.
    which = np.repeat(np.arange(len(edge)), size)
    within = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
    start = order[begin[which] + within]
    other_low, other_high = np.where(left_smaller, edge, low)[which], np.where(left_smaller, high, edge)[which]
    starts, periods = [], []
    for step in (1, -1):
        partner = start + step * depth[which]
        inside = (partner >= 0) & (partner < count)
        at = inverse[np.where(inside, partner, 0)]
        found = inside & (at >= other_low) & (at < other_high)
        starts.append(np.minimum(start, partner)[found])
        periods.append(depth[which][found])
    return np.concatenate(starts), np.concatenate(periods)


def periodic_runs(words: np.ndarray, min_words: int = 24, min_periods: int = 3) -> np.ndarray:
    """Start, length and smallest period of every run of at least ``min_words``
    words and ``min_periods`` periods (2 or more), by start, then period.

    ``words``: integers from 0 that stand for the words of a text."""
    none = np.empty((0, 3), np.int64)
    if len(words) < min_words:
        return none
    ranks = passage_ranks(words, min_words - min_words // min_periods)
    if not ranks:
        return none
    start, period = branching_squares(ranks)
    end = start + 2 * period
    for level in reversed(range(len(ranks))):
        before = start - (1 << level)
        at = np.maximum(before, 0)
        same = (before >= 0) & (ranks[level][at] == ranks[level][at + period])
        start = np.where(same, before, start)
    long = end - start >= np.maximum(min_words, min_periods * period)
    runs = np.stack([start, end - start, period], axis=1)[long]
    runs = runs[np.lexsort(runs.T[::-1])]
    # A run shows at multiples of its period as well.
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate(([True], ~again))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those behind the first period of any run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [w for w, depth in zip(words, change.cumsum().tolist()) if not depth]


def collapse(text: Column, min_words: int = 24, min_periods: int = 3) -> Column:
    """The ``runs`` of a text column, and the ``collapsed`` text: its words
    without the repeats, joined by one space.

    Words are separated by ASCII white space. A null, empty or blank text has
    no runs and collapses to an empty one."""

    @F.arrow_udf(RUNS_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        all_runs, collapsed = [], []
        for text in each_text(texts):
            words, numbers = (text or b"").split(), {}
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
            runs = periodic_runs(ids, min_words, min_periods)
            all_runs.append(runs)
            collapsed.append(b" ".join(without_repeats(words, runs) if len(runs) else words))
        table = np.concatenate([np.empty((0, 3), np.int64), *all_runs])
        rows = pa.StructArray.from_arrays([pa.array(c) for c in table.T], ["start", "length", "period"])
        ends = np.cumsum([0, *map(len, all_runs)])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["runs", "collapsed"],
        )

    return found(text)
