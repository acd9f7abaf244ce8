"""Document quality scores from boosted trees over text statistics.

``text_statistics`` describes a whole text by counts of its characters, words
and lines. A small gradient-boosting trainer grows trees of fixed depth on
histograms of those statistics; all trees are kept as flat arrays, so a batch
of documents walks down every tree with a few numpy look-ups per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.words import each_text

#: Character classes counted in a text's UTF-8 bytes.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\x0b\x0c",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@^_`|~\\/",
    b"\"'()-[]{}",
    bytes(range(128, 256)),
]
CLASS_OF_BYTE = np.zeros((256, len(BYTE_CLASSES)))
for _k, _members in enumerate(BYTE_CLASSES):
    CLASS_OF_BYTE[list(_members), _k] = 1

#: Labelled documents that the trees are fitted on, at most.
MAX_TRAINING_ROWS = 20_000


def text_statistics(text: bytes | None) -> np.ndarray:
    """Statistics of a whole UTF-8 text; all zero for a null or empty one."""
    found = np.zeros(len(BYTE_CLASSES) + 7)
    if not text:
        return found
    size = len(text)
    words, lines = text.split(), text.split(b"\n")
    kinds, line_kinds = set(words), set(lines)
    found[: len(BYTE_CLASSES)] = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASS_OF_BYTE / size
    )
    found[len(BYTE_CLASSES) :] = (
        np.log1p(size),
        np.log1p(len(words)),
        size / (len(words) + 1),
        # Repetition, set against what a text of this length can reach.
        np.log1p(len(words)) - np.log1p(len(kinds)),
        len(line_kinds) / len(lines),
        size / len(lines),
        max(map(len, kinds), default=0),
    )
    return found


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth, flattened level by level.

    ``feature`` and ``threshold`` have a row per tree and a column per inner
    node (the children of node n are 2n+1 and 2n+2); ``leaf`` has a column per
    leaf. ``start`` is the log-odds every score begins with."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        odds = np.full(len(rows), self.start)
        inner, at = self.feature.shape[1], np.arange(len(rows))
        depth = inner.bit_length()
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    bins: int = 64,
    rate: float = 0.15,
    smoothing: float = 1.0,
) -> BoostedTrees:
    """Boost ``trees`` trees on 0/1 ``labels`` by the logistic loss.

    Without rows the score is 0.5 everywhere; with one label only it is close
    to that label."""
    start = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    inner, width = 2**depth - 1, rows.shape[1]
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not 0 < labels.sum() < len(labels):
        return BoostedTrees(start, feature, threshold, leaf)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)], axis=1)
    odds = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            shape = (count, width, bins)
            both = [
                np.bincount(cell.ravel(), np.repeat(w, width), count * width * bins)
                .reshape(shape)
                .cumsum(axis=2)
                for w in (slope, curve)
            ]
            gain = sum(
                s**2 / (c + smoothing)
                for s, c in (both, [x[..., -1:] - x for x in both])
            )[..., :-1]
            best = gain.reshape(count, -1).argmax(axis=1)
            feature[tree, first : first + count] = best // (bins - 1)
            threshold[tree, first : first + count] = cuts[best % (bins - 1), best // (bins - 1)]
            chosen = rows[np.arange(len(rows)), feature[tree, node]]
            node = 2 * node + 1 + (chosen > threshold[tree, node])
        sums = [np.bincount(node - inner, w, inner + 1) for w in (slope, curve)]
        leaf[tree] = rate * sums[0] / (sums[1] + smoothing)
        odds += leaf[tree, node - inner]
    return BoostedTrees(start, feature, threshold, leaf)


def statistics(text: Column) -> Column:
    """``text_statistics`` of a text column as an array of doubles."""

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_statistics(t) for t in each_text(texts)],
            pa.list_(pa.float64()),
        )

    return describe(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> BoostedTrees:
    """Fit trees on the documents that ``labels`` marks 0 or 1.

    At most ``max_rows`` labelled ids are used, chosen by a hash of the id, so
    what is broadcast and gathered is bounded. Rows with a null id or label
    teach nothing; an id labelled both ways counts with its mean, rounded, and
    of several texts with one id, one is used."""
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.round(F.avg(label_col)).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    examples = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("id", "label", statistics(F.col("text")).alias("found"))
        .groupBy("id")
        .agg(F.first("label").alias("label"), F.min("found").alias("found"))
        .toPandas()
    )
    width = len(text_statistics(b""))
    rows = np.array(examples["found"].tolist(), float).reshape(-1, width)
    return fit_trees(rows, examples["label"].to_numpy(float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score
    that the trees give to an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [text_statistics(t) for t in each_text(texts)]
        return pa.array(model.score(np.array(found).reshape(-1, len(BYTE_CLASSES) + 7)))

    return score(text)


def keep_good(
    docs: DataFrame, model: BoostedTrees, text_col: str = "text", at_least: float = 0.3
) -> DataFrame:
    """The rows of ``docs`` whose text scores ``at_least`` so much, with all
    their columns. Repeated rows share one fate."""
    return docs.where(quality_score(F.col(text_col), model) >= at_least)
