"""Exact top-k search by inner product, pruned by segment statistics.

Cut two vectors into the same segments. With the mean m and deviation s of
each segment of length n, their squared distance is at least the sum of
n((m1-m2)^2 + (s1-s2)^2), so their inner product is at most the sum of
n(m1 m2 + s1 s2). Few segments give a cheap, loose bound and more segments a
tighter one. A batch of queries passes over a block of candidates from coarse to
fine, drops those whose bounds are below the k-th best score so far of every query
of the batch, and computes exact products for the survivors only. Bounds and
products of a batch are matrix products, so a block is read once per batch.

Queries and candidates are dealt into blocks, and every pair of blocks is one
group of bounded size. Each group reports k rows per query, which are ranked
together at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.operators.layout import stored


#: Vectors in a block, at most. Small tables are cut into ``LEAST_BLOCKS``
#: blocks, so that several tasks share the work.
BLOCK_ROWS = 16_384
LEAST_BLOCKS = 32
#: Queries in a batch. Beside the block, a batch holds a few matrices with this many
#: numbers per candidate.
BATCH_QUERIES = 8
#: Segments per level, coarse to fine.
LEVELS = (1, 4, 16)
#: Slack that keeps rounding from tightening a bound, as a share of the largest
#: product that vectors of these lengths can have.
SLACK = 1e-9


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each component x as floor(steps * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not empty and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of ``vectors`` from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    sizes = np.sqrt([p.shape[1] for p in parts])
    means = np.stack([p.mean(axis=1) for p in parts], axis=1)
    deviations = np.stack([p.std(axis=1) for p in parts], axis=1)
    return np.concatenate([means * sizes, deviations * sizes], axis=1)


def exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The type that gives exact inner products: floating point, which is faster,
    where the numbers are small enough for it."""
    largest = [max(float(x.max(initial=0)), -float(x.min(initial=0))) for x in (queries, vectors)]
    return float if largest[0] * largest[1] * queries.shape[1] < 2**53 else np.int64


def least_scores(bounds: np.ndarray, own: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """A score that ``k`` candidates of each query reach: the least among those with
    the highest ``bounds``, or minus infinity where a query has fewer partners."""
    if len(vectors) <= k:
        return np.full(len(queries), -np.inf)
    bounds[own] = -np.inf
    likely = np.argpartition(bounds, -k, axis=1)[:, -k:]
    scores = (vectors[likely] * queries[:, None]).sum(axis=2)
    return np.where(np.take_along_axis(own, likely, axis=1), -np.inf, scores).min(axis=1)


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pd.DataFrame:
    """The ``k`` best candidates of each query, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    number = exact_type(queries, vectors)
    ids, vectors = ids[order], vectors[order].astype(number)
    levels = [(segment_features(queries, n), segment_features(vectors, n)) for n in LEVELS]
    # The features of a vector are as long as the vector.
    query_lengths, lengths = (np.linalg.norm(side, axis=1) for side in levels[0])
    slack = SLACK * query_lengths * lengths.max(initial=0) + 1e-3
    found: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(queries), BATCH_QUERIES):
        batch = slice(start, start + BATCH_QUERIES)
        asking = queries[batch].astype(number)
        own = query_ids[batch, None] == ids
        floor = least_scores(levels[0][0][batch] @ levels[0][1].T, own, asking, vectors, k) - slack[batch]
        live = np.arange(len(ids))
        for query_side, candidate_side in levels:
            bounds = query_side[batch] @ candidate_side[live].T
            live = live[(bounds >= floor[:, None]).any(axis=0)]
        products = (asking @ vectors[live].T).astype(np.int64)
        for query_id, scores, partner in zip(query_ids[batch], products, ~own[:, live]):
            partners, scores = ids[live[partner]], scores[partner]
            if len(scores) > k:
                high = scores >= np.partition(scores, -k)[-k]
                partners, scores = partners[high], scores[high]
            top = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(top), query_id), partners[top], scores[top]))
    columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(["query_id", "id", "score"], columns)))


def block_of(blocks: int) -> Column:
    """Block number of a row, by a hash of its id and vector."""
    return F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")


def top_products(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
) -> DataFrame:
    """The ``k`` highest inner products of every query with the other rows.

    Vectors are integer arrays. Returns ``query_id``, ``rank`` from 1, ``id``
    and ``score``; ties go to the smaller id, and a query with fewer partners
    gets them all. Null vectors, null ids and vectors of another length than
    the query's take no part. Rows that share a query's id are not its
    partners; of query rows that share an id, one is answered."""
    rows = stored(
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
        .where("id is not null and vector is not null"),
        "vectors",
    )
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    query_blocks = rows.where("asks").count() // BLOCK_ROWS + 1
    row_blocks = max(rows.count() // BLOCK_ROWS + 1, LEAST_BLOCKS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = asked.select(
        "id", "vector", F.lit(True).alias("asks"),
        block_of(query_blocks).alias("q"), every(row_blocks).alias("c"),
    )
    asked_about = rows.select(
        "id", "vector", F.lit(False).alias("asks"),
        every(query_blocks).alias("q"), block_of(row_blocks).alias("c"),
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy(bool)
        matrix = np.stack(group["vector"].to_numpy())
        ids = group["id"].to_numpy()
        return best_of_block(ids[asks], matrix[asks], ids[~asks], matrix[~asks], k)

    found = (
        asking.unionAll(asked_about)
        .groupBy("q", "c", F.size("vector"))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
