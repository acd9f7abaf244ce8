"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it set. Texts whose fingerprints differ in few bits are
linked, and the groups are the connected components of those links.

Finding the links. Two fingerprints that differ in at most ``radius`` bits
agree on all but ``radius`` of any blocks the 64 bits are cut into. Every
distinct fingerprint therefore enters one bucket per choice of agreeing
blocks, and only bucket mates are compared, so no link is missed. Buckets
larger than ``GROUP_ROWS`` are cut into parts, and every pair of parts is
compared by a task of its own.

Comparing. A tile of fingerprints is held as 64 bit planes, one machine word
per 64 candidates. Differences are added into bitwise counters with a
carry-save adder, so one operation updates 64 distances, and words in which
every candidate is already past the radius are abandoned.

Each tile reports only a spanning set of its links, so a large group of near
copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.components import connected_components
from sparkwright.llm.words import each_text
from sparkwright.operators.layout import stored

#: Seed of the shingle hash.
HASH_SEED = 42
#: Rows of one bucket that a single task compares with each other.
GROUP_ROWS = 2048
#: Rows of small buckets that are compared together.
TILE_ROWS = 1024
#: Shingles hashed at a time, which bounds the memory a long text takes.
SHINGLE_BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """Unsigned SimHash fingerprint of UTF-8 ``text``; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    first, last = starts[: len(words) - size + 1], ends[size - 1 :]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(first), SHINGLE_BLOCK):
        spans = zip(
            first[at : at + SHINGLE_BLOCK].tolist(), last[at : at + SHINGLE_BLOCK].tolist()
        )
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(first)).view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t, shingle_words) for t in each_text(texts)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


def block_masks(radius: int, rows: int) -> list[int]:
    """Bit masks that each keep all but ``radius`` blocks of a fingerprint.

    More blocks give longer keys and so smaller buckets, at the cost of more
    copies of each row; the number follows ``rows``. Any choice finds every
    pair within ``radius`` bits."""
    for blocks in range(radius + 1, radius + 5):
        kept = blocks - radius
        if rows / 2 ** (64 * kept // blocks) <= GROUP_ROWS:
            break
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, kept)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Bitwise: where the count held in ``counters`` exceeds ``radius``."""
    greater, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            greater |= equal & counters[k]
            equal &= ~counters[k]
    return greater


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of unsigned fingerprints within ``radius`` bits."""
    rows = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(rows, 8), axis=1)
    padded = np.zeros((64, -(-rows // 64) * 64), np.uint8)
    padded[:, :rows] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    flips = np.uint64(0) - bits.T.astype(np.uint64)
    row, word = (x.ravel() for x in np.indices((rows, planes.shape[1]), np.int32))
    # A pair is found from its lower row, so earlier words are not needed.
    ahead = word >= row // 64
    row, word = row[ahead], word[ahead]
    counters = [np.zeros(len(row), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros(len(row), np.uint64)
    for plane in range(0, 64, 2):
        one = planes[plane][word] ^ flips[plane][row]
        two = planes[plane + 1][word] ^ flips[plane + 1][row]
        half = counters[0] ^ one
        carry = (counters[0] & one) | (half & two)
        counters[0] = half ^ two
        for k in range(1, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if plane % 8 == 6 and plane > 8:
            live = ~beyond(counters, over, radius) != 0
            if not live.any():
                return np.empty(0, np.int64), np.empty(0, np.int64)
            if live.mean() < 0.7:
                row, word, over = row[live], word[live], over[live]
                counters = [c[live] for c in counters]
    near = ~beyond(counters, over, radius)
    cells = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(cells)
    left, right = row[at].astype(np.int64), word[at].astype(np.int64) * 64 + bit
    wanted = (left < right) & (right < rows)
    return left[wanted], right[wanted]


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each fingerprint to the first one of its group."""
    left, right = close_pairs(prints, radius)
    group = np.arange(len(prints))
    while len(left):
        before = group.copy()
        np.minimum.at(group, right, group[left])
        np.minimum.at(group, left, group[right])
        group = group[group]
        if (group == before).all():
            break
    moved = np.flatnonzero(group != np.arange(len(prints)))
    return prints[moved], prints[group[moved]]


def link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Links within a partition sorted by bucket. Whole buckets are gathered
    into tiles; mates from other buckets only add true links."""

    def links(prints: np.ndarray) -> pa.RecordBatch:
        found = spanning_links(np.unique(prints.view(np.uint64)), radius)
        return pa.RecordBatch.from_arrays(
            [pa.array(x.view(np.int64)) for x in found], names=["a", "b"]
        )

    waiting, last = np.empty(0, np.int64), None
    for batch in batches:
        prints = batch.column(0).to_numpy()
        bucket = batch.column(1).to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        if last is not None and len(bucket) and bucket[0] == last:
            starts = starts[1:]
        begin = 0
        for start in starts.tolist():
            if len(waiting) + start - begin >= TILE_ROWS:
                yield links(np.concatenate((waiting, prints[begin:start])))
                waiting, begin = np.empty(0, np.int64), start
        waiting = np.concatenate((waiting, prints[begin:]))
        last = bucket[-1] if len(bucket) else last
    if len(waiting):
        yield links(waiting)


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits.

    ``prints``: a stored table with one row per distinct ``fingerprint``."""
    masks = block_masks(radius, prints.count())
    keys = F.array(
        *(
            F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits"))
            for k, m in enumerate(masks)
        )
    )
    rows = prints.select("fingerprint", F.explode(keys).alias("key"))
    large = stored(
        rows.groupBy("key")
        .count()
        .where(F.col("count") > GROUP_ROWS)
        .select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")),
        "large-buckets",
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    pairs = (
        rows.join(large, "key", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .select(
            "fingerprint",
            F.xxhash64(
                "key", F.least("own", "other"), F.greatest("own", "other")
            ).alias("bucket"),
        )
    )
    dealt = pairs.repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(lambda batches: link_buckets(batches, radius), "a long, b long")


def fingerprint_groups(
    prints: DataFrame, id_col: str = "doc_id", radius: int = 4
) -> DataFrame:
    """Group of each distinct fingerprint of a stored table.

    Returns ``fingerprint``, ``group_print`` (one fingerprint that stands for
    the group) and ``component_id``, the smallest non-null id in the group
    (null only where the group has no id at all)."""
    distinct = stored(
        prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprints"
    )
    members = connected_components(near_links(distinct, radius))
    labelled = stored(
        distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group_print")),
        "fingerprint-groups",
    )
    smallest = stored(
        labelled.groupBy("group_print").agg(F.min("first_id").alias("component_id")),
        "smallest-ids",
    )
    return stored(
        labelled.join(smallest, "group_print").select("fingerprint", "group_print", "component_id"),
        "group-ids",
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Null and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows each keep their row. A null id stays null and never names a
    group that has another id. Other columns are not read."""
    prints = stored(
        docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
        "simhash",
    )
    groups = fingerprint_groups(prints, id_col, radius)
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest id (rows without an id come last, repeated rows count once).
    All columns are kept, whatever their names."""
    rows = stored(
        docs.select(
            F.struct("*").alias("row"),
            F.col(id_col).alias("id"),
            fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "simhash-rows",
    )
    narrow = rows.select("id", "fingerprint", "place")
    groups = fingerprint_groups(narrow, "id", radius)
    first = F.min(F.struct(F.col("id").isNull(), "id", "place")).alias("first")
    kept = stored(
        narrow.join(groups, "fingerprint").groupBy("group_print").agg(first).select("first.place"),
        "kept-rows",
    )
    # Of one size class with the rows themselves, so never broadcast.
    return rows.join(kept.hint("merge"), "place", "leftsemi").select("row.*")
