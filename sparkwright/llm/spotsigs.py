"""Document fingerprints from spot signatures.

Common words are spread evenly over running text. At each of them, the chain
of the next content words forms a signature, and a document's fingerprint is
the set of its signatures. Where common words are far apart, as in tables, lists
and other languages, content words chosen by their hash start chains as well, so
the signatures cover the whole text. Fingerprints are compared by Jaccard likeness; two
sets whose lengths lie too far apart are settled by their lengths alone.

To find alike documents in a table, the sets are partitioned by length, so that
a set only meets those of its own partition and the next one, and indexed by
their rarest signatures: alike sets have one of the few in common that more than
the allowed part of either set could not do without.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.components import connected_components
from sparkwright.operators.layout import stored

#: Words that start a signature: articles and forms of "to be".
ANCHORS = frozenset(
    "a an the is was are der die das ein eine ist le la les un une est el los las una es".split()
)
#: Further common words that a chain passes over.
PASSED_OVER = frozenset(
    "and or of to in on at by for from with as it that this be he she you not but have has had "
    "und oder von zu mit im den dem des für auf nicht sich "
    "et ou de du des en dans pour par que qui pas sur "
    "y o del al que por para con se su no lo".split()
)
#: Content words in a chain.
CHAIN_WORDS = 2
#: Content words in a row, without an anchor, of which one at least starts a chain.
STRETCH = 8
#: Sets with one rare signature that a single task compares with each other.
GROUP_SETS = 500
WORDS = re.compile(r"[^\W_]+")


def chosen_starts(content: list[str], anchors: list[int]) -> list[int]:
    """Places of the words with the smallest hash of any ``STRETCH`` content
    words in a row that no anchor parts; ``anchors`` are the places of the
    content words behind anchors.

    The choice depends on nearby words only, so an edit elsewhere in the text
    leaves it as it is."""
    if len(content) < STRETCH:
        return []
    passed = np.bincount(anchors, minlength=len(content)).cumsum()
    whole = np.flatnonzero(passed[: len(content) - STRETCH + 1] == passed[STRETCH - 1 : len(content)])
    if not len(whole):
        return []
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, content), np.uint32, len(content))
    rows = np.lib.stride_tricks.sliding_window_view(hashes, STRETCH)
    return np.unique(whole + rows[whole].argmin(axis=1)).tolist()


def spot_signatures(text: str) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text, never empty.

    The start of the text counts as an anchor, so a short text without common
    words has a signature too; a text without words has one of its whole self."""
    words = WORDS.findall(text.lower())
    if not words:
        words = [text]
    content = [w for w in words if w not in ANCHORS and w not in PASSED_OVER] or words
    chains, at, anchors = {" ".join(["", *content[:CHAIN_WORDS]])}, 0, [0]
    for word in words:
        if word in ANCHORS:
            chains.add(" ".join([word, *content[at : at + CHAIN_WORDS]]))
            anchors.append(at)
        elif word not in PASSED_OVER:
            at += 1
    for start in chosen_starts(content, anchors):
        chains.add(" ".join(content[start : start + 1 + CHAIN_WORDS]))
    digest = xxhash.xxh32_intdigest
    return np.unique(np.array([digest(c) for c in chains], "<u4"))


def fingerprint_text(signatures: np.ndarray) -> str:
    """A signature set as text: base64 of its sorted 32-bit integers."""
    return base64.b64encode(signatures.tobytes()).decode()


def fingerprint_set(fingerprint: str) -> np.ndarray:
    """The signature set that ``fingerprint_text`` wrote."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(left: np.ndarray, right: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets, or 0 where it is below
    ``at_least``.

    The shorter set bounds what both can share, so sets of very different
    lengths are settled without comparing them."""
    short, long = sorted((len(left), len(right)))
    if not long or short < at_least * long:
        return 0.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    found = shared / (short + long - shared)
    return found if found >= at_least else 0.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; a null text counts as empty."""

    @F.arrow_udf("string")
    def spot(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(spot_signatures(t or "")) for t in texts.to_pylist()], pa.string())

    return spot(text)


def compare_texts(text: Column, *others: Column) -> Column:
    """Compare a text column with other versions of it, each text read once.

    Returns a struct of the text's ``fingerprint``, the fingerprints of the
    ``others`` and the text's ``likeness`` to each of them. Null texts count as
    empty."""

    @F.arrow_udf("struct<fingerprint: string, others: array<string>, likeness: array<double>>")
    def compare(*columns: pa.Array) -> pa.Array:
        found = []
        for texts in zip(*columns):
            own, *rest = (spot_signatures(t.as_py() or "") for t in texts)
            found.append((fingerprint_text(own), [fingerprint_text(r) for r in rest], [likeness(own, r) for r in rest]))
        prints, theirs, alike = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [
                pa.array(prints, pa.string()),
                pa.array(theirs, pa.list_(pa.string())),
                pa.array(alike, pa.list_(pa.float64())),
            ],
            ["fingerprint", "others", "likeness"],
        )

    return compare(text, *others)


def signature_list(text: Column) -> Column:
    """Signatures of a text column as a sorted list; a null text counts as empty."""

    @F.arrow_udf("array<long>")
    def spot(texts: pa.Array) -> pa.Array:
        return pa.array([spot_signatures(t.as_py() or "").astype(np.int64) for t in texts], pa.list_(pa.int64()))

    return spot(text)


def link_group(numbers: list[int], sets: list[np.ndarray], at_least: float) -> list[tuple[int, int]]:
    """Links that connect all sets of a group that are alike.

    Sets that are linked already, if by way of others, are not compared."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order])
    part, links = np.arange(len(order)), []
    for k, one in enumerate(order):
        upto = np.searchsorted(sizes, sizes[k] / at_least + 1e-9, "right")
        for other in range(k + 1, upto):
            if part[other] != part[k] and likeness(sets[one], sets[order[other]], at_least):
                links.append((numbers[one], numbers[order[other]]))
                part[part == part[other]] = part[k]
    return links


def link_sets(batches: Iterator[pa.RecordBatch], at_least: float) -> Iterator[pa.RecordBatch]:
    """Links within each group of a partition sorted by group."""
    last, numbers, sets = None, [], []
    for batch in batches:
        for group, number, signatures in zip(*batch.columns):
            if group.as_py() != last:
                yield as_links(link_group(numbers, sets, at_least))
                last, numbers, sets = group.as_py(), [], []
            numbers.append(number.as_py())
            sets.append(signatures.values.to_numpy())
    yield as_links(link_group(numbers, sets, at_least))


def as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def rare_signatures(sets: DataFrame, at_least: float) -> DataFrame:
    """Per set the signatures it is found by: ``number``, ``size``, ``signature``.

    Ordered from rare to frequent, two alike sets share one of the first
    ``size`` - ceil(``at_least`` * ``size``) + 1 of either. Signatures of a single
    set come first in that order and find nothing, so most sets drop out here."""
    each = sets.select("number", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    shared = each.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    known = each.join(shared, "signature").groupBy("number", "size").agg(
        F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("known")
    )
    needed = F.col("size") - F.ceil(at_least * F.col("size") - 1e-9) + 1
    wanted = F.greatest(needed - (F.col("size") - F.size("known")), F.lit(0)).cast("int")
    return known.select("number", "size", F.explode(F.slice("known", 1, wanted)).alias("one")).select(
        "number", "size", "one.signature"
    )


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: float = 0.8
) -> DataFrame:
    """One row per document: its id and ``group_id``, the smallest id of all
    documents that links of a Jaccard likeness of ``at_least`` lead to.

    No link is missed. Equal signature sets are compared once, and a group of
    alike ones costs links in proportion to its size. Null and empty texts are
    alike. A null id stays null and names a group only where no other id does."""
    prints = stored(docs.select(F.col(id_col).alias("id"), signature_list(F.col(text_col)).alias("signatures")), "signatures")
    sets = stored(
        prints.groupBy("signatures").agg(F.min("id").alias("first_id")).withColumn("number", F.monotonically_increasing_id()),
        "signature-sets",
    )
    partition = F.floor(F.log("size") / math.log(1 / at_least) + 1e-9)
    keyed = stored(
        rare_signatures(sets, at_least).select(
            "number", F.explode(F.array(partition, partition + 1)).alias("partition"), "signature"
        ),
        "rare-signatures",
    )
    key = ["signature", "partition"]
    counted = keyed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).cast("int").alias("parts"), F.count(F.lit(1)).alias("sets"))
    own = F.pmod(F.hash("number"), F.col("parts"))
    dealt = (
        keyed.join(counted.where("sets > 1"), key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")).alias("group"), "number")
        .join(sets.select("number", "signatures"), "number")
        .select("group", "number", "signatures")
    )
    links = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(
        lambda batches: link_sets(batches, at_least), "a long, b long"
    )
    members = connected_components(links).select(F.col("node").alias("number"), "component")
    placed = stored(
        sets.join(members, "number", "left").withColumn("component", F.coalesce("component", "number")), "alike-sets"
    )
    named = placed.groupBy("component").agg(F.min("first_id").alias("group_id"))
    groups = placed.join(named, "component").select("signatures", "group_id")
    return prints.join(groups, "signatures").select(F.col("id").alias(id_col), "group_id")
