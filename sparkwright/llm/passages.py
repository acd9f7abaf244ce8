"""Removal of long passages that an earlier document already holds.

Every window of consecutive words has an anchor: the short word sequence in it
with the smallest hash. Neighbouring windows mostly share their anchor, so a
text is a row of passages, one per anchor, and equal windows always lie in
passages with the same anchor. Only passages whose anchor occurs in several
documents can hold a repeated window. Equal passages are looked at once.

The different passages behind shared anchors are the reference. It is cut into
shards by anchor, and each shard's task turns its passages into a suffix
automaton, smallest ids first: a passage is streamed through the automaton of
those before it, whose matching statistics say where it repeats a whole window
of an earlier document, and is then added. So no document meets a shard that
cannot hold its words. Where very many documents put different words around
one anchor, as around a licence, the windows are grouped by their hashes
instead, which no single task has to hold: first the words that a few
neighbouring windows have in common, then the windows of those that recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.words import each_text
from sparkwright.operators.layout import stored

#: Words of an anchor.
ANCHOR_WORDS = 16
#: Different passages behind one anchor that enter an automaton.
ANCHOR_PASSAGES = 200
#: Passages of a reference shard, about.
SHARD_PASSAGES = 1000
#: Neighbouring windows whose common words are looked up before each of them.
BLOCK_WINDOWS = 6
#: Odd, so that its powers can be divided by modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def hash_words(text: bytes | None) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text."""
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class Stretches:
    """Hashes of any stretch of a text, from the hashes of its ``words``."""

    def __init__(self, words: np.ndarray):
        self.words = words
        powers = np.full(len(words) + 1, BASE, np.uint64)
        powers[0] = 1
        self.upto = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers.cumprod()[:-1], out=self.upto[1:])
        powers[1:] = pow(BASE, -1, 1 << 64)
        self.shift = powers.cumprod()

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``start`` up to ``end``."""
        return (self.upto[end] - self.upto[start]) * self.shift[start]


def passages(text: Stretches, window: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and hash of each passage."""
    count = len(text.words) - window + 1
    if count < 1:
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    size = min(ANCHOR_WORDS, window)
    places = np.arange(len(text.words) - size + 1)
    anchors = text.hash(places, places + size)
    around = np.lib.stride_tricks.sliding_window_view(anchors, window - size + 1)
    chosen = np.arange(count) + np.concatenate(
        [around[k : k + 4096].argmin(axis=1) for k in range(0, count, 4096)]
    )
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    windows = np.diff(np.append(first, count))
    return first, windows, anchors[chosen[first]], text.hash(first, first + windows + window - 1)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def list_passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The passages of every document of ``id``, ``version``, ``text``."""
    for batch in batches:
        for doc, version, text in zip(batch.column(0), batch.column(1), each_text(batch.column(2))):
            first, windows, anchors, whole = passages(Stretches(hash_words(text)), window)
            if len(first):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(first), doc.as_py(), np.int64)),
                        pa.array(np.full(len(first), version.as_py(), np.int32)),
                        pa.array(first.astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        signed(anchors),
                        signed(whole),
                    ],
                    names=["id", "version", "start", "windows", "anchor", "whole"],
                )


class SuffixAutomaton:
    """All stretches of the texts added so far, and the first text that holds each."""

    def __init__(self):
        self.onward: list[dict[int, int]] = [{}]
        self.shorter, self.length, self.first = [-1], [0], [None]

    def state(self, onward: dict[int, int], shorter: int, length: int, first: int) -> int:
        self.onward.append(onward)
        self.shorter.append(shorter)
        self.length.append(length)
        self.first.append(first)
        return len(self.length) - 1

    def split(self, before: int, word: int) -> int:
        """The state that ``word`` leads to from ``before``, made to hold no
        stretch longer than that."""
        old, length = self.onward[before][word], self.length[before] + 1
        if self.length[old] == length:
            return old
        new = self.state(dict(self.onward[old]), self.shorter[old], length, self.first[old])
        self.shorter[old] = new
        while before >= 0 and self.onward[before].get(word) == old:
            self.onward[before][word] = new
            before = self.shorter[before]
        return new

    def add(self, words: list[int], name: int) -> None:
        """Add a text; names must not fall from one text to the next."""
        last = 0
        for word in words:
            if word in self.onward[last]:
                last = self.split(last, word)
                continue
            new, before = self.state({}, 0, self.length[last] + 1, name), last
            while before >= 0 and word not in self.onward[before]:
                self.onward[before][word] = new
                before = self.shorter[before]
            if before >= 0:
                self.shorter[new] = self.split(before, word)
            last = new

    def repeats(self, words: list[int], name: int, window: int) -> list[int]:
        """Starts of the windows that a text of a smaller name holds."""
        state = matched = 0
        found = []
        for end, word in enumerate(words, 1):
            while state and word not in self.onward[state]:
                state = self.shorter[state]
                matched = self.length[state]
            if word in self.onward[state]:
                state, matched = self.onward[state][word], matched + 1
            while state and self.length[self.shorter[state]] >= window:
                state = self.shorter[state]
                matched = self.length[state]
            if matched >= window and self.first[state] < name:
                found.append(end - window)
        return found


SPAN = "id long, version int, start int, end int"
REFERENCE = "anchor long, many boolean, id long, version int, start int, words array<long>"


def read_reference(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word hashes of the listed passages of every document."""
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
    names = ["anchor", "many", "id", "version", "start", "words"]
    for batch in batches:
        for doc, version, text, listed in zip(*batch.columns[:2], each_text(batch.column(2)), batch.column(3)):
            words = hash_words(text).view(np.int64)
            rows = [
                (p["anchor"], p["many"], doc.as_py(), version.as_py(), p["start"], words[p["start"] : p["start"] + p["windows"] + window - 1])
                for p in listed.as_py()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Spans of a shard's passages that an earlier document holds."""
    automaton, spans = SuffixAutomaton(), []
    for row in shard.sort_by([("id", "ascending")]).to_pylist():
        for start in automaton.repeats(row["words"], row["id"], window):
            begin = row["start"] + start
            spans.append((row["id"], row["version"], begin, begin + window))
        automaton.add(row["words"], row["id"])
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    columns = zip(*spans) if spans else [[]] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "version", "start", "end"])


BLOCK = "anchor long, block int, core long, id long, version int, windows array<struct<start: int, whole: long>>"


def list_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The windows of a reference table's passages in blocks of neighbours: the
    hash of every window, and of the ``core`` that a block's windows share.

    Blocks are counted from the anchor, so equal windows lie in equal blocks."""
    size = min(ANCHOR_WORDS, window)
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("whole", pa.int64())]))]
    names = ["anchor", "block", "core", "id", "version", "windows"]
    for batch in batches:
        rows = []
        for anchor, _, doc, version, start, words in zip(*batch.columns):
            text = Stretches(words.values.to_numpy().view(np.uint64))
            at = np.arange(len(text.words) - window + 1)
            ahead = np.arange(at[-1], len(text.words) - size + 1)
            anchored = text.hash(ahead, ahead + size).view(np.int64) == anchor.as_py()
            place = ahead[anchored.argmax()]
            blocks = (place - at) // BLOCK_WINDOWS
            whole = text.hash(at, at + window).view(np.int64)
            for block in np.unique(blocks):
                core = place - block * BLOCK_WINDOWS
                core = text.hash(np.array([core]), np.array([core - BLOCK_WINDOWS + 1 + window])).view(np.int64)[0]
                own = blocks == block
                listed = list(zip((at[own] + start.as_py()).tolist(), whole[own].tolist()))
                rows.append((anchor.as_py(), block, core, doc.as_py(), version.as_py(), listed))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def shared_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key occurs under several ids, with the smallest, ``first_id``."""
    ids = rows.groupBy(*key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return rows.join(ids.where("last_id > first_id").drop("last_id"), key)


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Spans ``start`` to ``end`` of words that windows repeated from a smaller
    id cover, for ``docs`` of ``id``, ``version`` and ``text``."""
    kinds = "id long, version int, start int, windows int, anchor long, whole long"
    listed = stored(docs.where("id IS NOT NULL").mapInArrow(lambda b: list_passages(b, window), kinds), "passages")
    passage = ["anchor", "whole", "windows"]
    different = stored(
        listed.groupBy(*passage).agg(F.min(F.struct("id", "version", "start")).alias("first"), F.max("id").alias("last")),
        "different-passages",
    )
    copied = different.where("last > first.id").select(*passage, F.col("first.id").alias("first_id"))
    copies = listed.join(copied, passage).where("id > first_id")
    spans = copies.select("id", "version", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))

    behind = different.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("kinds"), F.min("first.id").alias("low"), F.max("last").alias("high")
    )
    shared = behind.where("kinds > 1 AND low < high").select("anchor", (F.col("kinds") > ANCHOR_PASSAGES).alias("many"))
    wanted = (
        different.join(shared, "anchor")
        .select("first.*", "windows", "anchor", "many")
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("start", "windows", "anchor", "many")).alias("listed"))
    )
    reference = stored(
        docs.join(wanted, ["id", "version"])
        .select("id", "version", "text", "listed")
        .mapInArrow(lambda b: read_reference(b, window), REFERENCE)
        .dropDuplicates(["id", "version", "start"]),
        "reference-passages",
    )
    few = reference.where("NOT many")
    shards = 1 + few.count() // SHARD_PASSAGES
    in_shards = (
        few.groupBy(F.pmod(F.hash("anchor"), F.lit(shards)).alias("shard"))
        .applyInArrow(lambda shard: repeats_in_shard(shard, window), SPAN)
    )
    blocks = stored(reference.where("many").mapInArrow(lambda b: list_blocks(b, window), BLOCK), "window-blocks")
    windows = shared_rows(blocks, ["anchor", "block", "core"]).select("anchor", "id", "version", F.inline("windows"))
    around_many = (
        shared_rows(windows, ["anchor", "whole"])
        .where("id > first_id")
        .select("id", "version", "start", (F.col("start") + window).alias("end"))
    )
    return spans.unionByName(in_shards).unionByName(around_many)


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with ``kept``, its words without
    those covered by ``window`` consecutive words that also stand in a document
    with a smaller id, joined by one space; ``n_words`` and ``n_removed``.

    Words are separated by ASCII white space; windows are judged before
    anything is removed. Rows with one id are versions of one document and
    leave each other alone. A row without an id stays whole and removes
    nothing elsewhere. Null and empty texts have no words."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.hash(text_col).alias("version"),
        F.col(text_col).alias("text"),
    )
    spans = repeated_spans(rows.select("id", "version", "text"), window)
    of_doc = spans.groupBy("id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("struct<kept: string, n_words: long, n_removed: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for text, covered in zip(each_text(texts), spans):
            words = (text or b"").split()
            left = words
            if covered.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, covered.values.field("start").to_numpy(), 1)
                np.add.at(change, covered.values.field("end").to_numpy(), -1)
                left = [w for w, depth in zip(words, change.cumsum().tolist()) if not depth]
            kept.append(b" ".join(left))
            counts.append(len(words))
            removed.append(len(words) - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            ["kept", "n_words", "n_removed"],
        )

    joined = rows.join(of_doc, ["id", "version"], "left")
    return joined.select("row", cut("text", "spans").alias("cut")).select("row", "cut.*")
