"""Allow and block rules for URLs, looked up in a memory-mapped digest array.

Rules are kept as one sorted array of 64-bit digests with their full strings
beside it. The files travel to every executor once, where all tasks map the
same pages. A URL's possible rules (its host and each parent domain, with as
much of the path as some rule has) are hashed and found by binary search, a
batch at a time; the stored string then confirms each hit, so two strings with
one digest are never confused.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.store import file_system
from sparkwright.session import run_folder


class RuleTable:
    """Rules read from the files that ``publish_rules`` wrote.

    A rule is ``host/path``; it fits that host and its subdomains where the
    URL's path starts with the rule's."""

    def __init__(self, folder: str, name: str):
        def load(part: str) -> np.ndarray:
            path = os.path.join(folder, f"{name}-{part}.npy")
            return np.load(path, mmap_mode="r" if os.path.getsize(path) > 128 else None)

        self.digests, self.ends, self.text, self.blocks, self.path_sizes = map(load, PARTS)

    def rule(self, at: int) -> bytes:
        return self.text[self.ends[at] : self.ends[at + 1]].tobytes()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Index of each key's rule, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(keys), -1)
        hits = np.flatnonzero(at < len(self.digests))
        hits = hits[self.digests[at[hits]] == digests[hits]]
        for k in hits.tolist():
            place = int(at[k])
            while place < len(self.digests) and self.digests[place] == digests[k]:
                if self.rule(place) == keys[k]:
                    found[k] = place
                    break
                place += 1
        return found

    def longest(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """Index of the longest rule that fits each host and path, or -1."""
        keys: list[bytes] = []
        owner: list[int] = []
        for k, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.split(".")
            starts = {path[:n] for n in self.path_sizes.tolist() if n <= len(path)}
            for cut in range(len(labels)):
                domain = ".".join(labels[cut:])
                keys.extend(f"{domain}{start}".encode() for start in starts)
                owner.extend([k] * len(starts))
        found = self.find(keys)
        best, size = np.full(len(hosts), -1), np.full(len(hosts), -1)
        for k in np.flatnonzero(found >= 0).tolist():
            if len(keys[k]) > size[owner[k]]:
                best[owner[k]], size[owner[k]] = found[k], len(keys[k])
        return best


#: Files of a rule table.
PARTS = ["digests", "ends", "text", "blocks", "path-sizes"]


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write ``(verdict, host, path)`` rules as a digest array in the shared
    work folder and send its files to all executors. Returns the table's name.

    The verdict is ``allow`` or ``block``; of two verdicts for one host and
    path, the later counts."""
    table = {f"{host.lower()}{path}".encode(): (verdict == "block", len(path)) for verdict, host, path in rules}
    keys = sorted(table, key=lambda k: (xxhash.xxh64_intdigest(k), k))
    arrays = [
        np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64),
        np.cumsum([0, *map(len, keys)]),
        np.frombuffer(b"".join(keys), np.uint8),
        np.array([table[k][0] for k in keys], bool),
        np.array(sorted({table[k][1] for k in keys}), np.int64),
    ]
    folder = run_folder(spark, "url-rules")
    name = os.path.basename(folder)
    for part, array in zip(PARTS, arrays):
        files, path = file_system(spark, f"{folder}/{name}-{part}.npy")
        saved = io.BytesIO()
        np.save(saved, array)
        out = files.create(path)
        out.write(saved.getvalue())
        out.close()
        spark.sparkContext.addFile(files.makeQualified(path).toString())
    return name


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]],
    url_col: str = "url",
    otherwise: str = "allow",
) -> DataFrame:
    """Each row of ``pages`` as struct ``row`` with its url's ``host``,
    ``path``, the ``rule`` that decides (null: none fits) and the ``verdict``.

    The longest fitting rule decides, and of equally long ones that with the
    longer host; a URL that is in no rule gets ``otherwise``, as does a null or
    malformed one. Repeated rows are judged alike, whole URLs whatever their
    length, and an empty table gives an empty result. No row is shuffled."""
    name = publish_rules(pages.sparkSession, rules)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        table = RuleTable(SparkFiles.getRootDirectory(), name)
        best = table.longest(hosts.to_pylist(), paths.to_pylist()).tolist()
        found = [None if k < 0 else table.rule(k).decode() for k in best]
        verdicts = [otherwise if k < 0 else "block" if table.blocks[k] else "allow" for k in best]
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"]
        )

    parts = pages.select(
        F.struct("*").alias("row"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
    )
    return parts.withColumn("found", decide("host", "path")).select(
        "row", "host", "path", "found.rule", "found.verdict"
    )
