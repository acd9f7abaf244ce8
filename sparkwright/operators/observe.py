"""Side results gathered while rows pass through another job.

``DataFrame.observe`` attaches aggregate metrics to the plan; Spark reports
them once the action that writes the rows has finished, counting the result
of each partition once even when a task is retried. Unbounded side results
(such as a set of distinct lines) are never collected: they are written in
the same scan as part of the main output and read back as a table.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@contextmanager
def observing_session(rows: DataFrame):
    """``rows`` re-bound to a child session, in which observations are made.

    Attaching an ``Observation`` gives a session state that cannot be
    serialised; jobs that ship the session inside task closures (some
    ``pyspark.ml`` evaluators do) would then fail. The child session shares
    the Spark context, cached data and settings but keeps that state away
    from the caller's session. The rows reach it through a global temporary
    view, which is dropped afterwards."""
    parent = rows.sparkSession
    child = parent.newSession()
    for key, value in parent.conf.getAll.items():
        try:
            child.conf.set(key, value)
        except Exception:
            continue  # static settings are shared already
    name = f"observed_{uuid.uuid4().hex[:12]}"
    rows.createOrReplaceGlobalTempView(name)
    try:
        yield child.table(f"global_temp.{name}")
    finally:
        parent.catalog.dropGlobalTempView(name)


@dataclass
class MatchAudit:
    n_matches: int
    matches: DataFrame  # value, n


def copy_with_match_audit(
    rows: DataFrame, column: str, q: str, folder: str
) -> MatchAudit:
    """Copy ``rows`` to Parquet at ``folder`` and, in the same scan, count the
    rows whose ``column`` contains ``q``.

    The copy is partitioned by a ``matched`` flag, so the distinct matching
    values (with how many rows hold each) come from the matched partition of
    the written table alone, without re-reading the source.
    """
    hit = F.col(column).contains(q)
    obs = Observation("match_audit")
    with observing_session(rows) as bound:
        flagged = bound.withColumn("matched", F.coalesce(hit, F.lit(False))).observe(
            obs, F.count_if(F.col("matched")).alias("n_matches")
        )
        flagged.write.mode("errorifexists").partitionBy("matched").parquet(folder)
        n = obs.get["n_matches"]
    spark = rows.sparkSession
    written = spark.read.parquet(folder)
    matches = (
        written.where(F.col("matched").cast("string") == "true")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return MatchAudit(n_matches=int(n), matches=matches)


@dataclass
class CopyTotals:
    n_rows: int
    total: float | None


def copy_with_totals(rows: DataFrame, value_col: str, folder: str) -> CopyTotals:
    """Copy ``rows`` to Parquet at ``folder`` and gather the row count and the
    sum of non-null ``value_col`` during that write, without a second scan."""
    obs = Observation("copy_totals")
    with observing_session(rows) as bound:
        observed = bound.observe(
            obs,
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col(value_col).cast("double")).alias("total"),
        )
        observed.write.mode("errorifexists").parquet(folder)
        metrics = obs.get
    return CopyTotals(n_rows=int(metrics["n_rows"]), total=metrics["total"])
