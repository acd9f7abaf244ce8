"""Database tables through Spark's JDBC source and sink.

Spark's ``partitionColumn``/``lowerBound``/``upperBound`` options only set
the stride of parallel reads; they do not filter. A bounded read therefore
passes explicit, non-overlapping predicates, one per parallel range, so no
row is lost or read twice at a seam whatever the number of ranges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, start: datetime, end: datetime, parts: int) -> list[str]:
    """``parts`` predicates covering the open interval (start, end) exactly:
    the first range is open at ``start``, the rest are half-open."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    step = (end - start) / parts
    edges = [start + step * i for i in range(parts)] + [end]
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    preds = []
    for i in range(parts):
        lo = f"TIMESTAMP '{edges[i].strftime(fmt)}'"
        hi = f"TIMESTAMP '{edges[i + 1].strftime(fmt)}'"
        op = ">" if i == 0 else ">="
        preds.append(f"{column} {op} {lo} AND {column} < {hi}")
    return preds


def read_time_window(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    start: datetime,
    end: datetime,
    parts: int = 2,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``start < column < end``, read over ``parts``
    parallel ranges."""
    return spark.read.jdbc(
        url,
        table,
        predicates=range_predicates(column, start, end, parts),
        properties=properties or {},
    )


def read_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """A whole database table."""
    return spark.read.jdbc(url, table, properties=properties or {})


def append_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to a database table, creating it if needed and never
    replacing existing rows. Each partition writes over its own connection
    with batched inserts."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
