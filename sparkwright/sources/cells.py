"""The wide-column cell model: one row per stored cell version,
``(row_key, family, qualifier, version, value)``.

A wide-column scan, an unpivoted table and a versioned store all meet in this
long layout, so the jobs on it are ordinary aggregations: the newest version
of a cell is ``max_by(value, version)``, a profile row is a conditional
aggregation per row key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.operators.buckets import merge_rows

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_SCHEMA = "row_key string, family string, qualifier string, version bigint, value binary"


def utf8_text(c: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Newest version and its value (as text) of every distinct cell."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max("version").alias("version"),
        F.max_by("value", "version").alias("value"),
    ).select(*CELL_KEY, "version", utf8_text(F.col("value")).alias("value"))


def cells_to_columns(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key: for each output column, the newest value (as text)
    of its ``(family, qualifier)`` cell, null when the row has none.

    A single conditional aggregation; no pivot pass over the distinct names."""
    aggs = []
    for name, (family, qualifier) in columns.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(
            utf8_text(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version")))).alias(name)
        )
    return cells.groupBy("row_key").agg(*aggs)


#: Milliseconds of versions that one task fills in for a row key: an hour.
SLICE = 3_600_000


def cell_history(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key and period in which none of its cells changed:
    ``valid_from``, ``valid_to`` (null for the present) and, for each output
    column, the value of its ``(family, qualifier)`` cell in that period.

    Every version of a chosen cell starts a period, even if it repeats the value
    before it. Of several values of one version the greatest counts. Values are
    carried forward within slices of time and from slice to slice, so that a row
    key with a long history is filled in by many tasks."""
    hits = {n: (F.col("family") == f) & (F.col("qualifier") == q) for n, (f, q) in columns.items()}
    # A struct tells a cell that holds null from a cell that is not there.
    versions = (
        cells.where(reduce(Column.__or__, hits.values()))
        .groupBy("row_key", F.floor(F.col("version") / SLICE).alias("slice"), "version")
        .agg(*(F.max(F.when(hit, F.struct("value"))).alias(name) for name, hit in hits.items()))
    )
    ends = versions.groupBy("row_key", "slice").agg(
        F.min("version").alias("first_version"),
        *(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("version"))).alias(name) for name in columns),
    )
    by_slice = Window.partitionBy("row_key").orderBy("slice")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        "row_key",
        "slice",
        F.lead("first_version").over(by_slice).alias("next_version"),
        *(F.last(name, ignorenulls=True).over(before).alias(f"{name}_before") for name in columns),
    )
    within = Window.partitionBy("row_key", "slice").orderBy("version")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    values = {n: F.coalesce(F.last(n, ignorenulls=True).over(upto), F.col(f"{n}_before")) for n in columns}
    return versions.join(carried, ["row_key", "slice"]).select(
        "row_key",
        F.col("version").alias("valid_from"),
        F.coalesce(F.lead("version").over(within), "next_version").alias("valid_to"),
        *(utf8_text(value["value"]).alias(name) for name, value in values.items()),
    )


def to_cells(
    rows: DataFrame, row_key: Column, family: str, columns: dict[str, Column]
) -> DataFrame:
    """Unpivot wide rows into ``(row_key, family, qualifier, value)`` text
    cells; a null value gives no cell, an empty string does."""
    staged = rows.select(
        row_key.alias("row_key"), *[c.cast("string").alias(q) for q, c in columns.items()]
    )
    return (
        staged.unpivot("row_key", list(columns), "qualifier", "value")
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value")
    )


def load_versioned(store_folder: str, puts: DataFrame) -> DataFrame:
    """Apply cell puts to a versioned store at ``store_folder``: every (row,
    family, qualifier, version) is kept once (of several values, the greatest)
    and older versions are not replaced. Loading the same puts again, or in
    another order or split, leaves the store unchanged. A load reads and writes
    only the buckets of rows that it has puts for. Returns the store."""
    return merge_rows(
        store_folder,
        puts.select(*CELL_KEY, "version", "value"),
        ["row_key"],
        CELL_SCHEMA,
        lambda cells: cells.groupBy(*CELL_KEY, "version").agg(F.max("value").alias("value")),
    )
