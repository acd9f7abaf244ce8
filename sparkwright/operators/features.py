"""Vector feature jobs built on ``pyspark.ml.feature`` and ``pyspark.ml.stat``.

Results leave as ``array<double>`` columns (``vector_to_array``) so they can
be stored, compared and joined like any other column. Estimators gather only
per-slot statistics (bounded by the vector width) on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present(c: str | Column) -> Column:
    """Neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` are all present (not null, not NaN)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(c)
    return df.where(cond)


def assemble(df: DataFrame, columns: list[str], output: str = "vec") -> DataFrame:
    """Numeric columns into one vector column, slots named after the columns
    (the names travel as column metadata, so slicing by name works)."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="keep").transform(df)


def as_array(c: str) -> Column:
    return vector_to_array(F.col(c), "float64")


def few_values(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Distinct ``slot`` and ``value`` pairs of a partition. A slot stops
    growing at one value more than ``limit``, which is enough to rule it out."""
    found: dict[int, pa.Array] = {}
    for batch in batches:
        for slot, column in enumerate(batch.columns):
            known = found.get(slot)
            if known is None or len(known) <= limit:
                values = column if known is None else pa.concat_arrays([known, column])
                found[slot] = pc.unique(values)[: limit + 1]
    for slot, values in found.items():
        yield pa.RecordBatch.from_arrays([pa.array([slot] * len(values), pa.int32()), values], names=["slot", "value"])


def category_slots(rows: DataFrame, columns: list[str], limit: int) -> dict[int, list[float]]:
    """The columns with at most ``limit`` distinct values, by their position,
    with those values in the order of their categories: 0.0 first, then
    ascending.

    ``columns`` are doubles without nulls. Every task hands on ``limit`` + 1
    values a column at most, and the caller receives ``limit`` of them."""
    values = rows.select(*((F.col(c) + 0.0).alias(c) for c in columns)).mapInArrow(
        lambda batches: few_values(batches, limit), "slot int, value double"
    )
    slots = values.distinct().groupBy("slot").agg(F.collect_list("value").alias("values"))
    few = slots.where(F.size("values") <= limit).collect()
    return {row["slot"]: sorted(row["values"], key=lambda v: (v != 0.0, v)) for row in sorted(few)}


def recode_slots(rows: DataFrame, columns: list[str], categories: dict[int, list[float]]) -> DataFrame:
    """``rows`` with their category slots recoded to category numbers."""
    recoded = {}
    for slot, values in categories.items():
        numbers = F.create_map(*(F.lit(x) for k, v in enumerate(values) for x in (v, float(k))))
        recoded[columns[slot]] = numbers[F.col(columns[slot]) + 0.0]
    return rows.withColumns(recoded) if recoded else rows
