"""Array helpers that keep per-row work inside one task (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_value_counts(
    df: DataFrame,
    array_col: str,
    keep: list[str],
    value_name: str = "value",
    count_name: str = "count",
) -> DataFrame:
    """One row per row of ``df`` and distinct element of ``array_col``, with
    the element's number of occurrences in that row's array.

    Each row's array is sorted and scanned for runs of equal elements, so a
    line of many tokens never leaves its task and no shuffle is needed. Rows
    with an empty or null array give no rows: ``inline`` drops them, since a
    filter on the sorted array would build and sort it a second time.
    """
    s = "__sorted"
    st = "__starts"
    staged = df.select(*keep, F.sort_array(array_col).alias(s))
    staged = staged.withColumn(
        st,
        F.filter(
            F.transform(s, lambda _, i: i),
            lambda i: (i == 0) | ~F.get(s, i).eqNullSafe(F.get(s, i - 1)),
        ),
    )
    runs = F.zip_with(
        st,
        F.slice(st, 2, F.size(st)),
        lambda start, following: F.struct(
            F.get(s, start).alias(value_name),
            (F.coalesce(following, F.size(s)) - start).cast("long").alias(count_name),
        ),
    )
    return staged.select(*keep, F.inline(runs))
