"""Jobs over ``lineitem``: the priced lines of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.features import category_slots, complete_rows, recode_slots
from sparkwright.operators.layout import stored
from sparkwright.session import read_table

SLOTS = ["l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_category_slots(spark: SparkSession, data_dir: str, max_categories: int = 10) -> DataFrame:
    """The numeric slots with few distinct values, which a model should treat
    as categories, and the values of each category.

    The lines without missing values are stored with those slots recoded."""
    items = read_table(spark, data_dir, "lineitem").select(*(F.col(c).cast("double").alias(c) for c in SLOTS))
    complete = complete_rows(items, SLOTS)
    categories = category_slots(complete, SLOTS, max_categories)
    stored(recode_slots(complete, SLOTS, categories), "lineitem-recoded")
    rows = [(slot, k, value) for slot, values in categories.items() for k, value in enumerate(values)]
    return spark.createDataFrame(rows, "slot int, category int, value double")


LINEITEM_CATEGORY_SLOTS_SQL = """
WITH i AS (SELECT l_linenumber::DOUBLE AS a, l_quantity::DOUBLE AS b, l_extendedprice::DOUBLE AS c,
                  l_discount::DOUBLE AS d, l_tax::DOUBLE AS e FROM lineitem),
v AS (SELECT DISTINCT unnest([0, 1, 2, 3, 4]) AS slot, unnest([a, b, c, d, e]) + 0.0 AS value FROM i
      WHERE NOT (isnan(a) OR isnan(b) OR isnan(c) OR isnan(d) OR isnan(e)) AND a + b + c + d + e IS NOT NULL)
SELECT slot::INTEGER AS slot, (row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1)::INTEGER AS category,
       value
FROM v QUALIFY count(*) OVER (PARTITION BY slot) <= 10
"""
