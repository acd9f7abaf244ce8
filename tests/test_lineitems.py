"""Category slots of the line items."""

from __future__ import annotations

import glob
import os

import pytest

from sparkwright.operators.features import category_slots, recode_slots
from sparkwright.plans import lineitems
from sparkwright.session import checkpoint_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_slots_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    found = lineitems.lineitem_category_slots(spark, d)
    assert_same_rows(found, d, lineitems.LINEITEM_CATEGORY_SLOTS_SQL)
    latest = max(glob.glob(f"{checkpoint_root(spark)}/lineitem-recoded-*"), key=os.path.getmtime)
    recoded = spark.read.parquet(latest)
    for slot, count in found.groupBy("slot").count().collect():
        assert recoded.select(lineitems.SLOTS[slot]).distinct().count() == count


def test_zero_comes_first_and_wide_slots_are_left_alone(spark):
    rows = [(float(k % 3 - 1), float(k), -0.0 if k % 2 else 5.0) for k in range(40)]
    table = spark.createDataFrame(rows, "a double, b double, c double").repartition(4)
    categories = category_slots(table, ["a", "b", "c"], 3)
    assert categories == {0: [0.0, -1.0, 1.0], 2: [0.0, 5.0]}
    recoded = {tuple(r) for r in recode_slots(table, ["a", "b", "c"], categories).collect()}
    assert recoded == {({0: 1.0, 1: 0.0, 2: 2.0}[k % 3], float(k), 0.0 if k % 2 else 1.0) for k in range(40)}
    assert category_slots(table.where("false"), ["a", "b", "c"], 3) == {}
