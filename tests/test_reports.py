"""Tables that runs store beside their result."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from sparkwright.plans import classifiers, labeled, ratings, specimens
from sparkwright.session import checkpoint_root
from tests.oracle import assert_same_rows


def newest(spark, job, name: str):
    """The table called ``name`` that running ``job`` adds."""
    pattern = f"{checkpoint_root(spark).removeprefix('file:')}/{name}-*"
    before = set(glob.glob(pattern))
    job()
    (folder,) = set(glob.glob(pattern)) - before
    return spark.read.parquet(folder)


def figures(spark, job, name: str) -> dict[str, float]:
    return {r.figure: r.value for r in newest(spark, job, name).collect()}


def test_rejected_lines_are_stored(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/labeled_lines.parquet").where("file_name like 'train-%'")
    job = lambda: labeled.labeled_lines_parse(spark, sf_dir)
    rejected = newest(spark, job, "rejected-training-lines")
    assert rejected.columns == ["file_name", "line_no", "value", "reason"]
    assert rejected.count() + job().count() == lines.count() and rejected.count() > 0
    assert figures(spark, job, "labeled-lines-report") == {"rejected_lines": rejected.count()}


def test_dropped_rows_and_metrics_are_reported(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/specimens.parquet").count()
    found = figures(spark, lambda: specimens.specimen_assemble(spark, sf_dir), "specimen-assemble-report")
    assert found["dropped_rows"] > 0 and sum(found.values()) == rows
    found = figures(spark, lambda: classifiers.species_tree_classify(spark, sf_dir), "tree-species-report")
    assert found["accuracy"] > 0.5 and abs(found["accuracy"] + found["test_error"] - 1) < 1e-9
    found = figures(spark, lambda: ratings.ratings_load_validate(spark, sf_dir), "ratings-load-report")
    assert found["rows_read"] == found["clean_rows"] + found["repeated_rows"] + found["quarantined_rows"]


def test_category_slots_list_every_value(spark, sf_dir):
    found = specimens.specimen_category_slots(spark, sf_dir, 60).toPandas()
    complete = specimens.assembled(spark, sf_dir).select("features").toPandas()
    for slot, name in enumerate(specimens.MEASUREMENTS):
        values = {row[slot] for row in complete.features}
        assert set(found[found.measurement == name].value) == (values if len(values) <= 60 else set())
    assert len(found)


def test_half_stars_match_sql(spark, sf_dir):
    assert_same_rows(ratings.ratings_half_stars(spark, sf_dir), sf_dir, ratings.RATINGS_HALF_STARS_SQL)
