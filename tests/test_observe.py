"""Observed side totals: exact, and harmless to the caller's session."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparkwright.operators.observe import copy_with_match_audit, copy_with_totals
from sparkwright.plans import classifiers


def test_totals_and_audit_then_ml_evaluation(spark, sf_dir, scratch):
    ratings = spark.read.parquet(f"{sf_dir}/ratings.parquet")
    totals = copy_with_totals(ratings, "rating", os.path.join(scratch, "copy"))
    row = ratings.agg(F.count(F.lit(1)), F.sum(F.col("rating").cast("double"))).first()
    assert totals.n_rows == row[0] and abs(totals.total - row[1]) < 1e-6
    lines = spark.read.parquet(f"{sf_dir}/text_lines.parquet")
    audit = copy_with_match_audit(lines, "value", "h", os.path.join(scratch, "lines"))
    assert audit.n_matches == lines.where(F.col("value").contains("h")).count()
    assert audit.matches.agg(F.sum("n")).first()[0] == audit.n_matches
    # Evaluators that ship the session in task closures still work afterwards.
    summary = classifiers.logistic_training_summary(spark, sf_dir).collect()
    assert summary
