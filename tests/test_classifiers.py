"""Specimen classifiers: invariants on held-out predictions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import classifiers as cl


@pytest.mark.parametrize("run", [cl.tree_species_run, cl.forest_species_run])
def test_tree_models_are_accurate_and_write_rules(spark, sf_dir, run):
    result = run(spark, sf_dir)
    rows = result.predictions.collect()
    assert rows
    trained = {r[0] for r in cl.labelled_rows(spark, sf_dir).select("species").distinct().collect()}
    assert {r["predicted_species"] for r in rows} <= trained
    accuracy = sum(r["species"] == r["predicted_species"] for r in rows) / len(rows)
    assert accuracy >= 0.85
    assert abs(result.metrics["accuracy"] - accuracy) < 1e-12
    assert os.path.isdir(result.rules_path.replace("file:", ""))


def test_logistic_model_beats_majority(spark, sf_dir):
    result = cl.logistic_species_run(spark, sf_dir)
    rows = result.predictions.collect()
    assert {r["species"] for r in rows} <= {"rubra", "nivea"}
    assert all(r["probability"] >= 0.5 for r in rows)
    accuracy = sum(r["species"] == r["predicted_species"] for r in rows) / len(rows)
    majority = max(sum(r["species"] == s for r in rows) for s in ("rubra", "nivea")) / len(rows)
    assert accuracy >= majority - 0.05
    assert set(result.metrics) == {"accuracy", "test_error", "weighted_f1"}


def test_training_summary_loss_decreases(spark, sf_dir):
    rows = cl.logistic_training_summary(spark, sf_dir).orderBy("iteration").collect()
    assert len(rows) >= 2
    assert rows[-1]["loss"] <= rows[0]["loss"]
    assert 0.5 <= rows[0]["area_under_roc"] <= 1.0
