"""Models and metrics on inputs at the edge of what they can take."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression

from sparkwright.operators import evaluation
from sparkwright.plans import classifiers, specimens


def test_column_without_values_stays_null(spark):
    rows = spark.createDataFrame(
        [(1.0, None), (None, float("nan")), (3.0, None)], "full double, empty double"
    )
    out = specimens.impute_means(rows, ["full", "empty"]).collect()
    assert [r.full for r in out] == [1.0, 2.0, 3.0]
    assert [r.empty for r in out] == [None, None, None]


def test_two_species_make_two_classes(spark, sf_dir):
    rows = classifiers.labelled_rows(spark, sf_dir, ["rubra", "nivea"])
    model, predicted = classifiers.fit_and_predict(rows, LogisticRegression(), max_categories=20)
    assert model.stages[-1].numClasses == 2
    assert {r[0] for r in predicted.select("predicted_species").distinct().collect()} <= {"rubra", "nivea"}


def test_area_under_roc_of_billions(spark, monkeypatch):
    counts = spark.createDataFrame([(0.2, 0, 3 * 10**9), (0.8, 3 * 10**9, 0)], "score double, pos bigint, neg bigint")
    monkeypatch.setattr(evaluation, "score_counts", lambda *_: counts)
    assert evaluation.area_under_roc(counts).first().auc == pytest.approx(1.0)
