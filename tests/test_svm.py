"""LIBSVM jobs: parsing, score evaluation, chi-square tests and regressions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.functions.stats import chi2_survival
from sparkwright.operators import evaluation
from sparkwright.plans import svm
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (svm.svm_lines_load, svm.SVM_LINES_LOAD_SQL),
    (svm.svm_roc_curve, svm.SVM_ROC_CURVE_SQL),
    (svm.svm_area_under_roc, svm.SVM_AREA_UNDER_ROC_SQL),
    (svm.svm_best_f1_threshold, svm.SVM_BEST_F1_THRESHOLD_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", None))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_svm_jobs_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), d, sql)


def test_auc_equals_pairwise_probability(spark):
    # Made-up scores with ties across classes.
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.35, 1), (0.8, 1), (0.1, 1), (0.9, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    auc = evaluation.area_under_roc(df).first()[0]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    expected = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(auc - expected) < 1e-12


def test_running_totals_across_many_ranges(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 997).cast("double").alias("score"), F.lit(1).cast("long").alias("w")
    ).groupBy("score").agg(F.sum("w").alias("w"))
    out = {r["score"]: r["cum_w"] for r in evaluation.running_totals_desc(df, "score", ["w"], range_rows=16).collect()}
    counts = {float(s): 0 for s in range(997)}
    for i in range(5000):
        counts[float(i % 997)] += 1
    running = 0
    for s in sorted(counts, reverse=True):
        running += counts[s]
        assert out[s] == running


def test_chi2_survival_known_values():
    assert abs(chi2_survival(3.84145882, 1) - 0.05) < 1e-6
    assert abs(chi2_survival(16.9189776, 9) - 0.05) < 1e-6
    assert abs(chi2_survival(2.0, 2) - math.exp(-1.0)) < 1e-12
    assert chi2_survival(0.0, 0) == 1.0


def test_chi_square_features_match_counts(spark, sf_dir):
    tests = {r["slot"]: r for r in svm.svm_chi_square_features(spark, sf_dir).collect()}
    lines = svm.svm_lines_load(spark, sf_dir).where(F.col("file_name").startswith("binary-")).collect()
    size = lines[0]["size"]
    assert set(tests) == set(range(size))
    for slot in list(tests)[:40]:
        table = {}
        for r in lines:
            v = dict(zip(r["indices"], r["values"])).get(slot, 0.0)
            table[(v, r["label"])] = table.get((v, r["label"]), 0) + 1
        values = sorted({v for v, _ in table})
        labels = sorted({y for r in lines for y in [r["label"]]})
        n = len(lines)
        rt = {v: sum(table.get((v, y), 0) for y in labels) for v in values}
        ct = {y: sum(table.get((v, y), 0) for v in values) for y in labels}
        stat = sum((table.get((v, y), 0) - rt[v] * ct[y] / n) ** 2 / (rt[v] * ct[y] / n) for v in values for y in labels)
        dof = (len(values) - 1) * (len(labels) - 1)
        assert tests[slot]["degrees_of_freedom"] == dof
        assert abs(tests[slot]["statistic"] - stat) < 1e-6
        assert abs(tests[slot]["p_value"] - chi2_survival(stat, dof)) < 1e-6


def test_chi_square_select_keeps_two_slots(spark, sf_dir):
    out = svm.svm_chi_square_select(spark, sf_dir).collect()
    assert out and all(len(r["slots"]) == 2 == len(r["selected"]) for r in out)
    assert len({tuple(r["slots"]) for r in out}) == 1


def test_linear_regression_matches_least_squares(spark, sf_dir):
    got = {r["term"]: r["coefficient"] for r in svm.svm_linear_regress(spark, sf_dir).collect()}
    rows = svm.svm_lines_load(spark, sf_dir).where(F.col("file_name").startswith("regression-")).collect()
    size = rows[0]["size"]
    x = np.zeros((len(rows), size + 1))
    x[:, 0] = 1
    for i, r in enumerate(rows):
        for j, v in zip(r["indices"], r["values"]):
            x[i, j + 1] = v
    y = np.array([r["label"] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    assert abs(got["intercept"] - beta[0]) < 1e-6
    for j in range(size):
        assert abs(got[f"x{j}"] - beta[j + 1]) < 1e-6


def test_tree_regression_beats_label_spread(spark, sf_dir):
    scored, rmse = svm.tree_regression_run(spark, sf_dir)
    rows = scored.collect()
    labels = np.array([r["label"] for r in rows])
    assert rmse < labels.std(ddof=1)
    assert len({r["prediction"] for r in rows}) <= 32


def test_train_validation_grid(spark, sf_dir):
    table, scored = svm.train_validation_run(spark, sf_dir)
    rows = table.collect()
    assert len(rows) == 12 and sum(r["is_best"] for r in rows) == 1
    assert all(math.isfinite(r["validation_rmse"]) and r["validation_rmse"] > 0 for r in rows)
    best = [r for r in rows if r["is_best"]][0]
    assert best["validation_rmse"] == min(r["validation_rmse"] for r in rows)
    assert scored.count() > 0


def stepped_up(p_values, rate):
    """All p-values up to the last one that lies under its rank's bound."""
    ranked = sorted(p for p in p_values if p is not None)
    passing = [p for rank, p in enumerate(ranked, 1) if p <= rate * rank / len(p_values)]
    return sorted(p for p in ranked if passing and p <= passing[-1])


def test_false_discovery_selection_equals_plain_python(spark, sf_dir):
    draw = random.Random(6)
    for case in range(6):
        values = [draw.choice([0.001, 0.01, 0.02, draw.random() ** 3, None]) for _ in range(draw.choice([1, 20, 60]))]
        tests = spark.createDataFrame([(v,) for v in values], "p_value double")
        bound = svm.false_discovery_threshold(tests, 0.1)
        assert sorted(v for v in values if v is not None and v <= bound) == stepped_up(values, 0.1), case
    assert svm.false_discovery_threshold(tests.where("false"), 0.1) == 0.1
    found = sorted(r.p_value for r in svm.svm_false_discovery_slots(spark, sf_dir).collect())
    everything = [r.p_value for r in svm.svm_chi_square_features(spark, sf_dir).collect()]
    assert found == pytest.approx(stepped_up(everything, 0.05))
