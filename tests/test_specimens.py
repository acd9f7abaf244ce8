"""Specimen feature, statistics and clustering jobs."""

from __future__ import annotations

import numpy as np
import pytest

from sparkwright.plans import specimens as sp
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (sp.specimen_assemble, sp.SPECIMEN_ASSEMBLE_SQL),
    (sp.specimen_sql_transform, sp.SPECIMEN_SQL_TRANSFORM_SQL),
    (sp.specimen_impute, sp.SPECIMEN_IMPUTE_SQL),
    (sp.specimen_standard_scale, sp.SPECIMEN_STANDARD_SCALE_SQL),
    (sp.specimen_min_max_scale, sp.SPECIMEN_MIN_MAX_SCALE_SQL),
    (sp.specimen_max_abs_scale, sp.SPECIMEN_MAX_ABS_SCALE_SQL),
    (sp.specimen_normalize, sp.SPECIMEN_NORMALIZE_SQL),
    (sp.specimen_elementwise_product, sp.SPECIMEN_ELEMENTWISE_PRODUCT_SQL),
    (sp.specimen_polynomial_expand, sp.SPECIMEN_POLYNOMIAL_EXPAND_SQL),
    (sp.specimen_interact, sp.SPECIMEN_INTERACT_SQL),
    (sp.specimen_dct, sp.SPECIMEN_DCT_SQL),
    (sp.species_string_index, sp.SPECIES_STRING_INDEX_SQL),
    (sp.species_one_hot, sp.SPECIES_ONE_HOT_SQL),
    (sp.specimen_bucketize, sp.SPECIMEN_BUCKETIZE_SQL),
    (sp.specimen_bucketize_multi, sp.SPECIMEN_BUCKETIZE_MULTI_SQL),
    (sp.specimen_vector_slice, sp.SPECIMEN_VECTOR_SLICE_SQL),
    (sp.specimen_column_summary, sp.SPECIMEN_COLUMN_SUMMARY_SQL),
    (sp.specimen_correlation_matrix, sp.SPECIMEN_CORRELATION_MATRIX_SQL),
    (sp.specimen_correlation_pair, sp.SPECIMEN_CORRELATION_PAIR_SQL),
    (sp.species_silhouette, sp.SPECIES_SILHOUETTE_SQL),
    (sp.species_multiclass_metrics, sp.SPECIES_MULTICLASS_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", None))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_specimen_jobs_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), d, sql, digits=5)


def _features(spark, sf_dir):
    rows = sp.specimen_assemble(spark, sf_dir).collect()
    return {r["specimen_id"]: r["features"] for r in rows}, np.array([r["features"] for r in rows])


def test_pca_matches_numpy_up_to_sign(spark, sf_dir):
    _, x = _features(spark, sf_dir)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    expected = x @ top
    got = np.array([r["projected"] for r in sp.specimen_pca(spark, sf_dir).collect()])
    assert got.shape == expected.shape
    for k in range(3):
        sign = np.sign(np.dot(got[:, k], expected[:, k]))
        assert np.allclose(got[:, k], sign * expected[:, k], atol=1e-6)


@pytest.mark.parametrize("fit", [sp.kmeans_clusters, sp.bisecting_clusters])
def test_clusters_are_converged_partitions(spark, sf_dir, fit):
    result = fit(spark, sf_dir)
    feats, x = _features(spark, sf_dir)
    rows = result.assignments.collect()
    assert len(rows) == len(x)
    centres = np.array(result.centres)
    members = {0: [], 1: []}
    for r in rows:
        x = np.array(feats[r["specimen_id"]])
        d = ((centres - x) ** 2).sum(axis=1)
        assert d[r["cluster"]] <= d.min() + 1e-9
        members[r["cluster"]].append(x)
    assert all(members.values())
    if fit is sp.kmeans_clusters:
        for c, xs in members.items():
            assert np.allclose(np.mean(xs, axis=0), centres[c], rtol=1e-3)
    assert result.cost >= 0


def test_gaussian_mixture_laws(spark, sf_dir):
    rows = sp.specimen_gaussian_mixture(spark, sf_dir).collect()
    _, x = _features(spark, sf_dir)
    assert abs(sum(r["weight"] for r in rows) - 1) < 1e-9
    for r in rows:
        assert r["weight"] > 0
        cov = np.array(r["covariance"]).reshape(4, 4)
        assert np.allclose(cov, cov.T, atol=1e-9)
        assert np.linalg.eigvalsh(cov).min() > -1e-9
        mean = np.array(r["mean"])
        assert (mean >= x.min(axis=0) - 1e-9).all() and (mean <= x.max(axis=0) + 1e-9).all()


def test_assemble_report_counts_dropped(spark, sf_dir):
    report = sp.assemble_report(spark, sf_dir)
    total = spark.read.parquet(f"{sf_dir}/specimens.parquet").count()
    assert report.n_complete + report.n_dropped == total and report.n_dropped > 0
