"""Jobs over ``specimens``: four measurements of a plant (``length_a``,
``width_a``, ``length_b``, ``width_b``) and its ``species`` label, with NaN,
null and outlier measurements, repeated rows and untidy labels.

Feature jobs use ``pyspark.ml.feature``; statistics use ``pyspark.ml.stat``
and built-in aggregates. Vectors leave as ``array<double>`` columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import (
    DCT,
    PCA,
    Bucketizer,
    ElementwiseProduct,
    Imputer,
    Interaction,
    MaxAbsScaler,
    MinMaxScaler,
    Normalizer,
    OneHotEncoder,
    PolynomialExpansion,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorSlicer,
    VectorIndexer,
)
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.features import (
    as_array,
    assemble,
    complete_rows,
    present,
)
from sparkwright.operators.layout import report
from sparkwright.session import read_table

MEASUREMENTS = ["length_a", "width_a", "length_b", "width_b"]


def _specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def normalised_species(c: str = "species"):
    """Species label trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with ``vec`` (a vector whose slots are named after the
    measurements) and ``features`` (the same values as a list)."""
    rows = complete_rows(_specimens(spark, data_dir), MEASUREMENTS)
    with_vec = assemble(rows, MEASUREMENTS, "vec")
    return with_vec.withColumn("features", as_array("vec"))


# DuckDB view of the complete rows.
DUCK_COMPLETE = (
    "(SELECT * FROM specimens WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS)
    + ")"
)
DUCK_FEATURES = "[length_a, width_a, length_b, width_b]"


@dataclass
class AssembleReport:
    n_complete: int
    n_dropped: int


def assemble_report(spark: SparkSession, data_dir: str) -> AssembleReport:
    """How many rows are complete and how many are dropped, in one pass."""
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & present(c)
    row = _specimens(spark, data_dir).agg(
        F.count_if(cond).alias("ok"), F.count_if(~cond).alias("dropped")
    ).first()
    return AssembleReport(int(row["ok"]), int(row["dropped"]))


def specimen_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measurements of each complete row as one feature list. The
    number of incomplete rows that were dropped is stored as a report."""
    counts = assemble_report(spark, data_dir)
    figures = {"complete_rows": counts.n_complete, "dropped_rows": counts.n_dropped}
    report(spark, "specimen-assemble-report", figures)
    return assembled(spark, data_dir).select("specimen_id", "features")


SPECIMEN_ASSEMBLE_SQL = f"SELECT specimen_id, {DUCK_FEATURES} AS features FROM {DUCK_COMPLETE}"


def specimen_category_slots(spark: SparkSession, data_dir: str, max_values: int = 60) -> DataFrame:
    """Measurements with at most ``max_values`` distinct values, which models
    treat as categories: one row per measurement and value, with the value's
    category index."""
    model = VectorIndexer(inputCol="vec", outputCol="indexed", maxCategories=max_values).fit(
        assembled(spark, data_dir)
    )
    rows = [
        (MEASUREMENTS[slot], float(value), int(index))
        for slot, values in model.categoryMaps.items()
        for value, index in values.items()
    ]
    return spark.createDataFrame(rows, "measurement string, value double, category int")


def specimen_sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived columns written as a SQL statement, applied as a model stage."""
    stage = SQLTransformer(
        statement="SELECT specimen_id, length_a + width_a AS sum_a, "
        "length_a * width_a AS product_a FROM __THIS__"
    )
    return stage.transform(_specimens(spark, data_dir))


SPECIMEN_SQL_TRANSFORM_SQL = (
    "SELECT specimen_id, length_a + width_a AS sum_a, length_a * width_a AS product_a FROM specimens"
)


def specimen_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing measurements (null or NaN) replaced by the column mean."""
    return impute_means(_specimens(spark, data_dir), MEASUREMENTS).select(
        "specimen_id", *MEASUREMENTS, "species"
    )


def impute_means(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with missing values (null or NaN) of ``columns`` replaced by the
    column's mean; they are null in a column that has no value at all."""
    counts = rows.agg(*[F.count_if(present(c)).alias(c) for c in columns]).first()
    known = [c for c in columns if counts[c]]
    filled = rows.withColumns({c: F.lit(None).cast("double") for c in columns if c not in known})
    if not known:
        return filled
    out_cols = [f"{c}__imputed" for c in known]
    model = Imputer(inputCols=known, outputCols=out_cols, strategy="mean").fit(filled)
    imputed = model.transform(filled)
    return imputed.withColumns({c: F.col(o) for c, o in zip(known, out_cols)}).drop(*out_cols)


SPECIMEN_IMPUTE_SQL = (
    "SELECT specimen_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN (SELECT avg({c}) FROM specimens "
        f"WHERE {c} IS NOT NULL AND NOT isnan({c})) ELSE {c} END AS {c}"
        for c in MEASUREMENTS
    )
    + ", species FROM specimens"
)


def _scaled(spark, data_dir, estimator, out_name: str) -> DataFrame:
    df = assembled(spark, data_dir)
    est = estimator.setInputCol("vec").setOutputCol("out")
    model = est.fit(df) if hasattr(est, "fit") else est
    return model.transform(df).select("specimen_id", as_array("out").alias(out_name))


def specimen_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot divided by its sample standard deviation (0 when it is 0)."""
    return _scaled(spark, data_dir, StandardScaler(withStd=True, withMean=False), "scaled")


def _duck_slotwise(expr: str, name: str) -> str:
    """A per-slot expression over the complete rows; ``{x}`` is the slot."""
    parts = ", ".join(expr.format(x=c) for c in MEASUREMENTS)
    return f"SELECT specimen_id, [{parts}] AS {name} FROM {DUCK_COMPLETE}"


SPECIMEN_STANDARD_SCALE_SQL = _duck_slotwise(
    "CASE WHEN stddev_samp({x}) OVER () = 0 THEN 0.0 ELSE {x} / stddev_samp({x}) OVER () END", "scaled"
)


def specimen_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot rescaled to [0, 1] (0.5 for a constant slot)."""
    return _scaled(spark, data_dir, MinMaxScaler(), "scaled")


SPECIMEN_MIN_MAX_SCALE_SQL = _duck_slotwise(
    "CASE WHEN max({x}) OVER () = min({x}) OVER () THEN 0.5 "
    "ELSE ({x} - min({x}) OVER ()) / (max({x}) OVER () - min({x}) OVER ()) END",
    "scaled",
)


def specimen_max_abs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot divided by its largest absolute value (0 stays 0)."""
    return _scaled(spark, data_dir, MaxAbsScaler(), "scaled")


SPECIMEN_MAX_ABS_SCALE_SQL = _duck_slotwise(
    "CASE WHEN max(abs({x})) OVER () = 0 THEN 0.0 ELSE {x} / max(abs({x})) OVER () END", "scaled"
)


def specimen_normalize(spark: SparkSession, data_dir: str, p: float = 1.0) -> DataFrame:
    """Each feature vector scaled to unit p-norm (a zero vector unchanged)."""
    return _scaled(spark, data_dir, Normalizer(p=p), "normalized")


SPECIMEN_NORMALIZE_SQL = f"""
SELECT specimen_id, CASE WHEN n = 0 THEN f ELSE list_transform(f, lambda v: v / n) END AS normalized
FROM (SELECT specimen_id, {DUCK_FEATURES} AS f,
             abs(length_a) + abs(width_a) + abs(length_b) + abs(width_b) AS n FROM {DUCK_COMPLETE})
"""


def specimen_elementwise_product(
    spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (0.0, 1.0, 2.0)
) -> DataFrame:
    """length_a, width_a and length_b multiplied slot by slot by ``weights``."""
    cols = MEASUREMENTS[:3]
    rows = assemble(complete_rows(_specimens(spark, data_dir), cols), cols, "vec")
    stage = ElementwiseProduct(scalingVec=DenseVector(list(weights)), inputCol="vec", outputCol="out")
    return stage.transform(rows).select("specimen_id", as_array("out").alias("weighted"))


SPECIMEN_ELEMENTWISE_PRODUCT_SQL = """
SELECT specimen_id, [0.0 * length_a, 1.0 * width_a, 2.0 * length_b] AS weighted FROM specimens
WHERE length_a IS NOT NULL AND NOT isnan(length_a) AND width_a IS NOT NULL AND NOT isnan(width_a)
  AND length_b IS NOT NULL AND NOT isnan(length_b)
"""


def specimen_polynomial_expand(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """All monomials of length_b and width_b of degree 1 to ``degree``."""
    cols = ["length_b", "width_b"]
    rows = assemble(complete_rows(_specimens(spark, data_dir), cols), cols, "vec")
    stage = PolynomialExpansion(degree=degree, inputCol="vec", outputCol="out")
    return stage.transform(rows).select("specimen_id", as_array("out").alias("expanded"))


SPECIMEN_POLYNOMIAL_EXPAND_SQL = """
SELECT specimen_id, [x, x*x, x*x*x, y, x*y, x*x*y, y*y, x*y*y, y*y*y] AS expanded
FROM (SELECT specimen_id, length_b AS x, width_b AS y FROM specimens
      WHERE length_b IS NOT NULL AND NOT isnan(length_b) AND width_b IS NOT NULL AND NOT isnan(width_b))
"""


def specimen_interact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened outer product of length_a and the vector (width_a, width_b)."""
    cols = ["length_a", "width_a", "width_b"]
    rows = assemble(complete_rows(_specimens(spark, data_dir), cols), ["width_a", "width_b"], "wv")
    stage = Interaction(inputCols=["length_a", "wv"], outputCol="out")
    return stage.transform(rows).select("specimen_id", as_array("out").alias("interaction"))


SPECIMEN_INTERACT_SQL = """
SELECT specimen_id, [length_a * width_a, length_a * width_b] AS interaction FROM specimens
WHERE length_a IS NOT NULL AND NOT isnan(length_a) AND width_a IS NOT NULL AND NOT isnan(width_a)
  AND width_b IS NOT NULL AND NOT isnan(width_b)
"""


def specimen_dct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orthonormal DCT-II of each feature vector."""
    df = assembled(spark, data_dir)
    out = DCT(inverse=False, inputCol="vec", outputCol="out").transform(df)
    return out.select("specimen_id", as_array("out").alias("coefficients"))


def _duck_dct_term(k: int) -> str:
    scale = "sqrt(1.0 / 4)" if k == 0 else "sqrt(2.0 / 4)"
    terms = " + ".join(
        f"{c} * cos(pi() / 4 * ({n} + 0.5) * {k})" for n, c in enumerate(MEASUREMENTS)
    )
    return f"{scale} * ({terms})"


SPECIMEN_DCT_SQL = (
    "SELECT specimen_id, ["
    + ", ".join(_duck_dct_term(k) for k in range(4))
    + f"] AS coefficients FROM {DUCK_COMPLETE}"
)


def specimen_pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Projection (not centred) onto the top ``k`` principal components."""
    df = assembled(spark, data_dir)
    model = PCA(k=k, inputCol="vec", outputCol="out").fit(df)
    return model.transform(df).select("specimen_id", as_array("out").alias("projected"))


# --------------------------------------------------------------------------
# labels and buckets


def label_index_table(labels: DataFrame, column: str) -> DataFrame:
    """Each distinct label with its row count ``n`` and ``label_index``: the
    0-based rank by count descending, then label (the ``StringIndexer``
    frequency order). One row per label, so the ranking window is small."""
    counts = labels.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    return counts.select(
        column, (F.row_number().over(w) - 1).cast("double").alias("label_index"), "n"
    )


def species_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each species label as stored, with its frequency-ranked index."""
    return label_index_table(_specimens(spark, data_dir), "species")


SPECIES_STRING_INDEX_SQL = """
SELECT species, (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::DOUBLE AS label_index,
       count(*)::BIGINT AS n
FROM specimens WHERE species IS NOT NULL GROUP BY species
"""


def species_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vector of each labelled row's species index, every category
    kept (width = largest index + 1)."""
    rows = _specimens(spark, data_dir).where(F.col("species").isNotNull())
    indexed = (
        StringIndexer(inputCol="species", outputCol="label_index", stringOrderType="frequencyDesc")
        .fit(rows)
        .transform(rows)
    )
    encoded = (
        OneHotEncoder(inputCols=["label_index"], outputCols=["oh"], dropLast=False)
        .fit(indexed)
        .transform(indexed)
    )
    return encoded.select("specimen_id", "species", as_array("oh").alias("one_hot"))


SPECIES_ONE_HOT_SQL = """
WITH idx AS (SELECT species, row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS i
             FROM specimens WHERE species IS NOT NULL GROUP BY species),
w AS (SELECT max(i) + 1 AS w FROM idx)
SELECT s.specimen_id, s.species,
       list_transform(range(w.w), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
FROM specimens s JOIN idx USING (species), w
"""


def specimen_bucketize(
    spark: SparkSession,
    data_dir: str,
    splits: tuple[float, ...] = (float("-inf"), 2.5, 5.0, float("inf")),
) -> DataFrame:
    """Bucket of length_b among ascending ``splits`` ([lo, hi), last closed)."""
    rows = complete_rows(_specimens(spark, data_dir), ["length_b"])
    out = Bucketizer(splits=list(splits), inputCol="length_b", outputCol="bucket").transform(rows)
    return out.select("specimen_id", "length_b", "bucket")


SPECIMEN_BUCKETIZE_SQL = """
SELECT specimen_id, length_b,
       CASE WHEN length_b < 2.5 THEN 0.0 WHEN length_b < 5.0 THEN 1.0 ELSE 2.0 END::DOUBLE AS bucket
FROM specimens WHERE length_b IS NOT NULL AND NOT isnan(length_b)
"""


def specimen_bucketize_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """length_a and width_a bucketized at once, each with its own splits."""
    inf = float("inf")
    rows = complete_rows(_specimens(spark, data_dir), ["length_a", "width_a"])
    stage = Bucketizer(
        splitsArray=[[-inf, 5.0, 6.0, inf], [-inf, 2.8, 3.2, inf]],
        inputCols=["length_a", "width_a"],
        outputCols=["bucket_length_a", "bucket_width_a"],
    )
    return stage.transform(rows).select("specimen_id", "bucket_length_a", "bucket_width_a")


SPECIMEN_BUCKETIZE_MULTI_SQL = """
SELECT specimen_id,
       CASE WHEN length_a < 5.0 THEN 0.0 WHEN length_a < 6.0 THEN 1.0 ELSE 2.0 END::DOUBLE AS bucket_length_a,
       CASE WHEN width_a < 2.8 THEN 0.0 WHEN width_a < 3.2 THEN 1.0 ELSE 2.0 END::DOUBLE AS bucket_width_a
FROM specimens WHERE length_a IS NOT NULL AND NOT isnan(length_a) AND width_a IS NOT NULL AND NOT isnan(width_a)
"""


def specimen_vector_slice(
    spark: SparkSession,
    data_dir: str,
    indices: tuple[int, ...] = (1,),
    names: tuple[str, ...] = ("length_b",),
) -> DataFrame:
    """Slots picked by index, then by slot name."""
    df = assembled(spark, data_dir)
    stage = VectorSlicer(inputCol="vec", outputCol="out", indices=list(indices), names=list(names))
    return stage.transform(df).select("specimen_id", as_array("out").alias("sliced"))


SPECIMEN_VECTOR_SLICE_SQL = f"SELECT specimen_id, [width_a, length_b] AS sliced FROM {DUCK_COMPLETE}"


# --------------------------------------------------------------------------
# statistics


def specimen_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: count, mean, sample variance, non-zeros, L1 and L2 norms,
    minimum and maximum (one summariser pass over the vectors)."""
    df = assembled(spark, data_dir)
    metrics = ["count", "mean", "variance", "numNonZeros", "normL1", "normL2", "min", "max"]
    summary = df.select(Summarizer.metrics(*metrics).summary(F.col("vec")).alias("s"))
    arrays = summary.select(
        F.col("s.count").alias("count"),
        *[as_array_field(f"s.{m}").alias(m) for m in metrics if m != "count"],
    )
    names = F.array(*[F.lit(n) for n in MEASUREMENTS])
    zipped = arrays.select(
        "count",
        F.posexplode(
            F.arrays_zip(names.alias("name"), *[F.col(m) for m in metrics if m != "count"])
        ).alias("slot", "z"),
    )
    return zipped.select(
        F.col("slot").cast("int"),
        F.col("z.name").alias("name"),
        F.col("count").cast("long").alias("count"),
        F.col("z.mean").alias("mean"),
        F.when(F.col("count") >= 2, F.col("z.variance")).alias("variance"),
        F.col("z.numNonZeros").cast("long").alias("num_nonzeros"),
        F.col("z.normL1").alias("norm_l1"),
        F.col("z.normL2").alias("norm_l2"),
        F.col("z.min").alias("min"),
        F.col("z.max").alias("max"),
    )


def as_array_field(path: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(path))


SPECIMEN_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT {i}::INTEGER AS slot, '{c}' AS name, count(*)::BIGINT AS count, avg({c}) AS mean,
       var_samp({c}) AS variance, count_if({c} <> 0)::BIGINT AS num_nonzeros,
       sum(abs({c})) AS norm_l1, sqrt(sum({c} * {c})) AS norm_l2, min({c}) AS min, max({c}) AS max
FROM {DUCK_COMPLETE}"""
    for i, c in enumerate(MEASUREMENTS)
)


def _matrix_rows(spark: SparkSession, matrix, valid: list[bool]) -> DataFrame:
    n = matrix.numRows
    values = matrix.toArray()
    rows = []
    for i in range(n):
        for j in range(n):
            r = float(values[i][j])
            ok = valid[i] and valid[j] and r == r
            rows.append((i, j, r if ok else None))
    return spark.createDataFrame(rows, "i int, j int, r double")


def specimen_correlation_matrix(
    spark: SparkSession, data_dir: str, method: str = "pearson"
) -> DataFrame:
    """Correlation of every ordered slot pair as ``(i, j, r)``; pairs with a
    constant slot are null. Only the 4 x 4 matrix reaches the driver."""
    df = assembled(spark, data_dir)
    spread = df.agg(*[F.stddev_samp(c).alias(c) for c in MEASUREMENTS]).first()
    valid = [spread[c] is not None and spread[c] > 0 for c in MEASUREMENTS]
    matrix = Correlation.corr(df, "vec", method).first()[0]
    return _matrix_rows(spark, matrix, valid)


SPECIMEN_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT {i}::INTEGER AS i, {j}::INTEGER AS j, "
    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END AS r FROM {DUCK_COMPLETE}"
    for i, a in enumerate(MEASUREMENTS)
    for j, b in enumerate(MEASUREMENTS)
)


def specimen_correlation_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) correlation of length_b
    and width_b over rows where both are present."""
    cols = ["length_b", "width_b"]
    rows = complete_rows(_specimens(spark, data_dir), cols)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(*cols).alias("cov"),
        F.stddev_samp("length_b").alias("sx"),
        F.stddev_samp("width_b").alias("sy"),
    ).first()
    n = int(stats["n"])
    defined = n >= 2 and (stats["sx"] or 0) > 0 and (stats["sy"] or 0) > 0
    pearson = stats["cov"] / (stats["sx"] * stats["sy"]) if defined else None
    spearman = None
    if defined:
        matrix = Correlation.corr(assemble(rows, cols, "vec"), "vec", "spearman").first()[0]
        value = float(matrix.toArray()[0][1])
        spearman = value if value == value else None
    return spark.createDataFrame([(n, pearson, spearman)], "n bigint, pearson double, spearman double")


SPECIMEN_CORRELATION_PAIR_SQL = """
WITH r AS (
  SELECT length_b AS x, width_b AS y,
         rank() OVER (ORDER BY length_b) + (count(*) OVER (PARTITION BY length_b) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY width_b) + (count(*) OVER (PARTITION BY width_b) - 1) / 2.0 AS ry
  FROM specimens
  WHERE length_b IS NOT NULL AND NOT isnan(length_b) AND width_b IS NOT NULL AND NOT isnan(width_b))
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS pearson,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(rx, ry) END AS spearman
FROM r
"""


# --------------------------------------------------------------------------
# clustering


@dataclass
class ClusterResult:
    assignments: DataFrame  # specimen_id, cluster, centre
    centres: list[list[float]]
    cost: float


def _cluster_rows(spark, df: DataFrame, model, cost: float) -> ClusterResult:
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    centre_df = spark.createDataFrame(
        [(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    assigned = model.transform(df).select("specimen_id", F.col("prediction").cast("int").alias("cluster"))
    # k centres: a proven-small side, broadcast.
    out = assigned.join(F.broadcast(centre_df), "cluster").select("specimen_id", "cluster", "centre")
    return ClusterResult(out, centres, cost)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1) -> ClusterResult:
    """k-means (run to convergence) on the assembled vectors."""
    from pyspark.ml.clustering import KMeans

    df = assembled(spark, data_dir).select("specimen_id", "vec").cache()
    model = KMeans(k=k, seed=seed, featuresCol="vec", maxIter=100, tol=1e-9).fit(df)
    cost = float(model.summary.trainingCost)
    df.unpersist()
    return _cluster_rows(spark, df, model, cost)


def specimen_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete row's k-means cluster (k = 2, seed 1) and its centre."""
    clusters = kmeans_clusters(spark, data_dir)
    report(spark, "kmeans-report", {"cost": clusters.cost})
    return clusters.assignments


def bisecting_clusters(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1) -> ClusterResult:
    """Top-down clustering by repeated two-way k-means splits."""
    from pyspark.ml.clustering import BisectingKMeans

    df = assembled(spark, data_dir).select("specimen_id", "vec").cache()
    model = BisectingKMeans(k=k, seed=seed, featuresCol="vec").fit(df)
    cost = float(model.summary.trainingCost)
    df.unpersist()
    return _cluster_rows(spark, df, model, cost)


def specimen_bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete row's bisecting k-means cluster (k = 2) and its centre."""
    return bisecting_clusters(spark, data_dir).assignments


def specimen_gaussian_mixture(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Weight, mean and row-major covariance of each mixture component,
    fitted by expectation-maximisation to convergence."""
    from pyspark.ml.clustering import GaussianMixture

    df = assembled(spark, data_dir).select("vec").cache()
    model = GaussianMixture(k=k, seed=seed, featuresCol="vec", maxIter=500, tol=1e-7).fit(df)
    weights = list(model.weights)
    gaussians = model.gaussians
    rows = []
    for i, g in enumerate(gaussians):
        rows.append(
            (
                i,
                float(weights[i]),
                [float(x) for x in g.mean],
                [float(x) for x in g.cov.toArray().reshape(-1)],
            )
        )
    df.unpersist()
    return spark.createDataFrame(
        rows, "component int, weight double, mean array<double>, covariance array<double>"
    )


def species_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the clustering given by the
    normalised species label."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    df = assembled(spark, data_dir).where(F.col("species").isNotNull())
    df = df.withColumn("cluster_name", normalised_species())
    indexed = StringIndexer(inputCol="cluster_name", outputCol="cluster").fit(df).transform(df)
    evaluator = ClusteringEvaluator(
        featuresCol="vec", predictionCol="cluster", distanceMeasure="squaredEuclidean"
    )
    return spark.createDataFrame([(float(evaluator.evaluate(indexed)),)], "silhouette double")


SPECIES_SILHOUETTE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS id, lower(trim(species)) AS c, length_a AS a, width_a AS b,
                  length_b AS d, width_b AS e
           FROM {DUCK_COMPLETE} WHERE species IS NOT NULL),
sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
m AS (SELECT p.id, q.c AS other, sum((p.a-q.a)^2 + (p.b-q.b)^2 + (p.d-q.d)^2 + (p.e-q.e)^2) AS dsum
      FROM p, p AS q WHERE p.id <> q.id GROUP BY p.id, q.c),
s AS (SELECT p.id, p.c, sz.n,
             coalesce((SELECT dsum FROM m WHERE m.id = p.id AND m.other = p.c), 0) / nullif(sz.n - 1, 0) AS ai,
             (SELECT min(m.dsum / s2.n) FROM m JOIN sizes s2 ON s2.c = m.other
              WHERE m.id = p.id AND m.other <> p.c) AS bi
      FROM p JOIN sizes sz USING (c))
SELECT avg(CASE WHEN n = 1 OR bi IS NULL THEN 0.0 WHEN ai = 0 AND bi = 0 THEN 0.0
                ELSE (bi - ai) / greatest(ai, bi) END)::DOUBLE AS silhouette FROM s
"""


# --------------------------------------------------------------------------
# classification metrics


def multiclass_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, error rate and label-weighted precision, recall and F1 from
    one confusion count (bounded by classes squared)."""
    confusion = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("k"))
    per_label = confusion.groupBy(F.col(label).alias("c")).agg(
        F.sum("k").alias("n_c"), F.sum(F.when(F.col(label) == F.col(prediction), F.col("k")).otherwise(0)).alias("tp")
    )
    per_pred = confusion.groupBy(F.col(prediction).alias("c")).agg(F.sum("k").alias("pred_c"))
    joined = per_label.join(per_pred, "c", "left")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred_c")), F.lit(0.0))
    recall = F.col("tp") / F.col("n_c")
    f1 = F.when(precision + recall == 0, 0.0).otherwise(2 * precision * recall / (precision + recall))
    staged = joined.select("n_c", "tp", precision.alias("p"), recall.alias("r"), f1.alias("f"))
    total = F.sum("n_c")
    return staged.agg(
        (F.sum("tp") / total).alias("accuracy"),
        (1 - F.sum("tp") / total).alias("error_rate"),
        (F.sum(F.col("p") * F.col("n_c")) / total).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("n_c")) / total).alias("weighted_recall"),
        (F.sum(F.col("f") * F.col("n_c")) / total).alias("weighted_f1"),
    )


def species_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the stand-in rule (length_b < 2.5 alba, < 4.85 rubra, else
    nivea) against the normalised species."""
    rows = _specimens(spark, data_dir).where(F.col("species").isNotNull() & present("length_b"))
    scored = rows.select(
        normalised_species().alias("label"),
        F.when(F.col("length_b") < 2.5, "alba").when(F.col("length_b") < 4.85, "rubra").otherwise("nivea").alias("prediction"),
    )
    return multiclass_metrics(scored)


SPECIES_MULTICLASS_METRICS_SQL = """
WITH s AS (SELECT lower(trim(species)) AS label,
                  CASE WHEN length_b < 2.5 THEN 'alba' WHEN length_b < 4.85 THEN 'rubra' ELSE 'nivea' END AS pred
           FROM specimens WHERE species IS NOT NULL AND length_b IS NOT NULL AND NOT isnan(length_b)),
n AS (SELECT count(*) AS n FROM s),
c AS (SELECT label AS c, count(*) AS n_c, count_if(label = pred) AS tp FROM s GROUP BY label),
p AS (SELECT pred AS c, count(*) AS pred_c FROM s GROUP BY pred),
m AS (SELECT n_c, tp, coalesce(tp / pred_c, 0.0) AS pr, tp / n_c AS re FROM c LEFT JOIN p USING (c))
SELECT (sum(tp) / any_value(n.n))::DOUBLE AS accuracy, (1 - sum(tp) / any_value(n.n))::DOUBLE AS error_rate,
       (sum(pr * n_c) / any_value(n.n))::DOUBLE AS weighted_precision,
       (sum(re * n_c) / any_value(n.n))::DOUBLE AS weighted_recall,
       (sum(CASE WHEN pr + re = 0 THEN 0 ELSE 2 * pr * re / (pr + re) END * n_c) / any_value(n.n))::DOUBLE AS weighted_f1
FROM m, n
"""

