"""Jobs over ``svm_lines``: LIBSVM text lines ``label index:value ...``
(indices from 1, ascending). The part of the file name before the first
``-`` is the kind: ``binary`` (0/1 labels, sparse slots), ``regression`` (a
real label) or ``clusters``.

Lines are parsed with SQL array functions in the JVM; model inputs are built
with ``array_to_vector``.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.stats import chi2_sf
from sparkwright.operators import evaluation
from sparkwright.operators.layout import report, stored
from sparkwright.operators.sampling import keyed_split
from sparkwright.operators.layout import stored
from sparkwright.session import read_table

LINE_KEY = ["file_name", "line_no"]
SPLIT_SEED = 2024


def parse_libsvm(lines: DataFrame) -> DataFrame:
    """``label``, ``indices`` (0-based), ``values`` and ``kind`` of each line;
    trailing spaces are ignored and a line without pairs has empty lists."""
    tokens = F.split(F.regexp_replace(F.col("value"), " +\\z", ""), " ")
    staged = lines.select(
        *LINE_KEY,
        F.substring_index(F.col("file_name"), "-", 1).alias("kind"),
        tokens.alias("__t"),
    )
    pairs = F.transform(F.slice(F.col("__t"), 2, F.greatest(F.size("__t") - 1, F.lit(0))), lambda p: F.split(p, ":"))
    return staged.select(
        *LINE_KEY,
        "kind",
        F.get(F.col("__t"), 0).cast("double").alias("label"),
        F.transform(pairs, lambda kv: (F.get(kv, 0).cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda kv: F.get(kv, 1).cast("double")).alias("values"),
    )


def with_kind_size(parsed: DataFrame) -> DataFrame:
    """Adds ``size``: the largest file index over all lines of the kind."""
    sizes = parsed.groupBy("kind").agg(
        F.coalesce(F.max(F.array_max("indices")) + 1, F.lit(0)).cast("int").alias("size")
    )
    # One row per kind of file.
    return parsed.join(F.broadcast(sizes), "kind")


def svm_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each LIBSVM line as label, kind-wide size and 0-based sparse slots."""
    parsed = with_kind_size(parse_libsvm(read_table(spark, data_dir, "svm_lines")))
    return parsed.select(*LINE_KEY, "label", "size", "indices", "values")


SVM_LINES_LOAD_SQL = """
WITH p AS (
  SELECT file_name, line_no, split_part(file_name, '-', 1) AS kind,
         string_split(regexp_replace(value, ' +$', ''), ' ') AS t FROM svm_lines),
q AS (SELECT *, t[1]::DOUBLE AS label,
             list_transform(t[2:], lambda kv: (string_split(kv, ':')[1]::INTEGER - 1)) AS indices,
             list_transform(t[2:], lambda kv: string_split(kv, ':')[2]::DOUBLE) AS "values" FROM p),
s AS (SELECT kind, coalesce(max(list_max(indices)) + 1, 0)::INTEGER AS size FROM q GROUP BY kind)
SELECT file_name, line_no, label, size, indices, "values" FROM q JOIN s USING (kind)
"""


def kind_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Parsed lines of one kind with ``size``."""
    lines = read_table(spark, data_dir, "svm_lines").where(F.col("file_name").startswith(kind + "-"))
    return with_kind_size(parse_libsvm(lines))


def dense_features(indices: Column, values: Column, size: Column) -> Column:
    """A dense ML vector of ``size`` slots, absent slots 0.0."""
    slot_map = F.map_from_arrays(indices, values)
    return array_to_vector(
        F.transform(
            F.sequence(F.lit(0), size - 1),
            lambda i: F.coalesce(F.element_at(slot_map, i), F.lit(0.0)),
        )
    )


def _with_vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "features",
        F.when(F.col("size") > 0, dense_features(F.col("indices"), F.col("values"), F.col("size"))),
    )


# --------------------------------------------------------------------------
# binary scores


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary lines with ``score`` = sum of their values and their label."""
    lines = read_table(spark, data_dir, "svm_lines").where(F.col("file_name").startswith("binary-"))
    return parse_libsvm(lines).select(
        F.aggregate("values", F.lit(0.0), lambda a, x: a + x).alias("score"), "label"
    )


def svm_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at +infinity and every distinct score."""
    return evaluation.roc_curve(stand_in_scores(spark, data_dir))


_DUCK_SCORES = """
(SELECT coalesce(list_sum(list_transform(t[2:], lambda kv: string_split(kv, ':')[2]::DOUBLE)), 0)::DOUBLE AS score,
        t[1]::DOUBLE AS label
 FROM (SELECT string_split(regexp_replace(value, ' +$', ''), ' ') AS t FROM svm_lines
       WHERE file_name LIKE 'binary-%'))"""

_DUCK_CUM = f"""
WITH s AS {_DUCK_SCORES},
c AS (SELECT score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM s GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(neg) AS q FROM c),
r AS (SELECT score, pos, neg,
             sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp,
             sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn FROM c)
"""

SVM_ROC_CURVE_SQL = (
    _DUCK_CUM
    + """
SELECT 'Infinity'::DOUBLE AS threshold, CASE WHEN q > 0 THEN 0.0 END::DOUBLE AS fpr,
       CASE WHEN p > 0 THEN 0.0 END::DOUBLE AS tpr FROM t
UNION ALL
SELECT score, CASE WHEN q > 0 THEN cn / q END::DOUBLE, CASE WHEN p > 0 THEN cp / p END::DOUBLE FROM r, t
"""
)


def svm_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in scores."""
    return evaluation.area_under_roc(stand_in_scores(spark, data_dir))


SVM_AREA_UNDER_ROC_SQL = (
    _DUCK_CUM
    + """
SELECT CASE WHEN any_value(p) > 0 AND any_value(q) > 0
            THEN sum(neg * (2 * cp - pos)) / (2.0 * any_value(p) * any_value(q)) END::DOUBLE AS auc
FROM r, t
"""
)


def svm_best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold (applied with >=) maximising F1."""
    return evaluation.best_f1_threshold(stand_in_scores(spark, data_dir))


SVM_BEST_F1_THRESHOLD_SQL = (
    _DUCK_CUM
    + """
, m AS (SELECT score AS threshold, cp / (cp + cn) AS precision, cp / p AS recall FROM r, t)
SELECT threshold,
       (CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END)::DOUBLE AS f1,
       precision::DOUBLE AS precision, recall::DOUBLE AS recall
FROM m ORDER BY f1 DESC, threshold DESC LIMIT 1
"""
)


# --------------------------------------------------------------------------
# chi-square feature tests


def chi_square_features(rows: DataFrame) -> DataFrame:
    """Independence test of each slot (values as categories, absent = 0.0)
    against the label: ``slot``, ``statistic``, ``degrees_of_freedom``,
    ``p_value``, for every slot below the kind's size.

    Counted from the stored pairs. With N lines, the statistic is
    N * sum(o^2 / (r c)) - N over the cells of a slot, where a value has r lines
    and a label c. The cells of absent pairs come from the labels' own counts:
    where a slot has n non-zero lines, z of them with the label, they add up to
    (N - 2 n + sum(z^2 / c)) / (N - n). So absent slots cost nothing, and only
    three totals reach the caller."""
    spark = rows.sparkSession
    lines = rows.select("label", "size", "indices", "values").cache()
    n_lines, n_labels, size = lines.agg(
        F.count(F.lit(1)), F.count_distinct("label"), F.coalesce(F.max("size"), F.lit(0))
    ).first()
    labels = lines.groupBy("label").agg(F.count(F.lit(1)).alias("c"))
    pairs = lines.select("label", F.inline(F.arrays_zip("indices", "values"))).where(F.col("values") != 0.0)
    cells = (
        pairs.groupBy(F.col("indices").cast("int").alias("slot"), F.col("values").alias("v"), "label")
        .agg(F.count(F.lit(1)).alias("o"))
        .join(labels, "label")
    )
    part = F.col("o").cast("double") * F.col("o") / F.col("c")
    by_value = cells.groupBy("slot", "v").agg(F.sum("o").alias("r"), F.sum(part).alias("q"))
    nonzero = by_value.groupBy("slot").agg(
        F.sum(F.col("q") / F.col("r")).alias("s"), F.count(F.lit(1)).alias("n_values"), F.sum("r").alias("n")
    )
    by_label = cells.groupBy("slot", "label").agg(F.sum("o").alias("o"), F.first("c").alias("c"))
    overlap = by_label.groupBy("slot").agg(F.sum(part).alias("z"))
    slots = spark.range(size).select(F.col("id").cast("int").alias("slot"))
    n, absent = F.coalesce("n", F.lit(0)), F.lit(n_lines) - F.coalesce("n", F.lit(0))
    zeros = F.when(absent > 0, (n_lines - 2 * n + F.coalesce("z", F.lit(0.0))) / absent).otherwise(0.0)
    total = F.coalesce("s", F.lit(0.0)) + zeros
    values = F.coalesce("n_values", F.lit(0)) + (absent > 0).cast("int")
    staged = slots.join(nonzero, "slot", "left").join(overlap, "slot", "left").select(
        "slot",
        F.greatest(n_lines * total - n_lines, F.lit(0.0)).alias("statistic"),
        ((values - 1) * (n_labels - 1)).cast("int").alias("degrees_of_freedom"),
    )
    return staged.select(
        "slot",
        F.when(F.col("degrees_of_freedom") > 0, F.col("statistic")).otherwise(0.0).alias("statistic"),
        "degrees_of_freedom",
        chi2_sf(F.col("statistic"), F.col("degrees_of_freedom")).alias("p_value"),
    )


def svm_chi_square_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of every binary-kind slot against the label."""
    return chi_square_features(kind_rows(spark, data_dir, "binary"))


def select_top_slots(tests: DataFrame, top: int) -> list[int]:
    """The ``top`` slots with the smallest p-value (ties: larger statistic,
    then lower slot), ascending."""
    best = tests.orderBy(
        F.col("p_value").asc(), F.col("statistic").desc(), F.col("slot").asc()
    ).limit(top)
    return sorted(int(r["slot"]) for r in best.collect())


def false_discovery_threshold(tests: DataFrame, rate: float) -> float:
    """Largest p-value bound that keeps the expected share of wrong selections
    at ``rate``: with m tests, the largest t that equals ``rate`` / m times the
    number of p-values up to t.

    Stepping down from ``rate``, each pass counts the p-values under the last
    bound, so nothing is sorted or collected. A p-value of null never passes."""
    bound, count = rate, -1
    total = tests.count()
    while total:
        passed = tests.where(F.col("p_value") <= bound).count()
        if passed == count:
            break
        bound, count = rate * passed / total, passed
    return bound


def svm_false_discovery_slots(spark: SparkSession, data_dir: str, rate: float = 0.05) -> DataFrame:
    """The binary-kind slots that depend on the label, with at most ``rate`` of
    them expected to be there by chance."""
    tests = stored(chi_square_features(kind_rows(spark, data_dir, "binary")), "slot-tests")
    return tests.where(F.col("p_value") <= false_discovery_threshold(tests, rate))


def svm_chi_square_select(spark: SparkSession, data_dir: str, top: int = 2) -> DataFrame:
    """Each binary-kind line reduced to the ``top`` slots most dependent on
    the label."""
    rows = kind_rows(spark, data_dir, "binary")
    slots = select_top_slots(chi_square_features(rows), top)
    slot_map = F.map_from_arrays("indices", "values")
    return rows.select(
        *LINE_KEY,
        "label",
        F.array(*[F.lit(s) for s in slots]).cast("array<int>").alias("slots"),
        F.array(*[F.coalesce(F.element_at(slot_map, F.lit(s)), F.lit(0.0)) for s in slots]).alias("selected"),
    )


# --------------------------------------------------------------------------
# regression


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_vectors(kind_rows(spark, data_dir, "regression"))


def svm_linear_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised least squares with intercept: one row per term."""
    rows = regression_rows(spark, data_dir).cache()
    model = LinearRegression(regParam=0.0, fitIntercept=True, solver="normal").fit(rows)
    terms = [("intercept", float(model.intercept))] + [
        (f"x{j}", float(c)) for j, c in enumerate(model.coefficients)
    ]
    rows.unpersist()
    return spark.createDataFrame(terms, "term string, coefficient double")


def svm_tree_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a depth-5 regression tree fitted on 70%."""
    scored, rmse = tree_regression_run(spark, data_dir)
    report(spark, "tree-regression-report", {"held_out_rmse": rmse})
    return scored


def tree_regression_run(spark: SparkSession, data_dir: str):
    """(held-out predictions, held-out RMSE) of the regression tree."""
    rows = regression_rows(spark, data_dir)
    train, test = keyed_split(rows, LINE_KEY, [0.7, 0.3], SPLIT_SEED)
    model = DecisionTreeRegressor(maxDepth=5, seed=SPLIT_SEED).fit(train.cache())
    scored = model.transform(test).select(*LINE_KEY, "label", "prediction")
    rmse = RegressionEvaluator(metricName="rmse").evaluate(scored)
    train.unpersist()
    return scored, float(rmse)


GRID_ORDER = [
    (reg, fit, en) for reg in (0.1, 0.01) for fit in (True, False) for en in (0.0, 0.5, 1.0)
]


def train_validation_run(spark: SparkSession, data_dir: str):
    """Tune elastic-net linear regression over the 12-setting grid on one
    80/20 train/validation split of 90% of the lines, refit the best on that
    90% and score the held-out 10%. Returns (settings table, held-out
    predictions)."""
    rows = regression_rows(spark, data_dir)
    work, held_out = keyed_split(rows, LINE_KEY, [0.9, 0.1], 12345)
    work = work.cache()
    lr = LinearRegression(maxIter=10)
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, [0.1, 0.01])
        .addGrid(lr.fitIntercept, [True, False])
        .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0])
        .build()
    )
    tvs = TrainValidationSplit(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(metricName="rmse"),
        trainRatio=0.8,
        seed=12345,
        parallelism=6,
    )
    model = tvs.fit(work)
    settings = []
    for params, rmse in zip(grid, model.validationMetrics):
        key = (params[lr.regParam], params[lr.fitIntercept], params[lr.elasticNetParam])
        settings.append((*key, float(rmse)))
    best = min(settings, key=lambda s: (s[3], GRID_ORDER.index(s[:3])))
    table = spark.createDataFrame(
        [(*s, s == best) for s in settings],
        "reg_param double, fit_intercept boolean, elastic_net double, validation_rmse double, is_best boolean",
    )
    scored = model.bestModel.transform(held_out).select(*LINE_KEY, "label", "prediction")
    work.unpersist()
    return table, scored


def svm_train_validation_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each grid setting, the best one flagged. The best
    model's predictions for the held-out lines are stored as a table."""
    settings, scored = train_validation_run(spark, data_dir)
    stored(scored, "tuned-regression-scores")
    return settings
