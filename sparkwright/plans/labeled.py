"""Jobs over ``labeled_lines``: comma-separated training lines
(``train-*.txt``: ``id,text,label``) and lines to score (``score-*.txt``:
``id,text``), with malformed lines mixed in.

Parsing is lenient: bad lines are quarantined as a table (with file and line
number) instead of failing the job or being silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.stats import chi2_sf
from sparkwright.functions.text import whitespace_terms
from sparkwright.operators.layout import report, stored
from sparkwright.plans.svm import false_discovery_threshold
from sparkwright.session import read_table, run_folder

LINE_KEY = ["file_name", "line_no"]
CV_SEED = 7


def csv_fields(value: Column) -> Column:
    """Split on ',' with trailing empty fields dropped; an empty line is one
    empty field."""
    return F.split(F.regexp_replace(value, ",+\\z", ""), ",", -1)


#: A decimal number, without the type suffixes that a cast would accept.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _label_value(field: Column) -> Column:
    text = F.regexp_replace(field, r"^\s+|\s+\z", "")
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


@dataclass
class ParsedLines:
    good: DataFrame
    rejected: DataFrame  # file_name, line_no, value, reason


def parse_training_lines(lines: DataFrame) -> ParsedLines:
    """Good ``train-*.txt`` lines as (file_name, line_no, id, text, label) and
    the rest with a reason. A good line has exactly three fields and a third
    that, trimmed, is a number equal to 0 or 1."""
    train = lines.where(F.col("file_name").startswith("train-")).withColumn(
        "__f", csv_fields(F.col("value"))
    )
    label = _label_value(F.get(F.col("__f"), 2))
    reason = (
        F.when(F.size("__f") != 3, F.lit("expected 3 fields"))
        .when(~label.isin(0.0, 1.0) | label.isNull(), F.lit("label is not 0 or 1"))
    )
    staged = train.withColumn("__reason", reason)
    good = staged.where(F.col("__reason").isNull()).select(
        *LINE_KEY,
        F.get(F.col("__f"), 0).alias("id"),
        F.get(F.col("__f"), 1).alias("text"),
        label.alias("label"),
    )
    rejected = staged.where(F.col("__reason").isNotNull()).select(
        *LINE_KEY, "value", F.col("__reason").alias("reason")
    )
    return ParsedLines(good, rejected)


def parse_score_lines(lines: DataFrame) -> ParsedLines:
    """Good ``score-*.txt`` lines (exactly two fields) as (file_name, line_no,
    id, text) and the rest with a reason."""
    score = lines.where(F.col("file_name").startswith("score-")).withColumn(
        "__f", csv_fields(F.col("value"))
    )
    ok = F.size("__f") == 2
    good = score.where(ok).select(
        *LINE_KEY, F.get(F.col("__f"), 0).alias("id"), F.get(F.col("__f"), 1).alias("text")
    )
    rejected = score.where(~ok).select(*LINE_KEY, "value", F.lit("expected 2 fields").alias("reason"))
    return ParsedLines(good, rejected)


def labeled_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good training lines as (id, text, label). The rejected lines, with file
    and line number, and their count are stored beside other runs' tables."""
    parsed = parse_training_lines(read_table(spark, data_dir, "labeled_lines"))
    rejected = stored(parsed.rejected, "rejected-training-lines")
    report(spark, "labeled-lines-report", {"rejected_lines": rejected.count()})
    return parsed.good


LABELED_LINES_PARSE_SQL = """
WITH f AS (SELECT file_name, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f
           FROM labeled_lines WHERE starts_with(file_name, 'train-'))
SELECT file_name, line_no, f[1] AS id, f[2] AS text, TRY_CAST(trim(f[3]) AS DOUBLE) AS label
FROM f WHERE len(f) = 3 AND TRY_CAST(trim(f[3]) AS DOUBLE) IN (0.0, 1.0)
"""


def text_pipeline(num_features: int = 1000, reg_param: float = 0.01) -> Pipeline:
    """Lower-case and split on whitespace, hash term counts, logistic
    regression (10 iterations)."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="words"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            LogisticRegression(maxIter=10, regParam=reg_param),
        ]
    )


def save_text_model(training: DataFrame, model_path: str) -> PipelineModel:
    """Fit the text classifier on good training lines, save it to
    ``model_path`` (replacing an older model) and load it from there."""
    text_pipeline().fit(training).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def with_text_scores(texts: DataFrame, model: PipelineModel, *columns: str) -> DataFrame:
    """``columns`` of ``texts``, the ``probability`` that the label is 1, and
    the ``prediction``, 1.0 above one half."""
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return model.transform(texts).select(
        *columns, p1.alias("probability"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


@dataclass
class TextModelRun:
    scored: DataFrame  # id, text, probability, prediction
    model_path: str
    n_rejected_train: int
    n_rejected_score: int
    train_accuracy: float


def train_save_score(lines: DataFrame, model_path: str) -> TextModelRun:
    """Fit the text classifier on the good training lines, save it, reload it
    and score the good score lines."""
    train = parse_training_lines(lines)
    score = parse_score_lines(lines)
    training = train.good.cache()
    reloaded = save_text_model(training, model_path)
    scored = with_text_scores(score.good, reloaded, "id", "text")
    fitted = reloaded.transform(training)
    accuracy = fitted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    run = TextModelRun(
        scored=scored,
        model_path=model_path,
        n_rejected_train=stored(train.rejected, "rejected-training-lines").count(),
        n_rejected_score=stored(score.rejected, "rejected-score-lines").count(),
        train_accuracy=float(accuracy or 0.0),
    )
    training.unpersist()
    return run


def text_classifier_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and class of every good score line from a classifier
    trained, saved and reloaded in the same job."""
    lines = read_table(spark, data_dir, "labeled_lines")
    run = train_save_score(lines, run_folder(spark, "text_model"))
    figures = {
        "rejected_training_lines": run.n_rejected_train,
        "rejected_score_lines": run.n_rejected_score,
        "training_accuracy": run.train_accuracy,
    }
    report(spark, "text-classifier-report", figures)
    return run.scored


def cross_validate_text(lines: DataFrame, model_path: str):
    """Two-fold cross-validation of the hashed feature count and the
    regularisation by area under ROC; the best setting is refitted on all
    good training rows and saved. Returns (settings table, best model)."""
    spark = lines.sparkSession
    training = parse_training_lines(lines).good.cache()
    pipeline = text_pipeline()
    hashing, lr = pipeline.getStages()[1], pipeline.getStages()[2]
    grid = (
        ParamGridBuilder()
        .addGrid(hashing.numFeatures, [10, 100, 1000])
        .addGrid(lr.regParam, [0.1, 0.01])
        .build()
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
        numFolds=2,
        seed=CV_SEED,
        parallelism=6,
    )
    model = cv.fit(training)
    rows = [
        (int(pm[hashing.numFeatures]), float(pm[lr.regParam]), float(m))
        for pm, m in zip(grid, model.avgMetrics)
    ]
    best = max(rows, key=lambda r: (r[2], -r[0], r[1]))
    model.bestModel.write().overwrite().save(model_path)
    table = spark.createDataFrame(
        [(*r, r == best) for r in rows], "num_features int, reg_param double, mean_auc double, is_best boolean"
    )
    training.unpersist()
    return table, model.bestModel


def text_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean two-fold AUC of each setting, the best flagged (and saved)."""
    lines = read_table(spark, data_dir, "labeled_lines")
    return cross_validate_text(lines, run_folder(spark, "text_cv_model"))[0]


def signal_words(training: DataFrame, rate: float = 0.05) -> DataFrame:
    """Chi-square test of every word of ``text`` against ``label`` (0 or 1).

    Per word: the lines that hold it, those of them with label 1, the statistic
    (0 where all lines, or none, have the word or the label) and whether the word
    is selected, with ``rate`` of the selected ones expected to be chance finds.
    Only totals reach the caller, and common words are summed up per task."""
    n, positive = training.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    words = training.select("label", F.explode(F.array_distinct(whitespace_terms("text"))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("label").cast("long").alias("n_positive")
    )
    # Observed and expected counts differ by the same amount in all four cells.
    totals = [(r, c) for r in (F.col("n_lines"), n - F.col("n_lines")) for c in (positive, n - positive)]
    difference = F.col("n_positive") - F.col("n_lines") * positive / n if n else F.lit(0.0)
    statistic = sum(F.try_divide(difference * difference * n, r * F.lit(c)) for r, c in totals)
    tests = counts.withColumn("chi_square", F.coalesce(statistic, F.lit(0.0)))
    tests = stored(tests.withColumn("p_value", chi2_sf(F.col("chi_square"), F.lit(1))), "word-tests")
    selected = F.col("p_value") <= false_discovery_threshold(tests, rate)
    return tests.select("word", "n_lines", "n_positive", "chi_square", selected.alias("selected"))


def label_signal_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the good training lines, and which of them tell the labels
    apart."""
    return signal_words(parse_training_lines(read_table(spark, data_dir, "labeled_lines")).good)
