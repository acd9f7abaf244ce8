"""Supervised models on the specimen measurements: index labels and
features on training rows only, split at random, fit, predict held-out rows
and decode the predicted labels.

Training rows are cached for the iterations of the fit and released after.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.features import assemble, complete_rows
from sparkwright.operators.layout import report
from sparkwright.operators.sampling import keyed_split
from sparkwright.plans.specimens import MEASUREMENTS, normalised_species
from sparkwright.session import read_table, run_folder

SPLIT_SEED = 2024


@dataclass
class ClassifierRun:
    predictions: DataFrame  # specimen_id, species, predicted_species[, probability]
    metrics: dict[str, float]
    rules_path: str | None = None


def reported(run: ClassifierRun, name: str) -> DataFrame:
    """The run's predictions, once its held-out metrics are stored."""
    report(run.predictions.sparkSession, name, run.metrics)
    return run.predictions


def labelled_rows(spark: SparkSession, data_dir: str, species: list[str] | None = None) -> DataFrame:
    """Complete rows with the normalised species, optionally restricted."""
    rows = complete_rows(read_table(spark, data_dir, "specimens"), MEASUREMENTS)
    rows = rows.withColumn("species", normalised_species()).where(F.col("species").isNotNull())
    if species:
        rows = rows.where(F.col("species").isin(*species))
    return assemble(rows, MEASUREMENTS, "raw_features").select(
        "specimen_id", "species", "raw_features"
    )


def held_out_metrics(predictions: DataFrame) -> dict[str, float]:
    """Accuracy, test error and weighted F1 of held-out predictions."""
    from sparkwright.plans.specimens import multiclass_metrics

    row = multiclass_metrics(
        predictions.select(F.col("species").alias("label"), F.col("predicted_species").alias("prediction"))
    ).first()
    return {
        "accuracy": row["accuracy"],
        "test_error": row["error_rate"],
        "weighted_f1": row["weighted_f1"],
    }


def fit_and_predict(rows: DataFrame, classifier, max_categories: int, seed: int = SPLIT_SEED):
    """Split 70/30 (keyed on the specimen id, so repeated copies of a row
    stay on one side), fit indexers and ``classifier`` on the 70% and predict
    the 30%. Returns (model, predictions)."""
    train, test = keyed_split(rows, ["specimen_id"], [0.7, 0.3], seed)
    train = train.cache()
    # Labels are indexed on training rows alone: an index for unseen labels
    # would give the model a class that no row has.
    label_indexer = StringIndexer(inputCol="species", outputCol="label").fit(train)
    feature_indexer = VectorIndexer(
        inputCol="raw_features", outputCol="features", maxCategories=max_categories, handleInvalid="keep"
    )
    stages = [feature_indexer, classifier.setLabelCol("label").setFeaturesCol("features")]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_species", labels=label_indexer.labels
    )
    predictions = decoder.transform(model.transform(test))
    train.unpersist()
    return model, predictions


def write_rules(spark: SparkSession, text: str, name: str) -> str:
    """Write a model's learned rules as a one-file text table; return its path."""
    path = run_folder(spark, name)
    spark.createDataFrame([(line,) for line in text.splitlines()], "value string").coalesce(1).write.text(path)
    return path


def logistic_species_run(spark: SparkSession, data_dir: str) -> ClassifierRun:
    """Elastic-net logistic regression separating rubra from nivea."""
    rows = labelled_rows(spark, data_dir, ["rubra", "nivea"])
    lr = LogisticRegression(maxIter=100, regParam=0.3, elasticNetParam=0.8)
    _, predicted = fit_and_predict(rows, lr, max_categories=20)
    out = predicted.select(
        "specimen_id",
        "species",
        "predicted_species",
        F.array_max(vector_array("probability")).alias("probability"),
    )
    return ClassifierRun(out, held_out_metrics(out))


def vector_array(c: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(c))


def species_logistic_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rubra/nivea rows with the decoded prediction and its
    probability."""
    return reported(logistic_species_run(spark, data_dir), "logistic-species-report")


def tree_species_run(spark: SparkSession, data_dir: str) -> ClassifierRun:
    """Decision tree (depth <= 5) over the three species."""
    rows = labelled_rows(spark, data_dir)
    model, predicted = fit_and_predict(rows, DecisionTreeClassifier(maxDepth=5, seed=SPLIT_SEED), 4)
    out = predicted.select("specimen_id", "species", "predicted_species")
    rules = write_rules(spark, model.stages[-1].toDebugString, "tree_rules")
    return ClassifierRun(out, held_out_metrics(out), rules)


def species_tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with the decision tree's decoded prediction."""
    return reported(tree_species_run(spark, data_dir), "tree-species-report")


def forest_species_run(spark: SparkSession, data_dir: str) -> ClassifierRun:
    """Random forest of ten trees over the three species."""
    rows = labelled_rows(spark, data_dir)
    forest = RandomForestClassifier(numTrees=10, seed=SPLIT_SEED)
    model, predicted = fit_and_predict(rows, forest, 4)
    out = predicted.select("specimen_id", "species", "predicted_species")
    rules = write_rules(spark, model.stages[-1].toDebugString, "forest_rules")
    return ClassifierRun(out, held_out_metrics(out), rules)


def species_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with the random forest's decoded prediction."""
    return reported(forest_species_run(spark, data_dir), "forest-species-report")


def logistic_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss at each iteration of a binary logistic fit (rubra against
    nivea) and the area under ROC on its training rows, one row per
    iteration."""
    rows = labelled_rows(spark, data_dir, ["rubra", "nivea"]).withColumn(
        "label", (F.col("species") == "nivea").cast("double")
    ).cache()
    model = LogisticRegression(
        maxIter=100, regParam=0.01, elasticNetParam=0.0, featuresCol="raw_features"
    ).fit(rows)
    summary = model.summary
    auc = float(summary.areaUnderROC)
    history = [float(x) for x in summary.objectiveHistory]
    rows.unpersist()
    return spark.createDataFrame(
        [(i, loss, auc) for i, loss in enumerate(history)],
        "iteration int, loss double, area_under_roc double",
    )
