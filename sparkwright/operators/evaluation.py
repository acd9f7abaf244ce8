"""Binary-score evaluation (ROC curve, exact area under it, best-F1
threshold) from running totals over the distinct scores.

The running totals are distributed: distinct scores are dealt into sorted
ranges, as many as their number calls for, each range is accumulated on its
own, and a range's starting offset is the total of the ranges above it (a
table with one row per range, broadcast). No step sorts all scores in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.operators.layout import stored

#: Distinct scores in a range, about.
RANGE_ROWS = 500_000


def running_totals_desc(
    df: DataFrame, order_col: str, sum_cols: list[str], range_rows: int = RANGE_ROWS
) -> DataFrame:
    """For each row of a stored table (one per distinct ``order_col``), the
    sums of ``sum_cols`` over all rows with ``order_col`` greater than or equal
    to its own, in columns ``cum_<name>``."""
    num_ranges = max(1, -(-df.count() // range_rows))
    ranged = df.repartitionByRange(num_ranges, order_col)
    # Stored, so that both uses below see the same ranges.
    staged = stored(ranged.withColumn("__range", F.spark_partition_id()), "score-ranges")
    range_totals = staged.groupBy("__range").agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    above = Window.orderBy(F.col("__range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(
        "__range",
        *[F.coalesce(F.sum(f"__t_{c}").over(above), F.lit(0)).alias(f"__o_{c}") for c in sum_cols],
    )
    within = Window.partitionBy("__range").orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = staged.select(
        "*", *[F.sum(c).over(within).alias(f"__l_{c}") for c in sum_cols]
    )
    # One row per range: small enough to broadcast by construction.
    joined = local.join(F.broadcast(offsets), "__range")
    return joined.select(
        *df.columns,
        *[(F.col(f"__l_{c}") + F.col(f"__o_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score (label 1 is positive), stored
    so that the scores are computed once."""
    counts = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )
    return stored(counts, "score-counts")


def _class_totals(counts: DataFrame):
    row = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("q")).first()
    return int(row["p"] or 0), int(row["q"] or 0)


def _rate(num: Column, den: int) -> Column:
    return F.lit(None).cast("double") if den == 0 else num / F.lit(float(den))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``threshold``, ``fpr``, ``tpr``: a first point at +infinity, then one
    per distinct score t with rates of ``score >= t``."""
    counts = score_counts(scored, score, label)
    p, q = _class_totals(counts)
    cum = running_totals_desc(counts, "score", ["pos", "neg"])
    points = cum.select(
        F.col("score").alias("threshold"),
        _rate(F.col("cum_neg"), q).alias("fpr"),
        _rate(F.col("cum_pos"), p).alias("tpr"),
    )
    start = scored.sparkSession.createDataFrame(
        [(float("inf"), 0.0 if q else None, 0.0 if p else None)], "threshold double, fpr double, tpr double"
    )
    return start.unionByName(points)


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact trapezoid area under the ROC curve (ties count one half); null
    when a class is absent."""
    counts = score_counts(scored, score, label)
    p, q = _class_totals(counts)
    if p == 0 or q == 0:
        return scored.sparkSession.createDataFrame([(None,)], "auc double")
    cum = running_totals_desc(counts, "score", ["pos", "neg"])
    # Segment at score t: fpr rises by neg/q while tpr goes from
    # (cum_pos - pos)/p to cum_pos/p.
    width = F.col("neg").cast("double") / q
    height = (2.0 * F.col("cum_pos") - F.col("pos")) / (2.0 * p)
    area = F.sum(width * height)
    return cum.agg(area.cast("double").alias("auc"))


def best_f1_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """The threshold t maximising F1 of ``score >= t`` (ties to the larger
    t), with its F1, precision and recall."""
    counts = score_counts(scored, score, label)
    p, _ = _class_totals(counts)
    cum = running_totals_desc(counts, "score", ["pos", "neg"])
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = _rate(F.col("cum_pos"), p)
    f1 = F.when((precision + recall) == 0, F.lit(0.0)).otherwise(
        2 * precision * recall / (precision + recall)
    )
    metrics = cum.select(
        F.col("score").alias("threshold"), f1.alias("f1"), precision.alias("precision"), recall.alias("recall")
    )
    return metrics.orderBy(F.col("f1").desc_nulls_last(), F.col("threshold").desc()).limit(1)
