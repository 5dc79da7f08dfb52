"""Scoring predictions: outcome tags, confusion counts and ratios.

All counts come from one global aggregate (partial per task, then a single
tiny merge), so scoring a billion predictions costs one pass. A ratio whose
denominator is zero is NULL rather than an error or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outcome(label: str = "label", prediction: str = "prediction", positive: int = 1) -> Column:
    """'TP', 'FP', 'FN' or 'TN' for the given positive class.

    A false positive is an actual negative predicted positive; a missed
    positive is a false negative, never a false positive.
    """
    actual_pos = F.col(label) == F.lit(positive)
    predicted_pos = F.col(prediction) == F.lit(positive)
    return (
        F.when(actual_pos & predicted_pos, F.lit("TP"))
        .when(~actual_pos & predicted_pos, F.lit("FP"))
        .when(actual_pos & ~predicted_pos, F.lit("FN"))
        .otherwise(F.lit("TN"))
    )


def tag_outcomes(predictions: DataFrame, positive: int = 1) -> DataFrame:
    """Add ``outcome`` to each (label, prediction) row."""
    return predictions.withColumn("outcome", outcome(positive=positive))


def _positive(positive: int | Column) -> Column:
    return positive if isinstance(positive, Column) else F.lit(positive)


def confusion_counts(positive: int | Column = 1, label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Aggregate expressions for tp, fp, fn, tn as BIGINT.

    ``positive`` is the positive class, or a column holding it per row.
    """
    actual_pos = F.col(label) == _positive(positive)
    predicted_pos = F.col(prediction) == _positive(positive)
    return [
        F.count_if(actual_pos & predicted_pos).cast("bigint").alias("tp"),
        F.count_if(~actual_pos & predicted_pos).cast("bigint").alias("fp"),
        F.count_if(actual_pos & ~predicted_pos).cast("bigint").alias("fn"),
        F.count_if(~actual_pos & ~predicted_pos).cast("bigint").alias("tn"),
    ]


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratios(tp="tp", fp="fp", fn="fn", tn="tn") -> list[Column]:
    """accuracy, precision, recall and F-measure from the four counts."""
    tp_c, fp_c, fn_c, tn_c = (F.col(c) for c in (tp, fp, fn, tn))
    return [
        ratio(tp_c + tn_c, tp_c + fp_c + fn_c + tn_c).alias("accuracy"),
        ratio(tp_c, tp_c + fp_c).alias("precision"),
        ratio(tp_c, tp_c + fn_c).alias("recall"),
        ratio(2 * tp_c, 2 * tp_c + fp_c + fn_c).alias("f_measure"),
    ]


def evaluate(predictions: DataFrame, positive: int | Column = 1, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn, accuracy, precision, recall, f_measure (per ``by``).

    Without ``by`` the result is exactly one row, also for no predictions.
    """
    counts = (
        predictions.groupBy(*by).agg(*confusion_counts(positive))
        if by
        else predictions.agg(*confusion_counts(positive))
    )
    return counts.select(*by, "tp", "fp", "fn", "tn", *ratios())


def evaluate_each(keys: DataFrame, predictions: DataFrame, by: Sequence[str], positive: int | Column = 1) -> DataFrame:
    """Like ``evaluate`` per ``by``, with one row for each row of ``keys``.

    A key without predictions gets zero counts and NULL ratios.
    """
    counts = predictions.groupBy(*by).agg(*confusion_counts(positive))
    every = keys.join(counts, list(by), "left").fillna(0, ["tp", "fp", "fn", "tn"])
    return every.select(*keys.columns, "tp", "fp", "fn", "tn", *ratios())


def per_class_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support, predicted, correct, precision, recall and F-measure per class.

    One pass: every row counts once for its actual class and once for its
    predicted class, then a single aggregate per class adds them up.
    """
    actual = predictions.select(
        F.col(label).alias("label"),
        F.lit(1).alias("_s"),
        F.lit(0).alias("_p"),
        (F.col(label) == F.col(prediction)).cast("int").alias("_c"),
    )
    predicted = predictions.select(
        F.col(prediction).alias("label"),
        F.lit(0).alias("_s"),
        F.lit(1).alias("_p"),
        F.lit(0).alias("_c"),
    )
    sums = actual.unionByName(predicted).groupBy("label").agg(
        F.sum("_s").cast("bigint").alias("support"),
        F.sum("_p").cast("bigint").alias("predicted"),
        F.sum("_c").cast("bigint").alias("correct"),
    )
    s, p, c = F.col("support"), F.col("predicted"), F.col("correct")
    return sums.select(
        "label",
        "support",
        "predicted",
        "correct",
        ratio(c, p).alias("precision"),
        ratio(c, s).alias("recall"),
        ratio(2 * c, s + p).alias("f_measure"),
    )


def metrics_rows(metrics: DataFrame) -> DataFrame:
    """The four ratios of one evaluation as (metric, value) rows, in order."""
    return metrics.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("ord"), F.lit("Accuracy").alias("metric"), F.col("accuracy").alias("value")),
                F.struct(F.lit(2).alias("ord"), F.lit("Precision").alias("metric"), F.col("precision").alias("value")),
                F.struct(F.lit(3).alias("ord"), F.lit("Recall").alias("metric"), F.col("recall").alias("value")),
                F.struct(F.lit(4).alias("ord"), F.lit("F-measure").alias("metric"), F.col("f_measure").alias("value")),
            )
        )
    )
