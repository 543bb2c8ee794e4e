"""Classifier metrics.

All metrics are derived from confusion counts: rows with the ``group_by`` columns, ``label``, ``prediction``
and ``n_rows``. Counts are partially aggregated before the shuffle, so this scales to runs of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_finite
from sensorfuse.functions.values import sum_where

INDEX_ERRORS = ("mse", "mae", "rmse", "r2", "explained_variance")


def is_scored() -> Column:
    """Check that both the true and the predicted class index are finite."""
    return all_finite("label", "prediction")


def is_correct() -> Column:
    return F.col("label") == F.col("prediction")


def confusion_counts(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count scored rows for each observed combination of group, ``label`` and ``prediction``."""
    return (
        predictions.filter(is_scored())
        .groupBy(*group_by, "label", "prediction")
        .agg(F.count("*").alias("n_rows"))
    )


def with_label_shares(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add ``label_share``, each confusion count as a fraction of the group's rows with that label."""
    label_total = F.sum("n_rows").over(Window.partitionBy(*group_by, "label"))
    return counts.withColumn("label_share", F.col("n_rows") / label_total)


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def class_scores(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for each ``class_index`` that appears as a label or prediction."""
    class_entries = F.array(
        F.struct(F.col("label").alias("class_index"), F.lit(True).alias("as_label")),
        F.struct(
            F.col("prediction").alias("class_index"), F.lit(False).alias("as_label")
        ),
    )
    is_label = F.col("as_label")
    class_counts = (
        counts.select("*", F.inline(class_entries))
        .groupBy(*group_by, "class_index")
        .agg(
            sum_where(is_label, "n_rows").alias("true_rows"),
            sum_where(~is_label, "n_rows").alias("predicted_rows"),
            sum_where(is_label & is_correct(), "n_rows").alias("correct_rows"),
        )
    )
    support = F.col("true_rows")
    n_predicted = F.col("predicted_rows")
    true_positives = F.col("correct_rows")
    return class_counts.withColumns(
        {
            "class_precision": _ratio_or_zero(true_positives, n_predicted),
            "class_recall": _ratio_or_zero(true_positives, support),
            "class_f1": _ratio_or_zero(2 * true_positives, support + n_predicted),
        }
    )


def classification_scores(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute accuracy, test error, and support-weighted precision, recall and F1."""
    n_rows = F.sum("true_rows")
    accuracy = F.try_divide(F.sum("correct_rows"), n_rows)

    def weighted_mean(metric: str) -> Column:
        return F.try_divide(F.sum(F.col(metric) * F.col("true_rows")), n_rows)

    return (
        class_scores(counts, group_by)
        .groupBy(*group_by)
        .agg(
            n_rows.alias("n_rows"),
            accuracy.alias("accuracy"),
            (1 - accuracy).alias("test_error"),
            weighted_mean("class_precision").alias("weighted_precision"),
            accuracy.alias("weighted_recall"),
            weighted_mean("class_f1").alias("f1"),
        )
    )


def index_errors(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute regression metrics between the predicted and true class indices.

    These treat indices as numeric values and so depend on vocabulary order; use ``classification_scores``
    for model selection. ``explained_variance`` follows MLlib: the mean squared distance of the
    predictions from the mean label. ``r2`` is null when all labels are equal.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    n_rows = F.col("n_rows")
    window = Window.partitionBy(*group_by)
    with_mean = counts.withColumn(
        "mean_label", F.sum(label * n_rows).over(window) / F.sum(n_rows).over(window)
    )

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(value * n_rows), F.sum(n_rows))

    mse = weighted_mean((prediction - label) ** 2)
    label_variance = weighted_mean((label - F.col("mean_label")) ** 2)
    return with_mean.groupBy(*group_by).agg(
        F.sum(n_rows).alias("n_rows"),
        mse.alias("mse"),
        weighted_mean(F.abs(prediction - label)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            F.min(label) < F.max(label), 1 - F.try_divide(mse, label_variance)
        ).alias("r2"),
        weighted_mean((prediction - F.col("mean_label")) ** 2).alias(
            "explained_variance"
        ),
    )
