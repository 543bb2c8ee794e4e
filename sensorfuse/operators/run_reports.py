"""Evaluation reports built from the prediction log, which stores each run's prediction for each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_finite, is_finite, is_valid_index
from sensorfuse.functions.values import entry_at
from sensorfuse.operators.labels import with_class_names
from sensorfuse.operators.metrics import (
    class_scores,
    confusion_counts,
    is_correct,
    is_scored,
)
from sensorfuse.operators.ordered import (
    with_sort_position,
    with_running_aggregates,
    sum_before,
)

CONFIDENCE_BINS = 10

# Probabilities are clipped to this minimum so that a single row cannot make the log loss infinite.
MIN_PROBABILITY = 1e-15

# Each 64-bit bitmap word stores one bit for each of 2 ** _WORD_BITS readings.
_WORD_BITS = 6


def count_correct(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Count the scored rows (``n_rows``) and correct predictions (``correct_rows``) in each group."""
    return (
        predictions.filter(is_scored())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"), F.count_if(is_correct()).alias("correct_rows")
        )
    )


def named_class_scores(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per run and class, with class names from the run's label vocabulary."""
    scores = class_scores(confusion_counts(predictions, ["run_id"]), ["run_id"])
    activity = entry_at(F.col("class_names"), F.col("class_index"))
    return with_class_names(scores, runs).select(
        "run_id",
        "class_index",
        activity.alias("activity"),
        *scores.drop("run_id", "class_index").columns,
    )


def slice_accuracies(
    predictions: DataFrame, slice_cols: tuple[str, ...] = ("subject", "model")
) -> DataFrame:
    """Compute each run's accuracy for every value of each column in ``slice_cols``, along with its overall accuracy."""
    counts = count_correct(predictions, "run_id", *slice_cols)
    sum_exprs = [
        F.sum("n_rows").alias("n_rows"),
        F.sum("correct_rows").alias("correct_rows"),
    ]
    accuracy = F.col("correct_rows") / F.col("n_rows")
    slices = (
        counts.unpivot(
            ["run_id", "n_rows", "correct_rows"],
            list(slice_cols),
            "slice_kind",
            "slice_value",
        )
        .groupBy("run_id", "slice_kind", "slice_value")
        .agg(*sum_exprs)
    )
    run_accuracies = (
        counts.groupBy("run_id")
        .agg(*sum_exprs)
        .select("run_id", accuracy.alias("run_accuracy"))
    )
    return slices.withColumn("accuracy", accuracy).join(run_accuracies, "run_id")


def rank_grid_runs(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return grid search runs with their hyperparameters, ranked by unweighted mean accuracy across folds."""
    accuracy = F.col("correct_rows") / F.col("n_rows")
    scores = (
        count_correct(predictions.filter(F.col("fold").isNotNull()), "run_id", "fold")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_folds"),
            F.avg(accuracy).alias("cv_accuracy"),
            F.min(accuracy).alias("worst_fold_accuracy"),
        )
    )
    grid = runs.filter(F.col("run_kind") == "grid").select(
        "run_id", "impurity", "max_depth", "num_trees", "max_bins"
    )
    rank = F.row_number().over(
        Window.orderBy(F.round("cv_accuracy", 9).desc(), "run_id")
    )
    return (
        grid.join(scores, "run_id")
        .withColumn("place", rank)
        .withColumn("is_best", F.col("place") == 1)
    )


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Compute the contingency table and McNemar's statistic for each pair of runs, over the readings both scored.

    A run's outcomes for 64 consecutive readings are packed into two bitmap words. This deduplicates rows before
    the shuffle, and lets runs be joined once per word instead of once per reading.
    """
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod("reading_id", 2**_WORD_BITS).cast("int"),
    )
    bitmaps = (
        predictions.filter(is_scored())
        .groupBy("run_id", F.shiftright("reading_id", _WORD_BITS).alias("word"))
        .agg(
            F.bit_or(bit_mask).alias("scored"),
            F.bit_or(F.when(is_correct(), 0).otherwise(bit_mask)).alias("wrong"),
        )
    )

    def build_join_side(suffix: str) -> DataFrame:
        return bitmaps.select(
            "word",
            F.col("run_id").alias(f"run_{suffix}"),
            F.col("scored").bitwiseXOR(F.col("wrong")).alias(f"right_{suffix}"),
            F.col("wrong").alias(f"wrong_{suffix}"),
        )

    outcomes = {
        "both_right": ("right_a", "right_b"),
        "only_a_right": ("right_a", "wrong_b"),
        "only_b_right": ("wrong_a", "right_b"),
        "both_wrong": ("wrong_a", "wrong_b"),
    }
    counts = (
        build_join_side("a")
        .join(build_join_side("b"), "word")
        .filter(F.col("run_a") < F.col("run_b"))
        .groupBy("run_a", "run_b")
        .agg(
            *(
                F.sum(F.bit_count(F.col(a).bitwiseAND(F.col(b)))).alias(name)
                for name, (a, b) in outcomes.items()
            )
        )
    )
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    shared_count = F.col("both_right") + only_a + only_b + F.col("both_wrong")
    return counts.filter(shared_count > 0).select(
        "run_a",
        "run_b",
        shared_count.alias("shared_readings"),
        *outcomes,
        F.try_divide((only_a - only_b) ** 2, only_a + only_b).alias("mcnemar"),
    )


def calibration_bins(predictions: DataFrame, bins: int = CONFIDENCE_BINS) -> DataFrame:
    """Compute mean confidence, accuracy and log loss per run and equal-width confidence bin."""
    probability = F.col("probability")
    label = F.col("label")
    prediction = F.col("prediction")
    in_range = F.forall(probability, lambda p: p.between(0, 1))
    valid = predictions.filter(
        in_range
        & is_valid_index(label, probability)
        & is_valid_index(prediction, probability)
    )
    confidence = entry_at(probability, prediction)
    loss = -F.ln(F.greatest(entry_at(probability, label), F.lit(MIN_PROBABILITY)))
    return valid.groupBy(
        "run_id",
        F.least(F.floor(bins * confidence), F.lit(bins - 1)).cast("int").alias("bin"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg(confidence).alias("mean_confidence"),
        F.avg(is_correct().cast("double")).alias("accuracy"),
        F.avg(loss).alias("log_loss"),
    )


def class_aucs(predictions: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per run and class.

    A positive-negative pair counts as 1 if the positive has the higher score and 0.5 if they tie, so a single
    cumulative sum over the distinct scores accounts for all pairs.
    """
    group_cols = ("run_id", "class_index")
    is_positive = F.col("label") == F.col("class_index")
    scores = (
        predictions.filter(all_finite("label"))
        .select(
            "run_id", "label", F.posexplode("probability").alias("class_index", "score")
        )
        .filter(is_finite(F.col("score")))
        .groupBy(*group_cols, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    cumulative = with_running_aggregates(
        with_sort_position(scores, *group_cols, "score"),
        group_cols,
        negatives_below=sum_before("negatives"),
    )
    concordant_pairs = F.col("positives") * (
        F.col("negatives_below") + F.col("negatives") / 2
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("positives").alias("positive_rows"),
        F.sum("negatives").alias("negative_rows"),
        F.try_divide(
            F.sum(concordant_pairs),
            F.sum("positives").cast("double") * F.sum("negatives"),
        ).alias("auc"),
    )
