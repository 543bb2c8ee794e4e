"""Evaluate previous runs from their prediction log.

Unless stated otherwise, each job counts every row with a finite label and prediction, including duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.operators import bootstrap, labels, metrics, run_reports
from sensorfuse.sources.tables import LOG_TABLE, RUNS_TABLE, read_table

_RUN_KEY = ("run_id",)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE)


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUNS_TABLE)


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_read_prediction_log(spark, data_dir), _RUN_KEY)


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged row's true and predicted class indices to names, using its run's vocabulary."""
    return labels.decode_prediction_log(
        _read_prediction_log(spark, data_dir), _read_runs(spark, data_dir)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, test error, and weighted precision, recall and F1."""
    return metrics.classification_scores(
        _compute_confusion_counts(spark, data_dir), _RUN_KEY
    )


def index_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five regression metrics between predicted and true class indices for each run."""
    return metrics.index_errors(_compute_confusion_counts(spark, data_dir), _RUN_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, as counts and as fractions of each true label."""
    return metrics.with_label_shares(
        _compute_confusion_counts(spark, data_dir), _RUN_KEY
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class, with class names."""
    return run_reports.named_class_scores(
        _read_prediction_log(spark, data_dir), _read_runs(spark, data_dir)
    )


def accuracy_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy per subject and per phone model, to find underperforming slices."""
    return run_reports.slice_accuracies(_read_prediction_log(spark, data_dir))


def fold_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged grid search candidates by mean fold accuracy, with their hyperparameters."""
    return run_reports.rank_grid_runs(
        _read_prediction_log(spark, data_dir), _read_runs(spark, data_dir)
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on the readings that both scored, to test whether they differ significantly.

    Each reading counts once, and is correct only if all of a run's rows for it are correct.
    """
    return run_reports.compare_runs(_read_prediction_log(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's confidence with its accuracy, to check whether its probabilities are calibrated."""
    return run_reports.calibration_bins(_read_prediction_log(spark, data_dir))


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC per run and class from the probabilities, regardless of the predicted class."""
    return run_reports.class_aucs(_read_prediction_log(spark, data_dir))


def accuracy_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy with a 95% bootstrap interval that accounts for within-subject correlation."""
    return bootstrap.bootstrap_accuracy_intervals(_read_prediction_log(spark, data_dir))
