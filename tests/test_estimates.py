"""Test approximate and optimization-based jobs against brute-force reference results."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from sensorfuse.operators import bootstrap, distributions, metrics
from sensorfuse.operators.quality import estimate_distinct
from sensorfuse.plans import (
    evaluation,
    evaluation_sql,
    features,
    fusion_sql,
    quality,
    quality_sql,
)
from sensorfuse.schema import FEATURES
from sensorfuse.sources.scratch import create_local_df
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.made_up import make_reading, write_study


def test_approx_distinct_counts_are_within_tolerance(spark, study):
    exact_counts = {
        row[:2]: row[2:] for row in fetch_sql_rows(study, quality_sql.DISTINCT_KEYS)
    }
    estimates = {
        row[:2]: row[2:] for row in quality.approx_distinct_keys(spark, study).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for group, (n_rows, *counts) in exact_counts.items():
        assert estimates[group][0] == n_rows
        assert estimates[group][1:] == pytest.approx(counts, rel=0.05, abs=2)


def test_high_cardinality_sketch_is_accurate_and_ignores_duplicates_and_partitioning(
    spark,
):
    keys_df = spark.range(300_000).select(
        F.lit("gyroscope").alias("sensor"),
        F.col("id").alias("sample_idx"),
        *(F.lit("x").alias(name) for name in ("subject", "model", "device")),
    )
    baseline = estimate_distinct(keys_df.coalesce(1)).drop("n_rows").collect()
    assert [row.approx_keys for row in baseline] == pytest.approx(
        [300_000] * 2, rel=0.03
    )
    assert_same_rows(
        estimate_distinct(keys_df.union(keys_df).repartition(7)).drop("n_rows"),
        baseline,
    )


def test_feature_bins_have_approximately_equal_frequency(spark, study):
    sorted_features = np.sort(
        np.array(
            fetch_sql_rows(
                study, f"SELECT {fusion_sql.FEATURES} FROM {fusion_sql.EXAMPLES}"
            )
        ),
        axis=0,
    )
    cuts = features.approx_feature_bins(spark, study).collect()
    assert sorted((cut.feature, cut.cut_no) for cut in cuts) == sorted(
        itertools.product(FEATURES, range(1, 70))
    )
    for feature, cut_no, cut_value, n_rows in cuts:
        values = sorted_features[:, FEATURES.index(feature)]
        assert n_rows == len(values) and cut_value in values
        assert (values < cut_value).sum() <= (cut_no / 70 + 0.001) * n_rows + 1
        assert (values <= cut_value).sum() >= (cut_no / 70 - 0.001) * n_rows - 1


def test_feature_bins_weight_partition_groups_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(distributions, "SUMMARY_GROUPS", 3)
    skewed_df = spark.range(0, 60_000, 1, 1).union(spark.range(60_000, 70_000, 1, 6))
    examples = skewed_df.select(
        *(F.col("id").cast("double").alias(name) for name in FEATURES)
    )
    cuts = distributions.equal_frequency_cuts(examples, bins=70).collect()
    assert len(cuts) == 69 * len(FEATURES) and {cut.n_rows for cut in cuts} == {70_000}
    assert max(abs(cut.cut_value - 1_000 * cut.cut_no) for cut in cuts) <= 70


def test_linear_baseline_converges_to_optimum(spark, study):
    rows = fetch_sql_rows(
        study,
        f"SELECT activity, {fusion_sql.FEATURES} FROM {fusion_sql.FINITE_EXAMPLES}",
    )
    model_rows = sorted(features.linear_baseline(spark, study).collect())
    class_names = [row.activity for row in model_rows]
    design_matrix = np.array([(1, *row[1:]) for row in rows])
    labels = np.array([class_names.index(row[0]) for row in rows])
    coefficients = np.array([row[2:-1] for row in model_rows])
    logits = design_matrix @ coefficients.T
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    residuals = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True)
        - np.eye(len(class_names))[labels]
    )
    gradient = residuals.T @ design_matrix / len(
        design_matrix
    ) + 0.01 * coefficients * [0, *[1] * len(FEATURES)]
    assert np.abs(gradient).max() < 0.001
    assert coefficients[:, 0].sum() == pytest.approx(0, abs=1e-9)
    assert [row.n_rows for row in model_rows] == np.bincount(labels).tolist()
    correct_labels = labels[logits.argmax(axis=1) == labels]
    assert [row.correct_rows for row in model_rows] == np.bincount(
        correct_labels, minlength=len(class_names)
    ).tolist()


def test_linear_baseline_has_zero_coefficients_for_single_class(spark, tmp_path):
    study = write_study(
        tmp_path,
        phone_accel=[make_reading(1), make_reading(2)],
        phone_gyro=[make_reading(1), make_reading(2)],
    )
    assert_same_rows(
        features.linear_baseline(spark, study), [("walk", 2, *[0.0] * 7, 2)]
    )


def test_motion_clusters_match_ten_reference_kmeans_iterations(spark, study):
    pairs = fetch_sql_rows(
        study,
        f"SELECT activity, {fusion_sql.FEATURES} FROM {fusion_sql.SCORABLE_PAIRS}",
    )
    finite_rows = [row for row in pairs if all(map(math.isfinite, row[1:]))]
    activities = np.array([row[0] for row in finite_rows], object)
    points = np.array([row[1:] for row in finite_rows])
    class_counts = Counter(name for name in activities if name is not None)
    top_classes = sorted(
        sorted(class_counts, key=lambda name: (-class_counts[name], name))[:6]
    )
    centroids = np.array(
        [points[activities == name].mean(axis=0) for name in top_classes]
    )
    for _ in range(10):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for index in np.unique(assignments):
            centroids[index] = points[assignments == index].mean(axis=0)
    expected = []
    for index, name in enumerate(top_classes):
        member_labels = list(activities[assignments == index])
        expected.append(
            (
                name,
                *centroids[index].tolist(),
                len(member_labels),
                member_labels.count(name),
                member_labels.count(None),
            )
        )
    assert_same_rows(features.motion_clusters(spark, study), expected)


@pytest.mark.parametrize(
    "job",
    [
        features.linear_baseline,
        features.motion_clusters,
        features.approx_feature_bins,
        quality.approx_distinct_keys,
        evaluation.accuracy_bootstrap,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_study, job):
    assert job(spark, empty_study).collect() == []


def assert_plausible_interval(interval, subject_counts):
    """Assert that the bounds are close to those of a larger bootstrap of per-subject (total, correct) row counts."""
    counts = np.array(subject_counts)
    resampled_totals = counts[
        np.random.default_rng(1).integers(len(counts), size=(20_000, len(counts)))
    ].sum(axis=1)
    quantiles = np.quantile(
        resampled_totals[:, 1] / resampled_totals[:, 0], [0.005, 0.06, 0.94, 0.995]
    )
    assert interval.n_subjects == len(subject_counts)
    assert interval.accuracy == pytest.approx(counts[:, 1].sum() / counts[:, 0].sum())
    assert quantiles[0] <= interval.accuracy_low <= quantiles[1]
    assert quantiles[2] <= interval.accuracy_high <= quantiles[3]


def test_bootstrap_intervals_match_reference_resampling(spark, study):
    select_list = "run_id, count(*), count(*) FILTER (correct)"
    subject_counts = fetch_sql_rows(
        study,
        f"SELECT {select_list} FROM {evaluation_sql.SCORED} GROUP BY run_id, subject",
    )
    intervals = evaluation.accuracy_bootstrap(spark, study).collect()
    assert {interval.run_id for interval in intervals} == {
        row[0] for row in subject_counts
    }
    for interval in intervals:
        assert_plausible_interval(
            interval, [row[1:] for row in subject_counts if row[0] == interval.run_id]
        )


def test_bootstrap_blocks_combine_into_single_resample(spark):
    rng = random.Random(5)
    subject_counts = [
        (n_rows, rng.randint(0, n_rows))
        for n_rows in (rng.randint(1, 30) for _ in range(60))
    ]
    rows = [
        (-1, f"s{subject_idx}", 1.0, float(row_idx < n_correct))
        for subject_idx, (n_rows, n_correct) in enumerate(subject_counts)
        for row_idx in range(n_rows)
    ]
    predictions_df = create_local_df(
        spark, rows, "run_id bigint, subject string, label double, prediction double"
    )
    assert_plausible_interval(
        bootstrap.bootstrap_accuracy_intervals(
            predictions_df, profiles_per_block=3
        ).first(),
        subject_counts,
    )


def test_metrics_match_mllib(spark):
    pairs = [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 1),
        (2, 2),
        (0, 2),
        (2, 0),
        (3, 0),
        (0, 4),
    ]
    predictions_df = create_local_df(
        spark,
        [(1, float(p), float(y)) for p, y in pairs],
        "run int, prediction double, label double",
    )
    confusion_df = metrics.confusion_counts(predictions_df, ["run"])
    actual = metrics.classification_scores(confusion_df, ["run"]).first().asDict()
    actual |= metrics.index_errors(confusion_df, ["run"]).first().asDict()
    mllib_metric_names = {
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
    }
    for name in ("accuracy", "f1", *mllib_metric_names):
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_metric_names.get(name, name)
        )
        assert actual[name] == pytest.approx(evaluator.evaluate(predictions_df))
    for name in metrics.INDEX_ERRORS:
        evaluator = RegressionEvaluator(
            metricName="var" if name == "explained_variance" else name
        )
        assert actual[name] == pytest.approx(evaluator.evaluate(predictions_df))
