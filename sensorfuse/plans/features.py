"""Summary statistics and baseline models for the six sensor features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.functions.predicates import all_finite
from sensorfuse.operators import baselines, distributions, fusion
from sensorfuse.schema import FEATURES
from sensorfuse.settings import ForestSettings
from sensorfuse.sources.tables import read_sensors


def axis_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, grouped by activity."""
    return distributions.describe_features(
        fusion.unpivot_features(*read_sensors(spark, data_dir))
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature correlations per activity to detect redundancy between the sensors."""
    return distributions.correlate_features(
        fusion.fuse_finite_examples(*read_sensors(spark, data_dir))
    )


def feature_split_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their best single split for classifying activities, under both impurity measures."""
    return distributions.rank_single_splits(
        fusion.unpivot_features(*read_sensors(spark, data_dir))
    )


def phone_model_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution shift (Kolmogorov-Smirnov distance) across phone models, per activity and feature."""
    return distributions.compute_model_ks_distances(
        fusion.unpivot_features(*read_sensors(spark, data_dir))
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bins: int = ForestSettings().max_bins
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries per feature, defaulting to the forest's bin count."""
    return distributions.equal_frequency_cuts(
        fusion.fuse_examples(*read_sensors(spark, data_dir)), bins
    )


def linear_baseline(
    spark: SparkSession, data_dir: str, penalty: float = baselines.WEIGHT_PENALTY
) -> DataFrame:
    """Fit a multinomial logistic baseline for the forest and return its coefficients and correct prediction counts."""
    return baselines.fit_linear_classifier(
        fusion.fuse_finite_examples(*read_sensors(spark, data_dir)), penalty
    )


def motion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run activity-seeded k-means on sensor pairs and report cluster separation and unlabelled pair assignments."""
    points = fusion.scorable_pairs(*read_sensors(spark, data_dir)).filter(
        all_finite(*FEATURES)
    )
    return baselines.fit_activity_seeded_kmeans(points)
