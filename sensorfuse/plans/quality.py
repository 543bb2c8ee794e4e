"""Data quality reports on the sensor tables, to review before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.operators import quality
from sensorfuse.operators.cleaning import union_sensors
from sensorfuse.sources.tables import read_sensors


def fusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each step from raw readings to training examples, per phone model."""
    return quality.compute_fusion_funnel(*read_sensors(spark, data_dir))


def unpaired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean readings that the fusion join drops as unmatched, each with the reason."""
    return quality.find_unpaired(*read_sensors(spark, data_dir))


def label_conflict_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the two sensors' labels for the same reading, to show which classes lose rows in fusion."""
    return quality.count_label_conflicts(*read_sensors(spark, data_dir))


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate reading keys and the join fan-out they cause in the fused table."""
    return quality.find_duplicate_keys(*read_sensors(spark, data_dir))


def handset_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, missing labels and duplicate rows per sensor and handset."""
    return quality.profile_handsets(union_sensors(*read_sensors(spark, data_dir)))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cheap approximate distinct counts of reading keys and subjects per sensor and phone model."""
    return quality.estimate_distinct(union_sensors(*read_sensors(spark, data_dir)))


def approx_heavy_recordings(
    spark: SparkSession, data_dir: str, share: float = quality.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the heavy-hitter recordings that dominate a sensor's table and would bias training."""
    return quality.find_heavy_hitter_recordings(
        union_sensors(*read_sensors(spark, data_dir)), share
    )
