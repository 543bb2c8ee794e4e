"""Clean one sensor's readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_finite, all_present, is_labelled
from sensorfuse.schema import (
    ACCELEROMETER,
    AXES,
    TIME_COLUMNS,
    GYROSCOPE,
    RECORDING_KEY,
    UNLABELLED,
)


def is_clean(marker: str = UNLABELLED) -> Column:
    """Check that a reading has three non-null axes and a label. NaN axes pass; they are dropped before training."""
    return all_present(*AXES) & is_labelled("gt", marker)


def clean_readings(readings: DataFrame, marker: str = UNLABELLED) -> DataFrame:
    """Return readings with three non-null axes and a label other than ``marker``."""
    return readings.filter(is_clean(marker))


def filter_signal_readings(readings: DataFrame) -> DataFrame:
    """Return readings, labelled or not, with a complete recording key, a creation time and finite axes."""
    return readings.filter(
        all_present(*RECORDING_KEY, "creation_time") & all_finite(*AXES)
    )


def drop_time_columns(readings: DataFrame) -> DataFrame:
    """Drop the timestamp columns, if present."""
    return readings.drop(*TIME_COLUMNS)


def union_sensors(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Union both sensors' rows, adding a leading ``sensor`` column."""
    return accel.select(F.lit(ACCELEROMETER).alias("sensor"), "*").unionByName(
        gyro.select(F.lit(GYROSCOPE).alias("sensor"), "*")
    )


def split_by_sensor(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into accelerometer and gyroscope DataFrames, dropping the ``sensor`` column."""
    return readings.filter(is_accel()).drop("sensor"), readings.filter(is_gyro()).drop(
        "sensor"
    )


def is_accel() -> Column:
    return F.col("sensor") == ACCELEROMETER


def is_gyro() -> Column:
    return F.col("sensor") == GYROSCOPE
