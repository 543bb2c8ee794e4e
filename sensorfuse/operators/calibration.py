"""Calibrate readings per device, so that a model learns the activity rather than device-specific errors.

At rest, a gyroscope should read zero and an accelerometer only gravity. The deviations give the gyroscope's bias and
the accelerometer's scale factor. Estimates use exact medians, which are robust to outliers and mislabelled segments.
Values are counted by range bucket before the shuffle, so data skew never forces a full sort of one device's readings.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_finite, all_present
from sensorfuse.operators.cleaning import is_accel, is_gyro
from sensorfuse.operators.ordered import exact_percentiles
from sensorfuse.schema import AXES

GRAVITY = 9.81
REST_LABELS = ("sit", "stand")
DEVICE_SENSOR_KEY = ("sensor", "model", "device")
MAX_BROADCAST_ESTIMATES = 500_000


def estimate_errors(
    readings: DataFrame, rest_labels: Sequence[str] = REST_LABELS
) -> DataFrame:
    """Estimate the gyroscope biases or accelerometer ``scale`` for each device sensor that has ``rest_rows``.

    Rest rows have a label in ``rest_labels`` and finite axes. The scale normalizes the median ``rest_magnitude`` to
    ``GRAVITY``, and is null if that median is 0.
    """
    at_rest = readings.filter(
        all_present(*DEVICE_SENSOR_KEY)
        & F.col("gt").isin(list(rest_labels))
        & all_finite(*AXES)
    )
    x, y, z = map(F.col, AXES)
    magnitude = F.least(F.sqrt(x * x + y * y + z * z), F.lit(sys.float_info.max))
    gyro_rates = at_rest.filter(is_gyro()).unpivot(
        list(DEVICE_SENSOR_KEY), list(AXES), "measure", "value"
    )
    values = gyro_rates.union(
        at_rest.filter(is_accel()).select(
            *DEVICE_SENSOR_KEY, F.lit("magnitude"), magnitude
        )
    )
    medians = exact_percentiles(
        values.withColumn("n_rows", F.lit(1)),
        (*DEVICE_SENSOR_KEY, "measure"),
        "value",
        "n_rows",
        "rest_rows",
        median=50,
    )

    def get_median(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("median")))

    return medians.groupBy(*DEVICE_SENSOR_KEY).agg(
        F.max("rest_rows").alias("rest_rows"),
        *(get_median(axis).alias(f"bias_{axis}") for axis in AXES),
        get_median("magnitude").alias("rest_magnitude"),
        F.try_divide(F.lit(GRAVITY), get_median("magnitude")).alias("scale"),
    )


def correct_readings(readings: DataFrame, errors: DataFrame) -> DataFrame:
    """Return all readings, correcting the axes and setting ``calibrated`` to true where ``errors`` has an estimate.

    The estimates may come from a different set of readings. Materialize them first, so that Spark can split skewed
    device partitions in the join if they are too large to broadcast. Null, NaN and infinite axes are unchanged.
    """
    scale = F.col("scale")
    corrected_axes = {
        axis: F.coalesce(F.col(axis) * scale, F.col(axis) - F.col(f"bias_{axis}"), axis)
        for axis in AXES
    }
    is_calibrated = F.coalesce(scale, "bias_x").isNotNull()
    estimates = (
        F.broadcast(errors) if errors.count() <= MAX_BROADCAST_ESTIMATES else errors
    )
    joined = readings.join(estimates, list(DEVICE_SENSOR_KEY), "left")
    return joined.withColumns(corrected_axes).select(
        *readings.columns, is_calibrated.alias("calibrated")
    )
