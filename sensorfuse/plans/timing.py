"""Reports on the sample indexes and timestamps of the recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.operators import timing
from sensorfuse.operators.cleaning import union_sensors
from sensorfuse.operators.fusion import fuse
from sensorfuse.sources.tables import ACCEL_TABLE, read_sensor, read_sensors, table_path


def counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing sample indexes per sensor and recording."""
    return timing.find_counter_gaps(union_sensors(*read_sensors(spark, data_dir)))


def recording_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each recording's actual sampling rate, longest gap and late arrivals, which vary between phones."""
    return timing.measure_timing(
        union_sensors(*read_sensors(spark, data_dir, row_ids=True))
    )


def pair_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the clock offset between the readings that fusion joins by sample index, per handset."""
    return timing.clock_offsets(fuse(*read_sensors(spark, data_dir)))


def nearest_time_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each accelerometer reading to the nearest gyroscope reading in time, to validate the sample index join."""
    return timing.pair_by_nearest_time(*read_sensors(spark, data_dir, row_ids=True))


def activity_segments(
    spark: SparkSession, data_dir: str, gap_ns: int = timing.SEGMENT_GAP_NS
) -> DataFrame:
    """Split each recording into activity segments with start and end times, using the accelerometer labels."""
    return timing.find_segments(
        read_sensor(spark, table_path(data_dir, ACCEL_TABLE), row_ids=True), gap_ns
    )
