"""Resample both sensors of each recording onto a common time grid using linear interpolation.

A *cell* is the interval between consecutive grid ticks. Only a cell's first and last points can be nearest to a tick,
so each recording is reduced to two points per cell and sensor before sorting, regardless of sampling rate or repeated
timestamps. Cells are then partitioned into blocks that overlap by the maximum interpolation gap. Each block contains
all the data its ticks need from both sensors, so interpolation and pairing require no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_present, is_labelled
from sensorfuse.functions.values import floor_divide
from sensorfuse.operators.cleaning import union_sensors, filter_signal_readings
from sensorfuse.schema import (
    ACCELEROMETER,
    AXES,
    GYROSCOPE,
    RECORDING_KEY,
    SENSORS,
    SUFFIXES,
)

TICK_NS = 20_000_000
MAX_GAP_NS = 1_000_000_000

# Minimum number of cells per block. Blocks grow as needed to keep the overlap overhead within 25%.
BLOCK_CELLS = 4_096


def _value_if_equal(left: Column, right: Column) -> Column:
    return F.when(left == right, left)


def _aggregate_cells(readings: DataFrame, tick_ns: int) -> DataFrame:
    """Return each ``cell``'s ``first`` and ``last`` point: a timestamp with its rows' mean axes and common label."""
    label = F.when(F.bool_and(is_labelled()), _value_if_equal(F.min("gt"), F.max("gt")))
    points = readings.groupBy(
        "sensor", *RECORDING_KEY, F.col("creation_time").alias("time")
    ).agg(*(F.avg(axis).alias(axis) for axis in AXES), label.alias("label"))
    point = F.struct("time", *AXES, "label")
    return points.groupBy(
        "sensor", *RECORDING_KEY, floor_divide(F.col("time"), tick_ns).alias("cell")
    ).agg(F.min(point).alias("first"), F.max(point).alias("last"))


def _interpolate_at_ticks(cells: DataFrame, tick_ns: int, max_gap_ns: int) -> DataFrame:
    """Interpolate each sensor's ``value`` at every ``tick_time`` where it is defined.

    Each cell generates the ticks since the previous non-empty cell.
    """
    cell, block, first, prev = map(F.col, ("cell", "block", "first", "before"))
    overlap = max_gap_ns // tick_ns + 1
    block_size = max(BLOCK_CELLS, 8 * overlap)
    blocks = F.sequence(
        floor_divide(cell - overlap, block_size),
        floor_divide(cell + overlap, block_size),
    )
    block_window = Window.partitionBy(*RECORDING_KEY, "block", "sensor").orderBy("cell")
    with_previous = (
        cells.withColumn("block", F.explode(blocks))
        .repartition(*RECORDING_KEY, "block")
        .withColumns(
            {
                "before": F.lag("last").over(block_window),
                "cell_before": F.lag("cell").over(block_window),
            }
        )
    )
    within_max_gap = first["time"] - prev["time"] <= max_gap_ns
    is_on_tick = first["time"] == cell * tick_ns
    first_tick = (
        F.when(within_max_gap, F.col("cell_before") + 1)
        .when(is_on_tick, cell)
        .otherwise(cell + 1)
    )
    start = F.greatest(first_tick, block * block_size)
    end = F.least(cell, block * block_size + (block_size - 1))
    ticks = with_previous.filter(start <= end).withColumn(
        "tick", F.explode(F.sequence(start, end))
    )

    tick_time = F.col("tick") * tick_ns
    weight = (tick_time - prev["time"]) / (first["time"] - prev["time"])
    interpolated = F.struct(
        *(
            (prev[axis] + (first[axis] - prev[axis]) * weight).alias(axis)
            for axis in AXES
        ),
        _value_if_equal(prev["label"], first["label"]).alias("label"),
    )
    value = F.when(first["time"] == tick_time, first.dropFields("time")).otherwise(
        interpolated
    )
    return ticks.select(
        *RECORDING_KEY,
        "block",
        "sensor",
        tick_time.alias("tick_time"),
        value.alias("value"),
    )


def resample(
    accel: DataFrame,
    gyro: DataFrame,
    tick_ns: int = TICK_NS,
    max_gap_ns: int = MAX_GAP_NS,
) -> DataFrame:
    """Return all six axes at each multiple of ``tick_ns`` where both sensors of a recording have a value.

    Rows with the same timestamp are averaged into one point. A sensor's value is the point exactly at the tick, or
    else a linear interpolation of the neighbouring points if they are at most ``max_gap_ns`` apart. ``activity`` is
    the label shared by all contributing rows, or null if they disagree or any is unlabelled. Rows with a null
    recording key, a null timestamp or non-finite axes are dropped.
    """
    if tick_ns < 1 or max_gap_ns < 0:
        raise ValueError(
            "a tick must last at least a nanosecond, and a gap cannot be negative"
        )
    values = _interpolate_at_ticks(
        _aggregate_cells(filter_signal_readings(union_sensors(accel, gyro)), tick_ns),
        tick_ns,
        max_gap_ns,
    )
    pivot_exprs = (
        F.any_value(F.when(F.col("sensor") == name, F.col("value")), True).alias(name)
        for name in SENSORS
    )
    paired = (
        values.groupBy(*RECORDING_KEY, "block", "tick_time")
        .agg(*pivot_exprs)
        .filter(all_present(*SENSORS))
    )
    return paired.select(
        *RECORDING_KEY,
        "tick_time",
        *(
            F.col(sensor)[axis].alias(axis + suffix)
            for sensor, suffix in SUFFIXES.items()
            for axis in AXES
        ),
        _value_if_equal(F.col(ACCELEROMETER)["label"], F.col(GYROSCOPE)["label"]).alias(
            "activity"
        ),
    )
