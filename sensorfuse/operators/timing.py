"""Timing analysis for recordings: counter gaps, sampling rates, clock offsets, segments and sessions.

The data is skewed (one recording may hold a third of a table), so no recording is sorted in a single task.
``measure_timing``, ``pair_by_nearest_time`` and ``find_segments`` require a ``row_id`` column, which they use to
distribute readings with equal timestamps across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_present, is_labelled
from sensorfuse.functions.values import sum_where, floor_divide
from sensorfuse.operators.cleaning import is_accel, is_gyro, union_sensors
from sensorfuse.operators.ordered import (
    POSITION,
    SLICE,
    exact_percentiles,
    with_sort_position,
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from sensorfuse.schema import READING_KEY, RECORDING_KEY
from sensorfuse.sources.scratch import materialize

SEGMENT_GAP_NS = 60 * 10**9
SESSION_GAP_MS = 60_000

# Each task sorts at most 2 ** COUNTER_BLOCK_BITS distinct counters of a recording.
COUNTER_BLOCK_BITS = 18

_STREAM_KEY = ("sensor", *RECORDING_KEY)


def find_counter_gaps(readings: DataFrame) -> DataFrame:
    """Return the ranges of counters missing between consecutive readings, per ``sensor`` and recording.

    Gaps are detected first within each block of counters, then across the boundaries of adjacent blocks.
    """
    counter = F.col("sample_idx")
    counters = (
        readings.filter(all_present(*READING_KEY))
        .select(*_STREAM_KEY, "sample_idx")
        .distinct()
    )
    block_window = Window.partitionBy(*_STREAM_KEY, "block").orderBy("sample_idx")
    within_blocks = counters.withColumn(
        "block", F.shiftright(counter, COUNTER_BLOCK_BITS)
    ).withColumn("previous", F.lag(counter).over(block_window))
    blocks = within_blocks.groupBy(*_STREAM_KEY, "block").agg(
        F.min(counter).alias("sample_idx"), F.max(counter).alias("last")
    )
    between_blocks = blocks.withColumn(
        "previous",
        F.lag("last").over(Window.partitionBy(*_STREAM_KEY).orderBy("block")),
    )
    first_missing = F.col("previous") + 1
    last_missing = counter - 1
    return (
        within_blocks.unionByName(between_blocks.drop("last"))
        .filter(first_missing < counter)
        .select(
            *_STREAM_KEY,
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (counter - first_missing).alias("n_missing"),
        )
    )


def measure_timing(readings: DataFrame) -> DataFrame:
    """Compute row count, median and maximum interval, sampling rate and late rows per ``sensor`` and recording.

    A row is late if a reading created after it arrived before it. Readings with the same creation time
    are ordered by arrival time, so they never count as late relative to each other.
    """
    valid_readings = readings.filter(all_present(*RECORDING_KEY))
    sort_cols = (*_STREAM_KEY, "creation_time", "arrival_time", "row_id")
    ordered = with_sort_position(
        valid_readings.filter(all_present("creation_time")).select(*sort_cols),
        *sort_cols,
    )
    with_next = with_running_aggregates(
        ordered,
        _STREAM_KEY,
        next_time=min_after("creation_time"),
        next_arrival=min_after("arrival_time"),
    )

    interval = F.nullif(F.col("next_time") - F.col("creation_time"), F.lit(0))
    per_interval = with_next.groupBy(*_STREAM_KEY, interval.alias("interval")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("arrival_time") > F.col("next_arrival")).alias("late_rows"),
    )
    intervals = materialize(per_interval)
    medians = exact_percentiles(
        intervals.filter(all_present("interval")),
        _STREAM_KEY,
        "interval",
        "n_rows",
        median_interval_ns=50,
    )
    null_time_rows = valid_readings.filter(F.col("creation_time").isNull()).select(
        *_STREAM_KEY, F.lit(1).alias("n_rows")
    )
    totals = (
        intervals.unionByName(null_time_rows, allowMissingColumns=True)
        .groupBy(*_STREAM_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("interval").alias("max_interval_ns"),
            F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows"),
        )
    )
    return totals.join(medians, list(_STREAM_KEY), "left").select(
        *_STREAM_KEY,
        "n_rows",
        "median_interval_ns",
        "max_interval_ns",
        (1e9 / F.col("median_interval_ns")).alias("rate_hz"),
        "late_rows",
    )


def clock_offsets(fused: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum time offset between paired readings, per handset."""
    handset_key = ("model", "device")
    offset = F.abs(F.col("creation_time_a") - F.col("creation_time_g"))
    offsets = materialize(
        fused.groupBy(*handset_key, offset.alias("offset")).agg(
            F.count("*").alias("n_rows")
        )
    )
    has_offset = all_present("offset")
    percentiles = exact_percentiles(
        offsets.filter(has_offset),
        handset_key,
        "offset",
        "n_rows",
        median_offset_ns=50,
        p95_offset_ns=95,
    )
    totals = offsets.groupBy(*handset_key).agg(
        F.sum("n_rows").alias("n_pairs"),
        sum_where(has_offset, "n_rows").alias("timed_pairs"),
        F.max("offset").alias("max_offset_ns"),
    )
    return totals.join(percentiles, list(handset_key), "left").select(
        *handset_key,
        "n_pairs",
        "timed_pairs",
        "median_offset_ns",
        "p95_offset_ns",
        "max_offset_ns",
    )


def pair_by_nearest_time(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Match each accelerometer reading to the gyroscope reading nearest in time within the same recording.

    Both sensors are merged into one timeline, leaving two candidates per reading: the previous and the next
    gyroscope reading. Ties are broken by the earlier timestamp, then the smaller counter.
    """
    time = F.col("creation_time")
    counter = F.col("sample_idx")
    readings = union_sensors(accel, gyro).filter(
        all_present(*READING_KEY, "creation_time")
    )
    timeline = with_sort_position(
        readings.select("sensor", *READING_KEY, "creation_time", "row_id"),
        *RECORDING_KEY,
        "creation_time",
        is_accel(),
        "row_id",
    )
    # Invert the counter's bits so the maximum struct is the one with the latest timestamp and smallest counter.
    neighbours = with_running_aggregates(
        timeline,
        RECORDING_KEY,
        earlier=max_before(
            F.when(
                is_gyro(),
                F.struct(time.alias("time"), F.bitwise_not(counter).alias("flipped")),
            )
        ),
        later=min_after(
            F.when(is_gyro(), F.struct(time.alias("time"), counter.alias("counter")))
        ),
    )
    prev_offset = F.col("earlier.time") - time
    next_offset = F.col("later.time") - time
    use_previous = next_offset.isNull() | (-prev_offset <= next_offset)
    gyro_idx = F.when(use_previous, F.bitwise_not("earlier.flipped")).otherwise(
        F.col("later.counter")
    )
    return neighbours.filter(is_accel()).select(
        *READING_KEY,
        "creation_time",
        gyro_idx.alias("gyro_idx"),
        F.when(use_previous, prev_offset).otherwise(next_offset).alias("offset_ns"),
        (gyro_idx == counter).alias("same_counter"),
    )


def find_segments(readings: DataFrame, gap_ns: int = SEGMENT_GAP_NS) -> DataFrame:
    """Split each recording into single-activity segments with no gap above ``gap_ns``, numbered chronologically.

    Each slice of a recording is first aggregated into partial segments; only those are merged across slices.
    """
    time = F.col("creation_time")
    activity = F.col("activity")
    sort_cols = (*RECORDING_KEY, "creation_time", "activity", "row_id")
    valid_readings = readings.filter(all_present(*RECORDING_KEY, "creation_time"))
    ordered = with_sort_position(
        valid_readings.withColumn(
            "activity", F.when(is_labelled(), F.col("gt"))
        ).select(*sort_cols),
        *sort_cols,
    )

    def flag_segment_start(
        start: Column, previous_end: Column, previous_activity: Column
    ) -> Column:
        is_same_segment = (start - previous_end <= gap_ns) & activity.eqNullSafe(
            previous_activity
        )
        return F.when(is_same_segment, 0).otherwise(1)

    slice_window = Window.partitionBy(*RECORDING_KEY, SLICE).orderBy(POSITION)
    partial_segments = materialize(
        ordered.withColumn(
            "starts",
            flag_segment_start(
                time, F.lag(time).over(slice_window), F.lag(activity).over(slice_window)
            ),
        )
        .withColumn(
            "run",
            F.sum("starts").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*RECORDING_KEY, SLICE, "run", "activity")
        .agg(
            F.min(POSITION).alias(POSITION),
            F.min(time).alias("start_time"),
            F.max(time).alias("end_time"),
            F.count("*").alias("n_rows"),
        )
    )
    with_previous = with_running_aggregates(
        partial_segments,
        RECORDING_KEY,
        previous=max_before(F.struct(POSITION, "end_time", "activity")),
    )
    flagged = with_previous.withColumn(
        "starts",
        flag_segment_start(
            F.col("start_time"), F.col("previous.end_time"), F.col("previous.activity")
        ),
    )
    numbered = with_running_aggregates(
        flagged, RECORDING_KEY, earlier_segments=sum_before("starts")
    )
    segment_no = F.col("earlier_segments") + F.col("starts")
    return numbered.groupBy(
        *RECORDING_KEY, segment_no.alias("segment_no"), "activity"
    ).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_rows").alias("n_rows"),
    )


def build_partial_sessions(
    readings: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Aggregate readings into one partial session per recording and ``gap_ms`` tumbling window.

    A window of that length is too short to contain a session gap.
    """
    arrival_time = F.col("arrival_time")
    return (
        readings.filter(all_present(*RECORDING_KEY, "arrival_time"))
        .groupBy(*RECORDING_KEY, floor_divide(arrival_time, gap_ms).alias("stretch"))
        .agg(
            F.min(arrival_time).alias("first_arrival"),
            F.max(arrival_time).alias("last_arrival"),
            F.count_if(is_accel()).alias("accel_rows"),
            F.count_if(is_gyro()).alias("gyro_rows"),
        )
        .drop("stretch")
    )


def merge_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge full or partial sessions that overlap or are at most ``gap_ms`` apart.

    Regardless of its row count, a recording has at most one partial and one full session per ``gap_ms``.
    """
    arrival_window = Window.partitionBy(*RECORDING_KEY).orderBy(
        "first_arrival", "last_arrival"
    )
    max_previous_end = F.max("last_arrival").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = F.when(
        F.col("first_arrival") - max_previous_end <= gap_ms, 0
    ).otherwise(1)
    return (
        sessions.withColumn("starts", start_flag)
        .withColumn("session", F.sum("starts").over(arrival_window))
        .groupBy(*RECORDING_KEY, "session")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("accel_rows").alias("accel_rows"),
            F.sum("gyro_rows").alias("gyro_rows"),
        )
        .drop("session")
    )
