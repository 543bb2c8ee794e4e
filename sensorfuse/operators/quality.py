"""Data quality reports for the sensor tables, including the rows lost during fusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_numbers, all_present, any_of
from sensorfuse.functions.values import sum_where
from sensorfuse.operators.cleaning import (
    clean_readings,
    is_accel,
    is_clean,
    is_gyro,
    union_sensors,
)
from sensorfuse.operators.fusion import count_joined_by_key
from sensorfuse.operators.hot_keys import find_hot_keys
from sensorfuse.schema import (
    AXES,
    READING_COLUMNS,
    READING_KEY,
    RECORDING_KEY,
    UNLABELLED,
)
from sensorfuse.sources.scratch import materialize

# A theta sketch retains the 2 ** SKETCH_BITS smallest hashes: exact below that cardinality, about 0.8% error above.
SKETCH_BITS = 14

# Number of intermediate groups used to merge each model's per-task sketches before the final union.
SKETCH_MERGE_PARTITIONS = 64

HEAVY_HITTER_SHARE = 0.01

_SENSOR_FILTERS = {"accel": is_accel, "gyro": is_gyro}


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _pair_count(stage: str) -> Column:
    return F.col(f"accel_{stage}") * F.col(f"gyro_{stage}")


def compute_fusion_funnel(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage from raw readings to training examples, per phone model."""
    stage_filters = {
        "rows": F.lit(True),
        "with_axes": all_present(*AXES),
        "clean": is_clean(),
        "complete": is_clean() & all_numbers(*AXES),
    }
    count_exprs = {
        f"{sensor}_{stage}": F.count_if(sensor_filter() & stage_filter)
        for sensor, sensor_filter in _SENSOR_FILTERS.items()
        for stage, stage_filter in stage_filters.items()
    }
    output_cols = [name for name in count_exprs if not name.endswith("_complete")]
    has_key = all_present(*READING_KEY)
    per_label = (
        union_sensors(accel, gyro)
        .groupBy(*READING_KEY, "gt")
        .agg(*(v.alias(k) for k, v in count_exprs.items()))
    )
    per_key = per_label.groupBy(*READING_KEY).agg(
        *_sums(*output_cols),
        F.sum(_pair_count("clean")).alias("fused_rows"),
        F.sum(_pair_count("complete")).alias("example_rows"),
    )
    return per_key.groupBy("model").agg(
        *_sums(*output_cols),
        sum_where(has_key, _pair_count("clean")).alias("joined_rows"),
        sum_where(has_key, "fused_rows").alias("fused_rows"),
        sum_where(has_key, "example_rows").alias("example_rows"),
    )


def find_unpaired(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Return clean readings whose key has no clean match in the other sensor, with a ``reason`` column.

    The reason is computed once per key, so the readings only go through a single skew-aware join.
    """
    readings = union_sensors(accel, gyro).select(
        "sensor", *READING_KEY, "gt", is_clean().alias("clean")
    )
    clean = F.col("clean")
    has_key = all_present(*READING_KEY)

    recordings = materialize(
        readings.filter(all_present(*RECORDING_KEY))
        .groupBy(*RECORDING_KEY)
        .agg((F.bool_or(is_accel()) & F.bool_or(is_gyro())).alias("recording_has_both"))
    )
    unmatched_keys = materialize(
        readings.filter(has_key)
        .groupBy(*READING_KEY)
        .agg(
            (F.bool_or(is_accel()) & F.bool_or(is_gyro())).alias("key_has_both"),
            (F.bool_or(is_accel() & clean) != F.bool_or(is_gyro() & clean)).alias(
                "one_side_clean"
            ),
        )
        .filter("one_side_clean")
    )
    reason = (
        F.when(~F.col("recording_has_both"), "no_recording")
        .when(~F.col("key_has_both"), "no_counter")
        .otherwise("partner_unclean")
    )
    output_cols = ("sensor", *READING_KEY, "gt")
    reasons = unmatched_keys.join(recordings, list(RECORDING_KEY)).select(
        *READING_KEY, reason.alias("reason")
    )
    valid_readings = readings.filter(clean & has_key)
    unmatched = (
        find_hot_keys(valid_readings)
        .join(valid_readings, reasons)
        .select(*output_cols, "reason")
    )
    return unmatched.unionByName(
        readings.filter(clean & ~has_key).select(
            *output_cols, F.lit("null_key").alias("reason")
        )
    )


def count_label_conflicts(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Count joined rows and recordings per label pair, along with the pair's share of its ``gt_a`` rows."""
    per_recording = (
        count_joined_by_key(accel, gyro)
        .groupBy("gt_a", "gt_g", *RECORDING_KEY)
        .agg(*_sums("n_rows"))
    )
    label_counts = per_recording.groupBy("gt_a", "gt_g").agg(
        F.sum("n_rows").alias("n_pairs"), F.count("*").alias("n_recordings")
    )
    return label_counts.withColumn(
        "share", F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("gt_a"))
    )


def find_duplicate_keys(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Return keys with multiple clean readings from either sensor, along with the resulting join fan-out."""
    readings = clean_readings(union_sensors(accel, gyro)).filter(
        all_present(*READING_KEY)
    )
    versions = readings.groupBy(*READING_KEY, "gt", "sensor", *AXES).agg(
        F.count("*").alias("copies")
    )
    count_exprs = {
        **{
            f"{sensor}_rows": sum_where(sensor_filter(), "copies")
            for sensor, sensor_filter in _SENSOR_FILTERS.items()
        },
        **{
            f"{sensor}_versions": F.count_if(sensor_filter())
            for sensor, sensor_filter in _SENSOR_FILTERS.items()
        },
    }
    per_label = versions.groupBy(*READING_KEY, "gt").agg(
        *(v.alias(k) for k, v in count_exprs.items())
    )
    per_key = per_label.groupBy(*READING_KEY).agg(
        *_sums(*count_exprs), F.sum(_pair_count("rows")).alias("fused_rows")
    )
    return per_key.filter((F.col("accel_rows") > 1) | (F.col("gyro_rows") > 1)).select(
        *READING_KEY,
        *count_exprs,
        _pair_count("rows").alias("joined_rows"),
        "fused_rows",
    )


def profile_handsets(readings: DataFrame) -> DataFrame:
    """Count missing values, missing labels and duplicate rows per ``sensor``, model and device."""
    copies = F.col("copies")
    issue_filters = {
        "null_axis_rows": ~all_present(*AXES),
        "nan_axis_rows": any_of(F.isnan(axis) for axis in AXES),
        "null_label_rows": F.col("gt").isNull(),
        "unlabelled_rows": F.col("gt") == UNLABELLED,
        "null_key_rows": ~all_present(*READING_KEY),
    }
    distinct_rows = readings.groupBy("sensor", *READING_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    per_subject = distinct_rows.groupBy("sensor", *RECORDING_KEY).agg(
        F.sum(copies).alias("n_rows"),
        *(
            sum_where(condition, copies).alias(name)
            for name, condition in issue_filters.items()
        ),
        F.sum(copies - 1).alias("repeated_rows"),
    )
    return per_subject.groupBy("sensor", "model", "device").agg(
        *_sums("n_rows", *issue_filters, "repeated_rows"),
        F.count("subject").alias("n_subjects"),
    )


def estimate_distinct(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct keys and subjects per ``sensor`` and model, with subtotals per sensor.

    Each task emits one fixed-size sketch per model, and the totals are computed by unioning those sketches.
    """
    hash_exprs = {
        "approx_keys": F.xxhash64(*READING_KEY),
        "approx_subjects": F.xxhash64("subject"),
    }
    sketches = (
        readings.filter(all_present(*READING_KEY))
        .groupBy(
            "sensor",
            "model",
            (F.spark_partition_id() % SKETCH_MERGE_PARTITIONS).alias("merger"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.theta_sketch_agg(expr, SKETCH_BITS).alias(name)
                for name, expr in hash_exprs.items()
            ),
        )
    )
    return sketches.groupingSets(
        [("sensor", "model"), ("sensor",)], "sensor", "model"
    ).agg(
        *_sums("n_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in hash_exprs
        ),
    )


def find_heavy_hitter_recordings(
    readings: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the recordings that account for at least ``min_share`` of their ``sensor``'s rows.

    Each task processes few recordings and emits one partial count for each, so an exact count costs no more
    than a sketch. Despite its name, ``approx_rows`` is exact.
    """
    valid_readings = readings.filter(all_present(*RECORDING_KEY))
    counts = valid_readings.groupBy("sensor", *RECORDING_KEY).agg(
        F.count("*").alias("approx_rows")
    )
    totals = valid_readings.groupBy("sensor").agg(F.count("*").alias("total_rows"))
    return counts.join(totals, "sensor").filter(
        F.col("approx_rows") / F.col("total_rows") >= min_share
    )
