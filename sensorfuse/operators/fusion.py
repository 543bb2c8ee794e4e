"""Join accelerometer and gyroscope readings by key, and reconcile their labels.

The join is many-to-many: a key with m readings on one side and n on the other yields m * n pairs. Jobs that need
all six axes together run the join, salting hot keys across tasks. Jobs that only count pairs, or process one axis
at a time, count each side first and multiply, which avoids the join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import (
    all_finite,
    all_numbers,
    all_present,
    is_labelled,
)
from sensorfuse.operators.cleaning import (
    clean_readings,
    is_accel,
    is_gyro,
    union_sensors,
)
from sensorfuse.operators.hot_keys import KEY_ID, SALT_COLUMN, HotKeys, find_hot_keys
from sensorfuse.operators.ordered import (
    with_sort_position,
    with_running_aggregates,
    sum_before,
)
from sensorfuse.schema import (
    ACCELEROMETER,
    AXES,
    EXAMPLE_COLUMNS,
    FEATURES,
    FUSED_COLUMNS,
    GYROSCOPE,
    READING_KEY,
    RECORDING_KEY,
    SUFFIXES,
    UNLABELLED,
    require_columns,
)
from sensorfuse.settings import PREVIEW_ROWS
from sensorfuse.sources.scratch import materialize

JOINED_VIEW = "joined_readings"
FUSED_VIEW = "fused_readings"

# The reading key in natural browsing order: by recording, then by sample index.
RECORDING_SORT_KEY = (*RECORDING_KEY, "sample_idx")

# A hash of the label and the key. It is independent of ``KEY_ID``, so combining the two avoids collisions.
LABELLED_KEY_ID = f"xxhash64(activity, {', '.join(RECORDING_KEY)}, bigint(sample_idx))"


def suffix_columns(readings: DataFrame, sensor: str) -> DataFrame:
    """Select the reading key, followed by all other columns renamed with the sensor's suffix."""
    require_columns(readings, READING_KEY, f"the {sensor} table")
    non_key_columns = (name for name in readings.columns if name not in READING_KEY)
    return readings.selectExpr(
        *READING_KEY,
        *(f"`{name}` AS `{name}{SUFFIXES[sensor]}`" for name in non_key_columns),
    )


def join_sensors(
    accel: DataFrame,
    gyro: DataFrame,
    hot: HotKeys | None = None,
    keys: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Inner join the two sensors' readings on ``keys``. Keys containing a null never match.

    Jobs that repeatedly join subsets of the same tables should pass precomputed ``hot`` keys, here and below.
    """
    sides = suffix_columns(accel, ACCELEROMETER), suffix_columns(gyro, GYROSCOPE)
    return (hot or find_hot_keys(accel, gyro)).join(*sides, keys)


def reconcile_labels(pairs: DataFrame) -> DataFrame:
    """Add ``labels_agree`` and ``activity``, which is the accelerometer's label, falling back to the gyroscope's."""
    return pairs.withColumns(
        {
            "labels_agree": F.col("gt_a") == F.col("gt_g"),
            "activity": F.coalesce("gt_a", "gt_g"),
        }
    )


def join_clean_readings(
    accel: DataFrame,
    gyro: DataFrame,
    marker: str = UNLABELLED,
    hot: HotKeys | None = None,
    keys: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Return the joined rows: pairs of clean readings, whether or not their labels agree."""
    cleaned = clean_readings(accel, marker), clean_readings(gyro, marker)
    return reconcile_labels(
        join_sensors(*cleaned, hot or find_hot_keys(accel, gyro), keys)
    )


def fuse(
    accel: DataFrame,
    gyro: DataFrame,
    marker: str = UNLABELLED,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the fused rows: pairs of clean readings whose labels agree.

    The result has ``FUSED_COLUMNS`` plus any other columns from either side, suffixed by sensor. Column pruning
    ensures that columns a job doesn't select are never read.
    """
    return join_clean_readings(accel, gyro, marker, hot).filter("labels_agree")


def select_fusable_readings(readings: DataFrame, marker: str = UNLABELLED) -> DataFrame:
    """Select the key, the label as ``activity`` and the axes from clean readings that have a complete key."""
    valid_readings = clean_readings(readings, marker).filter(all_present(*READING_KEY))
    return valid_readings.selectExpr(*READING_KEY, "gt AS activity", *AXES)


def fuse_identified(
    accel: DataFrame,
    gyro: DataFrame,
    marker: str = UNLABELLED,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return fused rows with ``EXAMPLE_COLUMNS`` and a ``pair_id``, for reproducible seeded samples and splits.

    The id hashes the key, the label and each reading's row number within its sensor, key and label. Rows are
    numbered in axis value order, so the id distinguishes duplicates and is independent of the storage layout.
    """
    return join_with_pair_numbers(
        select_fusable_readings(accel, marker),
        select_fusable_readings(gyro, marker),
        hot or find_hot_keys(accel, gyro),
    )


def join_with_pair_numbers(
    accel: DataFrame, gyro: DataFrame, hot: HotKeys
) -> DataFrame:
    """Compute ``fuse_identified`` from the output of ``select_fusable_readings``.

    Only readings with duplicate keys need ordering, which reuses the sort from the sort-merge join. Readings with a
    hot key are numbered in parallel, one slice per task, with the same result.
    """
    join_key = [*READING_KEY, "activity"]
    # Sorting treats -0.0 and 0.0 as equal, so break ties on their string representations.
    sort_exprs = [
        *AXES,
        "IF(0 IN ({0}), concat_ws(' ', {0}), NULL)".format(", ".join(AXES)),
    ]

    def select_numbered(
        readings: DataFrame, sensor: str, number_expr: str
    ) -> DataFrame:
        exprs = {**{axis: axis for axis in AXES}, "number": number_expr}
        return readings.selectExpr(
            *join_key,
            *(f"{expr} AS {name}{SUFFIXES[sensor]}" for name, expr in exprs.items()),
        )

    def number_regular_rows(readings: DataFrame, sensor: str) -> DataFrame:
        number_expr = f"row_number() OVER (PARTITION BY {', '.join(join_key)} ORDER BY {', '.join(sort_exprs)}) - 1"
        return select_numbered(hot.ordinary(readings), sensor, number_expr)

    def number_hot_rows(readings: DataFrame, sensor: str) -> DataFrame:
        sorted_readings = with_sort_position(
            hot.dealt(readings), *join_key, *map(F.expr, sort_exprs), SALT_COLUMN
        )
        numbered = with_running_aggregates(
            sorted_readings, join_key, earlier=sum_before(F.lit(1))
        )
        return select_numbered(numbered, sensor, "earlier").withColumn(
            SALT_COLUMN, F.col("number" + SUFFIXES[sensor])
        )

    pairs = number_regular_rows(accel, ACCELEROMETER).join(
        number_regular_rows(gyro, GYROSCOPE).hint("merge"), join_key
    )
    if hot.grids:
        hot_gyro = number_hot_rows(gyro, GYROSCOPE).withColumnRenamed(
            "activity", "gt_g"
        )
        hot_pairs = hot.join_on_grids(number_hot_rows(accel, ACCELEROMETER), hot_gyro)
        pairs = pairs.unionByName(hot_pairs.filter("activity = gt_g").drop("gt_g"))
    return pairs.selectExpr(
        *EXAMPLE_COLUMNS, f"{pair_id('number_a', 'number_g')} AS pair_id"
    )


def pair_id(
    accel_number: str, gyro_number: str, key_ids: str = f"{KEY_ID}, {LABELLED_KEY_ID}"
) -> str:
    """Build the SQL expression for a pair's id from its key hashes and row numbers. No axis columns are needed."""
    return f"xxhash64({key_ids}, bigint({accel_number}), bigint({gyro_number}))"


def drop_incomplete(fused: DataFrame) -> DataFrame:
    """Return the examples: fused rows with no NaN axis. Infinite values are kept."""
    return fused.filter(all_numbers(*FEATURES))


def fuse_examples(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    return drop_incomplete(fuse(accel, gyro))


def fuse_finite_examples(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Return the examples whose six axes are all finite, for use in numeric aggregations."""
    return fuse(accel, gyro).filter(all_finite(*FEATURES))


def scorable_pairs(
    accel: DataFrame, gyro: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return pairs with no null or NaN axis, labelled or not. ``activity`` is null unless both labels agree."""
    is_scorable = all_numbers(*AXES)
    pairs = join_sensors(
        accel.filter(is_scorable),
        gyro.filter(is_scorable),
        hot or find_hot_keys(accel, gyro),
    )
    labels_agree = is_labelled("gt_a") & (F.col("gt_a") == F.col("gt_g"))
    return pairs.withColumn("activity", F.when(labels_agree, F.col("gt_a")))


def register_views(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Register the joined and fused rows as temporary views, and return the fused rows."""
    joined = join_clean_readings(accel, gyro, keys=RECORDING_SORT_KEY).selectExpr(
        *FUSED_COLUMNS
    )
    fused = joined.filter("labels_agree")
    joined.createOrReplaceTempView(JOINED_VIEW)
    fused.createOrReplaceTempView(FUSED_VIEW)
    return fused


def preview(fused: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` fused rows, numbered from 1, in an order independent of the storage layout."""
    sort_columns = (*RECORDING_SORT_KEY, "activity", *FEATURES)
    first_rows = (
        fused.select(*READING_KEY, *FEATURES, "activity")
        .orderBy(*sort_columns)
        .limit(n_rows)
    )
    return first_rows.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("row_no"), "*"
    )


def filter_leading_key_range(
    stored: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Filter a stored table to a key range that contains its first ``n_rows`` by ``RECORDING_SORT_KEY``.

    The maximum key of any ``n_rows`` rows is a valid upper bound, so they are read from the start of one file. Parquet
    keeps min/max statistics per file and page, so if the files are sorted, only the first pages of some are read.
    """
    head_keys = stored.select(*RECORDING_SORT_KEY).limit(n_rows).collect()
    if not head_keys:
        return stored
    in_range = F.lit(True)
    for name, value in reversed(
        list(zip(RECORDING_SORT_KEY, max(head_keys), strict=True))
    ):
        in_range = (F.col(name) < value) | ((F.col(name) == value) & in_range)
    return stored.filter(in_range)


def _sensor_count_aggregates() -> list[Column]:
    """Build the ``accel_rows`` and ``gyro_rows`` aggregates, whose product is the number of pairs."""
    return [
        F.count_if(is_accel()).alias("accel_rows"),
        F.count_if(is_gyro()).alias("gyro_rows"),
    ]


def count_fused_by_key(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Count fused rows per key and ``activity``, as ``n_rows``."""
    pair_count = F.col("accel_rows") * F.col("gyro_rows")
    return (
        union_sensors(
            *(
                clean_readings(readings).select(*READING_KEY, "gt")
                for readings in (accel, gyro)
            )
        )
        .filter(all_present(*READING_KEY))
        .groupBy(*READING_KEY, F.col("gt").alias("activity"))
        .agg(*_sensor_count_aggregates())
        .filter(pair_count > 0)
        .select(*READING_KEY, "activity", pair_count.alias("n_rows"))
    )


def count_fused_rows(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Return a single row with the total ``fused_rows`` count."""
    return count_fused_by_key(accel, gyro).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("fused_rows")
    )


def count_joined_by_key(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Count joined rows per key, ``gt_a`` and ``gt_g``, as ``n_rows``."""

    def count_readings(readings: DataFrame, sensor: str) -> DataFrame:
        return suffix_columns(
            clean_readings(readings)
            .groupBy(*READING_KEY, "gt")
            .agg(F.count("*").alias("n")),
            sensor,
        )

    joined_counts = count_readings(accel, ACCELEROMETER).join(
        count_readings(gyro, GYROSCOPE), list(READING_KEY)
    )
    return joined_counts.select(
        *READING_KEY, "gt_a", "gt_g", (F.col("n_a") * F.col("n_g")).alias("n_rows")
    )


def unpivot_features(accel: DataFrame, gyro: DataFrame) -> DataFrame:
    """Return the finite examples in long format: ``model``, ``activity``, ``feature``, ``value``, ``n_rows``.

    Each reading appears once per axis, and ``n_rows`` is its number of matches in the other sensor. The per-key
    aggregation already pairs one-to-one matches, so only readings with duplicate keys are joined back to
    their counts. The result is backed by materialized data, so it is cheap to reuse.
    """
    join_key = [*READING_KEY, "activity"]
    accel_rows = F.col("accel_rows")
    gyro_rows = F.col("gyro_rows")
    readings = (
        union_sensors(accel, gyro)
        .filter(is_labelled() & all_finite(*AXES) & all_present(*READING_KEY))
        .select(
            "sensor",
            *READING_KEY,
            F.col("gt").alias("activity"),
            *_single_sensor_features(),
        )
    )
    key_stats = materialize(
        readings.groupBy(*join_key)
        .agg(
            *_sensor_count_aggregates(), *(F.max(name).alias(name) for name in FEATURES)
        )
        .filter(accel_rows * gyro_rows > 0)
    )
    duplicate_keys = materialize(
        key_stats.filter(accel_rows * gyro_rows > 1).drop(*FEATURES)
    )
    match_count = F.when(is_accel(), gyro_rows).otherwise(accel_rows)
    duplicate_key_rows = materialize(
        readings.join(duplicate_keys, join_key).select(
            "model", "activity", match_count.alias("n_rows"), *FEATURES
        )
    )
    unique_key_rows = key_stats.filter(accel_rows * gyro_rows == 1).withColumnRenamed(
        "accel_rows", "n_rows"
    )
    wide = unique_key_rows.select(*duplicate_key_rows.columns).unionByName(
        duplicate_key_rows
    )
    return wide.unpivot(
        ["model", "activity", "n_rows"], list(FEATURES), "feature", "value"
    ).filter(all_present("value"))


def _single_sensor_features() -> list[Column]:
    """Build the six feature columns for a single reading, with nulls for the other sensor's features."""
    return [
        F.when(F.col("sensor") == sensor, F.col(axis)).alias(axis + suffix)
        for sensor, suffix in SUFFIXES.items()
        for axis in AXES
    ]
