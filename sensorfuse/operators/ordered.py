"""Running totals, neighbouring values and exact quantiles within groups of any size.

A window partitioned by recording or by class sorts an entire group in one task, and a skewed group may hold
a third of the data. Instead, rows are range-partitioned and split into fixed-size slices. Each slice is
scanned independently, and only one partial aggregate per slice and group is exchanged between slices.

When only a single rank is needed, most of that sort is avoided too: values are first counted in narrow range
buckets, which allows map-side aggregation, and only the buckets that can contain the rank are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import any_of
from sensorfuse.functions.values import floor_divide
from sensorfuse.sources.scratch import materialize

POSITION = "_position"
SLICE = "_slice"
RANGE_BUCKET = "_band"

# A slice holds at most 2 ** SLICE_BITS rows.
SLICE_BITS = 18

# A range bucket's width is 1 / BAND_DENSITY of its values' magnitude, so all doubles fit in under 1.5 million buckets.
BAND_DENSITY = 1_024


def with_range_bucket(rows: DataFrame, value_column: str) -> DataFrame:
    """Add a log-scale ``RANGE_BUCKET`` for a finite value. It is monotonically non-decreasing in the value."""
    value = F.col(value_column).cast("double")
    return rows.withColumn(
        RANGE_BUCKET,
        (F.signum(value) * F.log1p(F.abs(value)) * BAND_DENSITY).cast("int"),
    )


def sum_lower_buckets(value: Column | str, *group_by: str) -> Column:
    """Sum over the group's lower range buckets. Intended for tables with few rows per bucket."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy(RANGE_BUCKET)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def sum_all_buckets(value: Column | str, *group_by: str) -> Column:
    """Sum over the entire group. Intended for tables with few rows per bucket."""
    return F.sum(value).over(_all_rows(Window.partitionBy(*group_by), RANGE_BUCKET))


def with_sort_position(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the rows and add a monotonically increasing ``POSITION`` and its ``SLICE``.

    If many rows may tie, end ``order`` with a unique tiebreaker such as ``row_id``. The result is
    materialized, because Spark resamples range bounds each time a plan is executed.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        sorted_rows.withColumn(POSITION, F.monotonically_increasing_id())
    )
    return indexed.withColumn(SLICE, F.shiftright(POSITION, SLICE_BITS))


def _rows_before(window: WindowSpec, order: str) -> WindowSpec:
    return window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _rows_after(window: WindowSpec, order: str) -> WindowSpec:
    # Spark recomputes a shrinking frame for every row, so use an expanding frame in descending order.
    return window.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)


def _all_rows(window: WindowSpec, order: str) -> WindowSpec:
    return window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _add(carried: Column, local: Column) -> Column:
    return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate within a group. ``combine`` merges the result from other slices with the current slice's."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    frame: Callable[[WindowSpec, str], WindowSpec]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum over the preceding rows in the group, or 0 for the first row."""
    return RunningAggregate(value, F.sum, _rows_before, _add)


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum over the preceding rows in the group."""
    return RunningAggregate(value, F.max, _rows_before, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum over the following rows in the group."""
    return RunningAggregate(value, F.min, _rows_after, F.least)


def with_running_aggregates(
    sorted_rows: DataFrame, group_by: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add per-group running aggregates to the output of ``with_sort_position``. Grouping columns must not be null."""
    group_window = Window.partitionBy(*group_by)
    slice_window = Window.partitionBy(*group_by, SLICE)
    partial_aggs = sorted_rows.groupBy(*group_by, SLICE).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_slice_aggs = partial_aggs.select(
        *group_by,
        SLICE,
        *(
            agg.aggregate(name).over(agg.frame(group_window, SLICE)).alias(f"_{name}")
            for name, agg in aggregates.items()
        ),
    )
    result_columns = (
        agg.combine(
            F.col(f"_{name}"),
            agg.aggregate(agg.value).over(agg.frame(slice_window, POSITION)),
        ).alias(name)
        for name, agg in aggregates.items()
    )
    return sorted_rows.join(cross_slice_aggs, [*group_by, SLICE]).select(
        *sorted_rows.columns, *result_columns
    )


def exact_percentiles(
    rows: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    weight_column: str,
    total: str | None = None,
    **percentiles: int,
) -> DataFrame:
    """Return one row per group, with each named percentile as its ``ceil(n * percent / 100)``-th smallest value.

    Values must be finite, and ``weight_column`` holds each row's frequency. If given, ``total`` names an extra output
    column for the group's total weight. ``rows`` is read twice, so it should be materialized.
    """
    weight_sum = F.sum(weight_column).alias("_size")

    def contains_percentile(percent: int, weight_below: Column) -> Column:
        rank = floor_divide(F.col("_total") * percent + 99, 100)
        return (weight_below < rank) & (rank <= weight_below + F.col("_size"))

    bucketed = with_range_bucket(rows, value_column)
    target_buckets = materialize(
        bucketed.groupBy(*group_by, RANGE_BUCKET)
        .agg(weight_sum)
        .withColumns(
            {
                "_below": sum_lower_buckets("_size", *group_by),
                "_total": sum_all_buckets("_size", *group_by),
            }
        )
        .filter(
            any_of(
                contains_percentile(percent, F.col("_below"))
                for percent in percentiles.values()
            )
        )
        .drop("_size")
    )
    # Leave the bucket out of the grouping key so that Spark can split a skewed bucket in the join.
    bucket_aggs = (
        F.min(name).alias(name) for name in (RANGE_BUCKET, "_below", "_total")
    )
    counts = (
        bucketed.join(target_buckets, [*group_by, RANGE_BUCKET])
        .groupBy(*group_by, value_column)
        .agg(weight_sum, *bucket_aggs)
    )
    cumulative = with_running_aggregates(
        with_sort_position(counts, *group_by, value_column),
        (*group_by, RANGE_BUCKET),
        earlier=sum_before("_size"),
    )
    weight_below = F.col("_below") + F.col("earlier")
    return cumulative.groupBy(*group_by).agg(
        *(
            F.min(
                F.when(contains_percentile(percent, weight_below), F.col(value_column))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
        *([F.min("_total").alias(total)] if total else []),
    )
