"""Summarize the distributions of the six features and measure how well each separates activities and phone models.

Functions that take ``values`` expect the output of ``fusion.unpivot_features``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import any_of
from sensorfuse.operators.learning import cut_points
from sensorfuse.operators.ordered import (
    RANGE_BUCKET,
    exact_percentiles,
    with_sort_position,
    with_running_aggregates,
    sum_all_buckets,
    sum_before,
    sum_lower_buckets,
    with_range_bucket,
)
from sensorfuse.schema import FEATURES
from sensorfuse.settings import ForestSettings
from sensorfuse.sources.scratch import materialize

# Gains within this tolerance are treated as equal, to allow for floating-point error.
GAIN_TOLERANCE = 1e-12

# Quantiles per partition group, and the number of groups, used to approximate cut points.
SUMMARY_POINTS = 2_000
SUMMARY_GROUPS = 64


def describe_features(values: DataFrame) -> DataFrame:
    """Compute the mean, population standard deviation, range and exact median per activity and feature.

    Spark's moment aggregates don't support weights, so moments are computed per distinct weight and then pooled.
    """
    group_key = ("activity", "feature")
    n_rows = F.col("n_rows")
    medians = exact_percentiles(values, group_key, "value", "n_rows", median_value=50)
    stats_by_weight = values.groupBy(*group_key, n_rows.alias("weight")).agg(
        F.sum(n_rows).alias("n_rows"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * n_rows) / F.sum(n_rows)

    centered_mean = F.col("mean") - F.col("median_value")
    variance = (
        weighted_mean(F.col("variance") + centered_mean**2)
        - weighted_mean(centered_mean) ** 2
    )
    has_variance = (F.min("least") < F.max("greatest")) & (variance > 0)
    return (
        stats_by_weight.join(medians, list(group_key))
        .groupBy(*group_key)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            weighted_mean(F.col("mean")).alias("mean_value"),
            F.when(has_variance, F.sqrt(variance)).otherwise(0.0).alias("stddev_value"),
            F.min("least").alias("min_value"),
            F.min("median_value").alias("median_value"),
            F.max("greatest").alias("max_value"),
        )
    )


def correlate_features(examples: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair per activity; null if either feature is constant."""
    pairs = list(combinations(FEATURES, 2))
    moments = examples.groupBy("activity").agg(
        F.count("*").alias("n_rows"),
        *(
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias(name)
            for name in FEATURES
        ),
        *(F.covar_pop(first, second).alias(first + second) for first, second in pairs),
    )

    def build_correlation_struct(first: str, second: str) -> Column:
        correlation = F.try_divide(first + second, F.col(first) * F.col(second))
        return F.struct(
            F.lit(first).alias("feature_1"),
            F.lit(second).alias("feature_2"),
            F.col("n_rows"),
            F.when(F.abs(correlation) > 1, F.signum(correlation))
            .otherwise(correlation)
            .alias("correlation"),
        )

    return moments.select(
        "activity",
        F.inline(F.array(*(build_correlation_struct(*pair) for pair in pairs))),
    )


def _build_quantile_summary(examples: DataFrame) -> DataFrame:
    """Return evenly spaced quantiles per partition group as (feature, cut_value, weight), weighted by row count."""
    partition_group = (F.spark_partition_id() % SUMMARY_GROUPS).alias("group")
    summaries = (
        examples.select(partition_group, *FEATURES)
        .groupBy("group")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.array_append(cut_points(name, SUMMARY_POINTS), F.max(name)).alias(
                    name
                )
                for name in FEATURES
            ),
        )
    )
    quantiles = summaries.unpivot("n_rows", list(FEATURES), "feature", "points")
    exploded = quantiles.select(
        "feature", "n_rows", F.explode("points").alias("cut_value")
    )
    return exploded.groupBy("feature", "cut_value").agg(F.sum("n_rows").alias("weight"))


def equal_frequency_cuts(
    examples: DataFrame, bins: int = ForestSettings().max_bins
) -> DataFrame:
    """Return each feature's approximate cut points for a forest with the given number of bins.

    Sketches are merged in ``SUMMARY_GROUPS`` tasks, and only a fixed number of quantiles is shuffled to a single task.
    This adds at most ``1 / SUMMARY_POINTS`` to the sketches' relative rank error.
    """
    window = Window.partitionBy("feature")
    quantiles = _build_quantile_summary(examples).withColumns(
        {
            "through": F.sum("weight").over(window.orderBy("cut_value")),
            "total": F.sum("weight").over(window),
        }
    )
    first_cut = F.expr(f"(through - weight) * {bins} div total + 1")
    last_cut = F.expr(f"least(through * {bins} div total, {bins - 1})")
    return quantiles.filter(first_cut <= last_cut).select(
        "feature",
        F.explode(F.sequence(first_cut.cast("int"), last_cut.cast("int"))).alias(
            "cut_no"
        ),
        "cut_value",
        F.expr(f"total div {SUMMARY_POINTS}").alias("n_rows"),
    )


def _squared(count: Column) -> Column:
    return count.cast("decimal(18, 0)") * count.cast("decimal(18, 0)")


def _scaled_x_log2_x(count: Column) -> Column:
    return (
        F.when(count > 0, count * F.log2(count) * _LOG_SCALE)
        .otherwise(0.0)
        .cast("decimal(38, 0)")
    )


# Weighted impurity (impurity * row count) can be computed from the row count and a sum of per-class terms, and never
# decreases as rows are added. Each entry holds the per-class term function and the weighted impurity function. The
# terms are integers, so their deltas sum exactly.
_LOG_SCALE = 2.0**52
_IMPURITIES = {
    "gini": (
        _squared,
        lambda n_rows, terms: n_rows
        - terms.cast("double") / F.greatest(n_rows, F.lit(1)),
    ),
    "entropy": (
        _scaled_x_log2_x,
        lambda n_rows, terms: (_scaled_x_log2_x(n_rows) - terms).cast("double")
        / _LOG_SCALE,
    ),
}
_DELTA_COLUMNS = (
    "n_rows",
    *(f"{name}_{side}" for name in _IMPURITIES for side in ("left", "right")),
)


def _split_delta_aggregates(left_before: Column) -> list[Column]:
    """Build ``_DELTA_COLUMNS`` aggregates for moving each class's ``n_rows`` left, where it has ``left_before`` rows."""
    left_after = left_before + F.col("n_rows")
    class_rows = F.col("class_rows")
    deltas = [F.col("n_rows")]
    for term_fn, _ in _IMPURITIES.values():
        deltas.append(term_fn(left_after) - term_fn(left_before))
        deltas.append(
            term_fn(class_rows - left_before) - term_fn(class_rows - left_after)
        )
    return [
        F.sum(delta).alias(name)
        for delta, name in zip(deltas, _DELTA_COLUMNS, strict=True)
    ]


def _below(name: str) -> Column:
    return F.col(f"below_{name}")


def _inclusive_cumulative_sum(name: str) -> Column:
    return _below(name) + F.col(name)


def _impurity_gains(left: Callable[[str], Column]) -> dict[str, Column]:
    """Return split gains with ``_below`` or ``_inclusive_cumulative_sum`` on the left and later rows on the right."""
    n_rows, gains = F.col("all_n_rows"), {}
    for name, (_, impurity_fn) in _IMPURITIES.items():
        terms = F.col(f"all_{name}_left")
        left_impurity = impurity_fn(left("n_rows"), left(f"{name}_left"))
        right_impurity = impurity_fn(
            n_rows - _inclusive_cumulative_sum("n_rows"),
            terms - _inclusive_cumulative_sum(f"{name}_right"),
        )
        gains[name] = (
            impurity_fn(n_rows, terms) - left_impurity - right_impurity
        ) / n_rows
    return gains


def _find_candidate_bands(class_counts: DataFrame) -> DataFrame:
    """Return the range buckets that could match the best gain at any bucket boundary, with their prefix sums.

    The gain of a split that excludes a bucket's own rows is an upper bound for every threshold in that bucket.
    """
    sums = {
        f"below_{name}": sum_lower_buckets(name, "feature") for name in _DELTA_COLUMNS
    }
    sums |= {f"all_{name}": sum_all_buckets(name, "feature") for name in _DELTA_COLUMNS}
    buckets = (
        class_counts.groupBy("feature", RANGE_BUCKET)
        .agg(*_split_delta_aggregates(F.col("class_below")))
        .withColumns(sums)
    )
    best_gains = {
        name: F.max(gain).over(Window.partitionBy("feature"))
        for name, gain in _impurity_gains(_inclusive_cumulative_sum).items()
    }
    is_candidate = any_of(
        upper_bound >= F.col(name) - 2 * GAIN_TOLERANCE
        for name, upper_bound in _impurity_gains(_below).items()
    )
    return (
        buckets.withColumns(best_gains)
        .filter(is_candidate)
        .select("feature", RANGE_BUCKET, *sums)
    )


def rank_single_splits(values: DataFrame) -> DataFrame:
    """Find the threshold with the highest gain across all values, for each feature and impurity measure.

    Class counts stay in long format throughout, so any number of classes is supported.
    """
    bucketed = with_range_bucket(values, "value")
    bucket_key = ["feature", RANGE_BUCKET]
    row_count = F.sum("n_rows").alias("n_rows")
    class_sum_args = "n_rows", "feature", "activity"
    class_counts = materialize(
        bucketed.groupBy(*bucket_key, "activity")
        .agg(row_count)
        .withColumns(
            {
                "class_below": sum_lower_buckets(*class_sum_args),
                "class_rows": sum_all_buckets(*class_sum_args),
            }
        )
    )
    candidate_buckets = materialize(_find_candidate_bands(class_counts))

    value_counts = (
        bucketed.join(candidate_buckets, bucket_key, "left_semi")
        .groupBy("feature", "activity", "value")
        .agg(row_count)
    )
    sorted_counts = with_range_bucket(
        with_sort_position(value_counts, "feature", "activity", "value"), "value"
    )
    value_deltas = (
        with_running_aggregates(
            sorted_counts, [*bucket_key, "activity"], class_earlier=sum_before("n_rows")
        )
        .join(class_counts.drop("n_rows"), [*bucket_key, "activity"])
        .groupBy("feature", "value")
        .agg(*_split_delta_aggregates(F.col("class_below") + F.col("class_earlier")))
    )
    sorted_deltas = with_range_bucket(
        with_sort_position(value_deltas, "feature", "value"), "value"
    )
    split_sizes = {
        "left_rows": _inclusive_cumulative_sum("n_rows"),
        "right_rows": F.col("all_n_rows") - _inclusive_cumulative_sum("n_rows"),
    }
    candidate_splits = materialize(
        with_running_aggregates(
            sorted_deltas,
            bucket_key,
            **{f"earlier_{name}": sum_before(name) for name in _DELTA_COLUMNS},
        )
        .join(candidate_buckets, bucket_key)
        .withColumns(
            {
                f"below_{name}": _below(name) + F.col(f"earlier_{name}")
                for name in _DELTA_COLUMNS
            }
        )
        .withColumns(split_sizes | _impurity_gains(_inclusive_cumulative_sum))
        .filter(F.col("right_rows") > 0)
        .select("feature", "value", *split_sizes, *_IMPURITIES)
    ).unpivot(["feature", "value", *split_sizes], list(_IMPURITIES), "impurity", "gain")

    # Small enough to broadcast: one row per combination of the six features and two impurity measures.
    group_key = ["feature", "impurity"]
    max_gains = F.broadcast(
        candidate_splits.groupBy(*group_key).agg(F.max("gain").alias("greatest_gain"))
    )
    return (
        candidate_splits.join(max_gains, group_key)
        .filter(F.col("gain") >= F.col("greatest_gain") - GAIN_TOLERANCE)
        .groupBy(*group_key)
        .agg(
            F.min(
                F.struct(
                    F.col("value").alias("threshold"), "gain", "left_rows", "right_rows"
                )
            ).alias("best")
        )
        .select(*group_key, "best.*")
    )


def _cdf_distance(own_count: Column, other_count: Column) -> Column:
    """Return the absolute CDF difference, given cumulative counts out of ``own_rows`` and ``other_rows``."""
    return F.abs(
        own_count / F.col("own_rows") - F.try_divide(other_count, F.col("other_rows"))
    )


def compute_model_ks_distances(values: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each phone model and all others, per activity and feature.

    Between a model's consecutive values its CDF is constant and the other models' CDF can only increase, so the
    maximum distance occurs at or just below one of its own values. Distances at bucket boundaries need only
    counts; individual values are evaluated only in buckets that could contain a larger distance.
    """
    group_key = ("activity", "feature")
    n_rows = F.col("n_rows")
    bucketed = with_range_bucket(values, "value")
    bucket_key = [*group_key, RANGE_BUCKET]
    row_count = F.sum(n_rows).alias("n_rows")
    own_below = F.col("own_below")
    others_below = F.col("others_below")
    own_inclusive = own_below + n_rows
    others_inclusive = others_below + F.col("others_here")
    boundary_distance = F.greatest(
        _cdf_distance(own_below, others_below),
        _cdf_distance(own_inclusive, others_inclusive),
    )
    upper_bound = F.greatest(
        _cdf_distance(own_inclusive, others_below),
        _cdf_distance(own_below, others_inclusive),
    )
    buckets = materialize(
        bucketed.groupBy(*bucket_key, "model")
        .agg(row_count)
        .withColumn(
            "others_here", F.sum(n_rows).over(Window.partitionBy(*bucket_key)) - n_rows
        )
        .withColumns(
            {
                "own_below": sum_lower_buckets(n_rows, *group_key, "model"),
                "own_rows": sum_all_buckets(n_rows, *group_key, "model"),
            }
        )
        .withColumns(
            {
                "others_below": sum_lower_buckets(n_rows, *group_key) - own_below,
                "other_rows": sum_all_buckets(n_rows, *group_key) - F.col("own_rows"),
            }
        )
        .withColumn(
            "gap",
            F.max(boundary_distance).over(Window.partitionBy(*group_key, "model")),
        )
    )
    candidate_buckets = materialize(
        buckets.filter(upper_bound > F.col("gap")).drop("n_rows", "others_here", "gap")
    )

    tie_window = Window.partitionBy(*group_key, "value").orderBy("model")
    full_tie_window = tie_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_counts = (
        bucketed.join(candidate_buckets, bucket_key, "left_semi")
        .groupBy(*group_key, "value", "model")
        .agg(row_count)
        .withColumn("tied_earlier", F.sum(n_rows).over(tie_window) - n_rows)
        .withColumn("others_here", F.sum(n_rows).over(full_tie_window) - n_rows)
    )
    sorted_counts = with_range_bucket(
        with_sort_position(value_counts, *group_key, "value", "model"), "value"
    )
    running_counts = with_running_aggregates(
        sorted_counts, bucket_key, all_earlier=sum_before(n_rows)
    )
    others_earlier = F.col("all_earlier") - F.col("tied_earlier") - F.col("own_earlier")
    value_distances = (
        with_running_aggregates(
            running_counts, (*bucket_key, "model"), own_earlier=sum_before(n_rows)
        )
        .join(candidate_buckets, [*bucket_key, "model"])
        .withColumns(
            {
                "own_below": own_below + F.col("own_earlier"),
                "others_below": others_below + others_earlier,
            }
        )
        .withColumn("gap", boundary_distance)
    )
    output_columns = (
        "model",
        *group_key,
        F.col("own_rows").alias("n_rows"),
        "other_rows",
    )
    distances = buckets.select(*output_columns, "gap").unionByName(
        value_distances.select(*output_columns, "gap")
    )
    return distances.groupBy(*distances.columns[:-1]).agg(
        F.max("gap").alias("ks_distance")
    )
