"""Score rows with a forest using hard voting, where each leaf casts one vote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_present
from sensorfuse.functions.values import array_sum, round_down, sum_where
from sensorfuse.operators.forest import Forest, argmax_class_index
from sensorfuse.operators.labels import lookup_class_name
from sensorfuse.schema import RECORDING_KEY

TIMELINE_WINDOW_NS = 2 * 10**9


def majority_vote(pairs: DataFrame, forest: Forest) -> DataFrame:
    """Add the winning ``predicted_label``, its ``votes`` and the total vote count, ``n_voters``."""
    class_votes = F.col("class_votes")
    return forest.with_votes(pairs).select(
        *pairs.columns,
        lookup_class_name(argmax_class_index(class_votes), forest.class_names).alias(
            "predicted_label"
        ),
        F.coalesce(F.array_max(class_votes), F.lit(0)).cast("int").alias("votes"),
        array_sum(class_votes).cast("int").alias("n_voters"),
    )


def vote_timeline(
    pairs: DataFrame, forest: Forest, window_ns: int = TIMELINE_WINDOW_NS
) -> DataFrame:
    """Return the class with the most votes per recording and tumbling window of accelerometer time."""
    window_start = round_down(F.col("creation_time_a"), window_ns).alias("window_start")
    timestamped = pairs.filter(all_present("creation_time_a")).select(
        *RECORDING_KEY, window_start, *forest.features
    )
    class_votes = F.col("class_votes")
    vote_sums = F.array(
        *(F.sum(class_votes[index]) for index in range(len(forest.class_names)))
    ).cast("array<double>")
    windows = (
        forest.with_votes(timestamped)
        .groupBy(*RECORDING_KEY, "window_start")
        .agg(F.count("*").alias("n_pairs"), vote_sums.alias("class_votes"))
    )
    return windows.filter(F.array_max(class_votes) > 0).select(
        *RECORDING_KEY,
        "window_start",
        "n_pairs",
        lookup_class_name(argmax_class_index(class_votes), forest.class_names).alias(
            "predicted_label"
        ),
        (F.array_max(class_votes) / array_sum(class_votes)).alias("vote_share"),
    )


def audit_leaves(examples: DataFrame, forest: Forest) -> DataFrame:
    """Return each leaf's example count, correctly classified count and most frequent activity."""
    leaf_counts = (
        forest.at_leaves(examples.select(*forest.features, "activity"))
        .groupBy("node_id", "activity")
        .count()
    )
    leaves = forest.nodes.filter(all_present("leaf_class")).select(
        "node_id", "tree_id", "leaf_class"
    )
    return (
        leaves.join(leaf_counts, "node_id", "left")
        .groupBy(*leaves.columns)
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
            sum_where(F.col("activity") == F.col("leaf_class"), "count").alias(
                "correct_rows"
            ),
            F.min(F.struct(-F.col("count"), "activity"))["activity"].alias(
                "top_activity"
            ),
        )
    )
