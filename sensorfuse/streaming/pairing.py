"""Join the two sensor streams into reading pairs, regardless of arrival order or lateness.

Spark's stream-stream join would keep every reading in executor state indefinitely and process each hot key
in a single task. Instead, previous readings are stored in Parquet and each micro-batch runs a batch join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorfuse.functions.predicates import all_numbers, all_present
from sensorfuse.operators.cleaning import is_clean, union_sensors, split_by_sensor
from sensorfuse.operators.corrections import recording_bucket_key
from sensorfuse.operators.forest import Forest
from sensorfuse.operators.fusion import fuse, scorable_pairs
from sensorfuse.operators.hot_keys import find_hot_keys
from sensorfuse.operators.voting import majority_vote
from sensorfuse.schema import AXES, EXAMPLE_COLUMNS, READING_KEY
from sensorfuse.sources.store import Commit, Store
from sensorfuse.streaming.history import HistoryTable
from sensorfuse.streaming.runner import start_stream

FUSED = "fused"
PREDICTIONS = "predictions"
ACTIVITY_COUNTS = "activity_counts"

# A zone spans 2 ** ZONE_BITS sample indices of a recording: under a minute at typical sampling rates.
ZONE_BITS = 12


def union_keyed_readings(
    accel: DataFrame, gyro: DataFrame, condition: Column
) -> DataFrame:
    """Union the readings that satisfy ``condition`` and have a complete join key, keeping only the pairing columns."""
    columns = (*READING_KEY, *AXES, "gt")
    return union_sensors(accel.select(*columns), gyro.select(*columns)).filter(
        condition & all_present(*READING_KEY)
    )


def pair_new_readings(
    batch: DataFrame, commit: Commit, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Append a batch from ``union_keyed_readings`` to the history table, and return the pairs it completes."""
    new_rows, previous_rows = HistoryTable(
        "readings", recording_bucket_key(ZONE_BITS)
    ).add(commit, batch)
    (new_accel, new_gyro), (previous_accel, previous_gyro) = split_by_sensor(
        new_rows
    ), split_by_sensor(previous_rows)
    all_gyro = previous_gyro.unionByName(new_gyro)
    hot_keys = find_hot_keys(previous_accel.unionByName(new_accel), all_gyro)
    pairs = join_fn(new_accel, all_gyro, hot=hot_keys).unionByName(
        join_fn(previous_accel, new_gyro, hot=hot_keys)
    )
    return pairs.select(*EXAMPLE_COLUMNS)


def start_fusion(
    accel: DataFrame, gyro: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the fused rows of two streams to the store's ``FUSED`` table."""

    def append_pairs(batch: DataFrame, commit: Commit) -> None:
        commit.append(FUSED, pair_new_readings(batch, commit, fuse))

    return start_stream(
        union_keyed_readings(accel, gyro, is_clean()), store, append_pairs, every
    )


def start_scoring(
    accel: DataFrame,
    gyro: DataFrame,
    forest: Forest,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append each pair's majority-vote prediction to ``PREDICTIONS``, and maintain ``ACTIVITY_COUNTS`` per subject."""
    group_columns = ("subject", "predicted_label")
    count_exprs = {
        "n_pairs": F.count("*"),
        "labelled_pairs": F.count("activity"),
        "correct_pairs": F.count_if(F.col("activity") == F.col("predicted_label")),
    }

    def merge_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group_columns).agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        )

    def score_pairs(batch: DataFrame, commit: Commit) -> None:
        predictions = commit.append(
            PREDICTIONS,
            majority_vote(pair_new_readings(batch, commit, scorable_pairs), forest),
        )
        batch_counts = predictions.groupBy(*group_columns).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        commit.fold(ACTIVITY_COUNTS, batch_counts, ["subject"], merge_counts)

    return start_stream(
        union_keyed_readings(accel, gyro, all_numbers(*AXES)), store, score_pairs, every
    )
