"""Streaming metrics for monitoring live data collection.

Each batch is reduced to partial aggregates and merged into the affected buckets of a stored table,
so a late row costs the same to process as an on-time one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorfuse.functions.predicates import all_finite, all_present
from sensorfuse.functions.values import round_down, utc_date
from sensorfuse.operators.cleaning import union_sensors
from sensorfuse.operators.metrics import is_correct, is_scored
from sensorfuse.operators.timing import (
    SESSION_GAP_MS,
    merge_sessions,
    build_partial_sessions,
)
from sensorfuse.schema import AXES, RECORDING_KEY
from sensorfuse.sources.store import Commit, Store
from sensorfuse.streaming.history import HistoryTable
from sensorfuse.streaming.runner import start_stream

MINUTES = "minutes"
SESSIONS = "sessions"
DAILY_ACCURACY = "daily_accuracy"

_MINUTE_MS = 60_000
_DAY_MS = 86_400_000
_HOUR_SECONDS = 3_600

# Deduplication key: log rows that match on these columns are redeliveries of the same entry.
_LOG_ENTRY_COLUMNS = ("reading_id", "run_id", "scored_at", "label", "prediction")


def start_activity_minutes(
    accel: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``MINUTES``: reading counts and acceleration magnitude per arrival minute, phone model and label."""
    group_columns = ("minute_start", "model", "gt")
    x, y, z = map(F.col, AXES)
    magnitude = F.when(all_finite(*AXES), F.sqrt(x * x + y * y + z * z))
    readings = accel.filter(all_present("arrival_time")).select(
        round_down(F.col("arrival_time"), _MINUTE_MS).alias("minute_start"),
        "model",
        "gt",
        magnitude.alias("magnitude"),
    )

    def merge_stats(rows: DataFrame) -> DataFrame:
        finite_rows = F.col("finite_rows")
        return rows.groupBy(*group_columns).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(finite_rows).alias("finite_rows"),
            F.try_divide(
                F.sum(F.col("mean_magnitude") * finite_rows), F.sum(finite_rows)
            ).alias("mean_magnitude"),
            F.max("max_magnitude").alias("max_magnitude"),
        )

    def update_minute_stats(batch: DataFrame, commit: Commit) -> None:
        batch_stats = batch.groupBy(*group_columns).agg(
            F.count("*").alias("n_rows"),
            F.count("magnitude").alias("finite_rows"),
            F.avg("magnitude").alias("mean_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
        commit.fold(
            MINUTES,
            batch_stats,
            [round_down(F.col("minute_start"), _DAY_MS)],
            merge_stats,
        )

    return start_stream(readings, store, update_minute_stats, every)


def start_recording_sessions(
    accel: DataFrame,
    gyro: DataFrame,
    store: Store,
    every: str | None = None,
    gap_ms: int = SESSION_GAP_MS,
) -> StreamingQuery:
    """Maintain ``SESSIONS``: each recording's sessions, split at gaps above ``gap_ms``, with row counts per sensor.

    Open sessions are included, and a late row that bridges two sessions merges them.
    """
    columns = (*RECORDING_KEY, "arrival_time")

    def update_sessions(batch: DataFrame, commit: Commit) -> None:
        commit.fold(
            SESSIONS,
            build_partial_sessions(batch, gap_ms),
            RECORDING_KEY,
            lambda rows: merge_sessions(rows, gap_ms),
        )

    return start_stream(
        union_sensors(accel.select(*columns), gyro.select(*columns)),
        store,
        update_sessions,
        every,
    )


def start_accuracy_monitor(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_ACCURACY``: entry counts and accuracy per run and UTC day, deduplicating redeliveries."""
    group_columns = ("run_id", "scored_day")
    history = HistoryTable(
        "entries", ["run_id", round_down(F.unix_seconds("scored_at"), _HOUR_SECONDS)]
    )
    count_exprs = {
        "n_entries": F.count("*"),
        "scored_entries": F.count_if(is_scored()),
        "correct_entries": F.count_if(is_scored() & is_correct()),
    }
    accuracy = F.try_divide("correct_entries", "scored_entries")

    def merge_counts(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*group_columns)
            .agg(*(F.sum(name).alias(name) for name in count_exprs))
            .withColumn("accuracy", accuracy)
        )

    def update_daily_accuracy(batch: DataFrame, commit: Commit) -> None:
        new_entries = history.first_seen(commit, batch, _LOG_ENTRY_COLUMNS).withColumn(
            "scored_day", utc_date(F.col("scored_at"))
        )
        batch_counts = new_entries.groupBy(*group_columns).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        commit.fold(
            DAILY_ACCURACY,
            batch_counts.withColumn("accuracy", accuracy),
            ["scored_day"],
            merge_counts,
        )

    return start_stream(
        log.select(*_LOG_ENTRY_COLUMNS), store, update_daily_accuracy, every
    )
