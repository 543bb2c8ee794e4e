"""Upsert corrections into the sensor tables and incrementally refresh the fused table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfuse.operators.cleaning import union_sensors, split_by_sensor
from sensorfuse.operators.corrections import (
    UPLOAD_KEY,
    is_valid_upload,
    filter_newer_than_stored,
    get_latest_versions,
    replace_rows_by_key,
    recording_bucket_key,
)
from sensorfuse.operators.fusion import fuse
from sensorfuse.schema import EXAMPLE_COLUMNS, READING_COLUMNS, READING_KEY
from sensorfuse.sources.scratch import cached, materialize, output_folder
from sensorfuse.sources.store import Commit, Snapshot, Store
from sensorfuse.sources.tables import read_sensors, read_table

READINGS = "readings"
FUSED = "fused"
QUARANTINE = "set_aside"

REFRESH_BATCHES = 3


class SensorStore:
    """The readings of ``accel`` and ``gyro`` with all merged uploads applied.

    The source tables are never modified: the first merge copies them into the store's buckets,
    and later merges rewrite only the affected buckets. Each reading records its source upload,
    so merges are idempotent and order-independent.
    """

    def __init__(self, store: Store, accel: DataFrame, gyro: DataFrame) -> None:
        self.store = store
        self._original = union_sensors(accel, gyro).select(
            "sensor",
            *READING_COLUMNS,
            F.lit(None).cast("long").alias("upload_id"),
            F.lit(None).cast("timestamp").alias("uploaded_at"),
        )

    def readings(self) -> DataFrame:
        """Return both sensors' current readings; ``upload_id`` and ``uploaded_at`` are null for original rows."""
        return self._readings_in(self.store.latest(), None)

    def fused(self) -> DataFrame:
        return self.store.read(FUSED)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated uploads quarantined for an unknown sensor or an incomplete key."""
        return self.store.read(QUARANTINE)

    def keep_fused(self) -> None:
        """Create the fused table if it does not exist. Later merges refresh it incrementally."""
        with self.store.commit() as commit:
            if not commit.has(FUSED):
                commit.replace(
                    FUSED,
                    _fuse_readings(self._readings_in(commit, None)),
                    recording_bucket_key(),
                )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert a batch of uploads in a single commit, skipping the commit if nothing changes."""
        valid_uploads = uploads.filter(is_valid_upload()).select(
            *self._original.columns
        )
        with self.store.commit() as commit, cached(
            get_latest_versions(valid_uploads)
        ) as latest_uploads:
            _quarantine_rows(commit, uploads.filter(~is_valid_upload()))
            buckets = commit.buckets_of(latest_uploads, recording_bucket_key())
            stored = self._readings_in(commit, buckets)
            changes = materialize(filter_newer_than_stored(latest_uploads, stored))
            if changes.isEmpty():
                return
            buckets_to_rewrite = buckets if commit.has(READINGS) else None
            merged = replace_rows_by_key(stored, changes, changes, UPLOAD_KEY)
            commit.replace(READINGS, merged, recording_bucket_key(), buckets_to_rewrite)
            if commit.has(FUSED):
                affected = commit.read(READINGS, buckets).join(
                    changes, list(READING_KEY), "left_semi"
                )
                refreshed = replace_rows_by_key(
                    commit.read(FUSED, buckets),
                    _fuse_readings(affected),
                    changes,
                    READING_KEY,
                )
                commit.replace(FUSED, refreshed, recording_bucket_key(), buckets)

    def _readings_in(self, snapshot: Snapshot, buckets: list[int] | None) -> DataFrame:
        return (
            snapshot.read(READINGS, buckets)
            if snapshot.has(READINGS)
            else self._original
        )


def _fuse_readings(readings: DataFrame) -> DataFrame:
    return fuse(*split_by_sensor(readings)).select(*EXAMPLE_COLUMNS)


def _quarantine_rows(commit: Commit, invalid_rows: DataFrame) -> None:
    if not commit.has(QUARANTINE):
        commit.append(QUARANTINE, invalid_rows.distinct())
        return
    new_rows = invalid_rows.join(
        commit.read(QUARANTINE), "upload_id", "left_anti"
    ).select(*invalid_rows.columns)
    if not new_rows.isEmpty():
        commit.append(QUARANTINE, new_rows.distinct())


def sensor_store_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the uploads into the sensor store and return all readings after the merge."""
    store = Store(spark, output_folder(spark, "sensor_store", store_dir).path)
    sensor_store = SensorStore(store, *read_sensors(spark, data_dir))
    sensor_store.merge(read_table(spark, data_dir, "reading_uploads"))
    return sensor_store.readings().drop("uploaded_at")


def fused_table_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = REFRESH_BATCHES,
) -> DataFrame:
    """Create the fused table if needed, refresh it incrementally from the uploads, and return the stored result.

    The uploads are merged in batches of whole buckets, so no bucket of the fused table is rewritten twice
    and an interrupted run loses at most one batch. Rerun with the same ``store_dir`` to resume.
    """
    store = Store(spark, output_folder(spark, "sensor_store", store_dir).path)
    sensor_store = SensorStore(store, *read_sensors(spark, data_dir))
    sensor_store.keep_fused()
    uploads = read_table(spark, data_dir, "reading_uploads")
    batch_id_col = store.latest().bucket(recording_bucket_key()) % batches
    for batch_id in range(batches):
        sensor_store.merge(uploads.filter(batch_id_col == batch_id))
    return sensor_store.fused()
