"""Upsert uploaded readings, keeping the latest version for each sensor and reading key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_present
from sensorfuse.schema import READING_KEY, RECORDING_KEY, SENSORS

UPLOAD_KEY = ("sensor", *READING_KEY)

# Columns that determine the latest upload, in order of precedence.
VERSION_COLUMNS = ("uploaded_at", "upload_id")


def is_valid_upload() -> Column:
    """Check that an upload has a known sensor and a complete reading key. Never evaluates to null."""
    return all_present(*UPLOAD_KEY) & F.col("sensor").isin(*SENSORS)


def recording_bucket_key(bits: int = 16) -> list[Column | str]:
    """Return a bucket key shared by ``2 ** bits`` consecutive sample indices of a recording, across both sensors.

    This co-locates readings that are updated together while still splitting long recordings across buckets.
    """
    return [*RECORDING_KEY, F.shiftright("sample_idx", bits)]


def get_latest_versions(uploads: DataFrame, *sum_columns: str) -> DataFrame:
    """Return the latest row for each key, with ``sum_columns`` summed over all rows of that key."""
    payload_columns = [
        name for name in uploads.columns if name not in (*UPLOAD_KEY, *sum_columns)
    ]
    latest = F.max_by(F.struct(*payload_columns), F.struct(*VERSION_COLUMNS)).alias(
        "newest"
    )
    sums = (F.sum(name).alias(name) for name in sum_columns)
    return (
        uploads.groupBy(*UPLOAD_KEY)
        .agg(latest, *sums)
        .select(*UPLOAD_KEY, "newest.*", *sum_columns)
    )


def filter_newer_than_stored(latest_uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """Return uploads that are newer than the stored version of their key, or whose key has no stored version."""
    versions = stored.filter(all_present("upload_id")).select(
        *UPLOAD_KEY, F.struct(*VERSION_COLUMNS).alias("applied")
    )
    is_newer = F.col("applied").isNull() | (
        F.struct(*VERSION_COLUMNS) > F.col("applied")
    )
    return (
        latest_uploads.join(versions, list(UPLOAD_KEY), "left")
        .filter(is_newer)
        .drop("applied")
    )


def replace_rows_by_key(
    stored: DataFrame,
    replacements: DataFrame,
    changed_keys: DataFrame,
    key: tuple[str, ...],
) -> DataFrame:
    """Drop the stored rows that match ``changed_keys`` and append ``replacements``."""
    return (
        stored.join(changed_keys, list(key), "left_anti")
        .unionByName(replacements)
        .select(*stored.columns)
    )
