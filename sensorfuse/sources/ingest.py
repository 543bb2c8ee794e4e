"""Incrementally ingest CSV files, loading each exactly once.

The store has one readings table per sensor and a ledger with one row per processed file. A file's
readings and its ledger row are written atomically in the same commit.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import islice
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sensorfuse.functions.predicates import all_present
from sensorfuse.schema import AXES, READING_SCHEMA, RECORDING_KEY
from sensorfuse.sources.csv_files import (
    FILE,
    list_files,
    parse_readings,
    read_lines,
    read_raw_lines,
)
from sensorfuse.sources.file_checks import (
    PARSE_TASK_BYTES,
    Delivery,
    check_files,
    settle_files,
)
from sensorfuse.sources.scratch import materialize, scratch_scope, create_local_df
from sensorfuse.sources.store import Commit, Snapshot, Store

FILES_PER_COMMIT = 10_000

_LEDGER = "ledger"
_LEDGER_SCHEMA = (
    "sensor string, file_name string, status string, n_lines bigint, stored_rows bigint"
)
_STORED_SCHEMA = StructType([StructField("file_name", StringType()), *READING_SCHEMA])


def _sensor_table_name(sensor: str) -> str:
    return quote(sensor, safe="") + "_readings"


def read_ledger(snapshot: Snapshot) -> DataFrame:
    """Return one row per processed file with its ``status``, ``n_lines`` and ``stored_rows``."""
    return snapshot.read(_LEDGER, empty=StructType.fromDDL(_LEDGER_SCHEMA))


def read_ingested_readings(
    snapshot: Snapshot, sensors: Iterable[str], parts: Iterable[int] | None = None
) -> DataFrame:
    """Return the ingested readings with their ``sensor`` and source ``file_name``."""
    sensor_dfs = (
        snapshot.read(_sensor_table_name(sensor), parts, _STORED_SCHEMA).select(
            F.lit(sensor).alias("sensor"), "*"
        )
        for sensor in sensors
    )
    return reduce(DataFrame.unionByName, sensor_dfs)


def load_lines(
    commit: Commit,
    lines: DataFrame,
    raw_lines: DataFrame,
    sensors: Sequence[str],
    task_bytes: int,
    listed_files: DataFrame | None = None,
) -> None:
    """Load a bounded batch of complete files into a commit. Files in ``listed_files`` with no lines are rejected.

    ``raw_lines`` may cover additional files; only those in ``lines`` are opened.
    """
    with scratch_scope():
        checked_files = materialize(check_files(lines))
        is_new = F.col("file_name").isin(
            [file.file_name for file in checked_files.select("file_name").collect()]
        )
        delivery = Delivery.of(
            lines,
            settle_files(checked_files, raw_lines.filter(is_new), listed_files),
            sensors,
            task_bytes,
        )
        for sensor in sensors:
            commit.append(
                _sensor_table_name(sensor),
                parse_readings(delivery.of_sensor(sensor, "file_name"), "file_name"),
            )
        row_counts = (
            read_ingested_readings(commit, sensors, [commit.version])
            .groupBy(*FILE)
            .agg(F.count("*").alias("stored_rows"))
        )
        ledger_entries = delivery.files.select(*FILE, "status", "n_lines").join(
            row_counts, list(FILE), "left"
        )
        commit.append(_LEDGER, ledger_entries.fillna({"stored_rows": 0}))


def ingest_new_files(
    store: Store,
    sources: Mapping[str, str],
    files_per_commit: int = FILES_PER_COMMIT,
    task_bytes: int = PARSE_TASK_BYTES,
) -> int:
    """Ingest the files under each sensor's directory that are not yet in the ledger, and return the file count.

    An interruption loses at most the in-progress commit, and processed files are not read again.
    """
    spark, file_count = store.root.spark, 0
    pending_files = list_files(spark, sources).join(
        read_ledger(store.latest()), list(FILE), "left_anti"
    )
    lines = read_lines(spark, sources)
    raw_lines = read_raw_lines(spark, sources)
    pending_iter = pending_files.orderBy(*FILE).toLocalIterator()
    while files := list(islice(pending_iter, files_per_commit)):
        with store.commit() as commit:
            listed_files = create_local_df(
                spark, files, "sensor string, file_name string"
            )
            batch_lines = lines.filter(
                F.col("file_name").isin([file.file_name for file in files])
            )
            load_lines(
                commit, batch_lines, raw_lines, list(sources), task_bytes, listed_files
            )
        file_count += len(files)
    return file_count


def summarize_recordings(readings: DataFrame) -> DataFrame:
    """Return the row count, count of rows with all three axes, and sample index range per ``sensor`` and recording."""
    return readings.groupBy("sensor", *RECORDING_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(all_present(*AXES)).alias("complete_rows"),
        F.min("sample_idx").alias("first_idx"),
        F.max("sample_idx").alias("last_idx"),
    )
