"""Tests for CSV conversion, validation and ingestion. The malformed lines are synthetic."""

import csv
import io
import logging
from pathlib import Path

import pytest
from sensorfuse.schema import CSV_HEADER, SENSORS
from sensorfuse.sources.ingest import (
    ingest_new_files,
    read_ledger,
    read_ingested_readings,
    summarize_recordings,
)
from sensorfuse.sources.store import Store
from sensorfuse.streaming.ingest import start_csv_ingest
from tests.comparing import assert_same_rows
from tests.failures import Stopped, CrashingStore
from tests.made_up import write_csv


def make_csv_line(sample_idx: int) -> str:
    return f"{sample_idx},2,3,0.5,1.5,9.5,a,m,d,walk"


def collect_sample_indices(df) -> list[int]:
    return sorted(row.sample_idx for row in df.collect())


def collect_ledger(store: Store) -> list[tuple]:
    return [
        (Path(row.file_name).name, *row[2:])
        for row in read_ledger(store.latest()).collect()
    ]


@pytest.fixture
def sources(tmp_path) -> dict[str, str]:
    accel_dir, gyro_dir = (tmp_path / "csv" / sensor for sensor in SENSORS)
    write_csv(
        accel_dir / "a.csv.gz",
        [
            CSV_HEADER,
            make_csv_line(1),
            "",
            make_csv_line(2),
            CSV_HEADER,
            make_csv_line(2),
        ],
    )
    write_csv(accel_dir / "week2" / "b[1].csv", [CSV_HEADER, make_csv_line(3)])
    write_csv(
        accel_dir / "headless.csv.gz", [make_csv_line(4), CSV_HEADER, make_csv_line(5)]
    )
    write_csv(gyro_dir / "a.csv.gz", [CSV_HEADER, make_csv_line(6)])
    return {sensor: str(tmp_path / "csv" / sensor) for sensor in SENSORS}


@pytest.fixture
def destinations(tmp_path) -> dict[str, str]:
    return {sensor: str(tmp_path / "parquet" / sensor) for sensor in SENSORS}


FINAL_LEDGER = [
    ("a.csv.gz", "loaded", 6, 3),
    ("b%5B1%5D.csv", "loaded", 2, 1),
    ("headless.csv.gz", "rejected", 3, 0),
    ("a.csv.gz", "loaded", 2, 1),
]


def test_batch_ingest_resumes_after_crash_without_loss_or_duplicates(
    spark, sources, tmp_path
):
    path = str(tmp_path / "store")
    with pytest.raises(Stopped):
        ingest_new_files(
            CrashingStore(spark, path, after_commits=1), sources, files_per_commit=2
        )
    store = Store(spark, path)
    assert collect_sample_indices(read_ingested_readings(store.latest(), SENSORS)) == [
        1,
        2,
        2,
    ]

    # Ingested files are not read again, so corrupting one has no effect.
    (Path(sources["accelerometer"]) / "a.csv.gz").write_bytes(b"no longer gzip")
    write_csv(Path(sources["gyroscope"]) / "empty.csv.gz", [])
    assert ingest_new_files(store, sources) == 3
    assert collect_sample_indices(read_ingested_readings(store.latest(), SENSORS)) == [
        1,
        2,
        2,
        3,
        6,
    ]
    assert_same_rows(
        collect_ledger(store), [*FINAL_LEDGER, ("empty.csv.gz", "rejected", 0, 0)]
    )

    version = store.latest().version
    assert ingest_new_files(store, sources) == 0
    assert store.latest().version == version


def test_streaming_ingest_resumes_after_crash_without_loss_or_duplicates(
    spark, sources, tmp_path
):
    path = str(tmp_path / "store")
    with pytest.raises(Exception, match="Stopped"):
        start_csv_ingest(
            sources, CrashingStore(spark, path, after_commits=1), files_per_batch=2
        ).awaitTermination()
    store = Store(spark, path)
    start_csv_ingest(sources, store, files_per_batch=2).awaitTermination()
    assert_same_rows(collect_ledger(store), FINAL_LEDGER)
    assert_same_rows(
        summarize_recordings(read_ingested_readings(store.latest(), SENSORS)),
        [
            ("accelerometer", "a", "m", "d", 4, 4, 1, 3),
            ("gyroscope", "a", "m", "d", 1, 1, 6, 6),
        ],
    )
