"""Tests that streaming queries match a single batch run after recovering from failures before and after a commit."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sensorfuse.plans import fusion_sql, scoring_sql, sensor_store_sql
from sensorfuse.plans.scoring import read_stored_forest
from sensorfuse.settings import ForestSettings
from sensorfuse.sources.folders import Location
from sensorfuse.sources.store import Store
from sensorfuse.sources.tables import read_table
from sensorfuse.streaming import model_refresh, monitors, pairing, uploads
from sensorfuse.streaming.history import HistoryTable
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.event_log import events_logged, read_task_metrics
from tests.failures import CrashingStore
from tests.made_up import (
    INF,
    NAN,
    START,
    make_edge_case_tables,
    make_reading,
    make_separable_readings,
    write_table,
)


@pytest.fixture
def run_with_stops(spark, empty_study, tmp_path):
    """Run a streaming job on three files per table: fail before a commit, fail after one, then run to completion."""

    def run(start_query, **batches_by_table) -> Store:
        streams = []
        for table, batches in batches_by_table.items():
            for file_index, rows in enumerate(batches):
                write_table(tmp_path / table / f"{file_index}.parquet", table, rows)
            reader = spark.readStream.schema(
                read_table(spark, empty_study, table).schema
            )
            streams.append(
                reader.option("maxFilesPerTrigger", 1).parquet(str(tmp_path / table))
            )
        store_path = str(tmp_path / "store")
        for store in (
            CrashingStore(spark, store_path, after_commits=1),
            CrashingStore(spark, store_path, published=True),
        ):
            with pytest.raises(Exception, match="Stopped"):
                start_query(*streams, store).awaitTermination()
        store = Store(spark, store_path)
        start_query(*streams, store).awaitTermination()
        assert store.latest().version == 3
        return store

    return run


def split_into_thirds(*tables: str) -> dict[str, list[list[dict]]]:
    rows_by_table = make_edge_case_tables()
    return {
        table: [rows_by_table[table][offset::3] for offset in range(3)]
        for table in tables
    }


def test_fusion_joins_readings_across_batches(run_with_stops, awkward_study):
    store = run_with_stops(
        pairing.start_fusion, **split_into_thirds("phone_accel", "phone_gyro")
    )
    assert_matches_sql(
        store.read(pairing.FUSED),
        awkward_study,
        fusion_sql.FUSED_EXAMPLE_COLUMNS,
        at_least=1,
    )


def test_scoring_stores_and_counts_each_prediction_exactly_once(
    spark, run_with_stops, awkward_study
):
    forest = read_stored_forest(spark, awkward_study)
    store = run_with_stops(
        lambda accel_df, gyro_df, store: pairing.start_scoring(
            accel_df, gyro_df, forest, store
        ),
        **split_into_thirds("phone_accel", "phone_gyro"),
    )
    predictions_df = store.read(pairing.PREDICTIONS)
    assert_matches_sql(
        predictions_df.drop("activity"),
        awkward_study,
        scoring_sql.STORED_FOREST_SCORING,
        at_least=1,
    )
    expected = defaultdict(lambda: [0, 0, 0])
    for row in predictions_df.collect():
        counts = expected[row.subject, row.predicted_label]
        counts[0] += 1
        counts[1] += row.activity is not None
        counts[2] += row.activity is not None and row.activity == row.predicted_label
    assert_same_rows(
        store.read(pairing.ACTIVITY_COUNTS),
        [(*key, *counts) for key, counts in expected.items()],
    )


def test_keeps_latest_upload_and_quarantines_invalid_uploads(
    run_with_stops, awkward_study
):
    store = run_with_stops(
        uploads.start_latest_uploads, **split_into_thirds("reading_uploads")
    )
    columns = ("upload_id", "x", "gt", "n_versions")
    expected = fetch_sql_rows(
        awkward_study,
        f"SELECT {', '.join(columns)} FROM {sensor_store_sql.LATEST_UPLOADS}",
    )
    assert_same_rows(store.read(uploads.LATEST).select(*columns), expected)
    n_distinct_uploads = len(
        {row["upload_id"] for row in make_edge_case_tables()["reading_uploads"]}
    )
    assert (
        store.read(uploads.QUARANTINE).count()
        == n_distinct_uploads - sum(row[-1] for row in expected)
        > 0
    )


def test_per_minute_aggregates_include_late_rows(run_with_stops):
    batches_by_table = split_into_thirds("phone_accel")
    store = run_with_stops(monitors.start_activity_minutes, **batches_by_table)
    magnitudes = defaultdict(list)
    row_counts = Counter()
    for row in sum(batches_by_table["phone_accel"], []):
        if row["arrival_time"] is not None:
            key = (row["arrival_time"] // 60_000 * 60_000, row["model"], row["gt"])
            row_counts[key] += 1
            axes = [row[axis] for axis in "xyz"]
            if all(value is not None and math.isfinite(value) for value in axes):
                magnitudes[key].append(math.hypot(*axes))
    expected = []
    for key, row_count in row_counts.items():
        values = magnitudes[key]
        mean = sum(values) / len(values) if values else None
        expected.append((*key, row_count, len(values), mean, max(values, default=None)))
    assert_same_rows(store.read(monitors.MINUTES), expected)


def test_late_row_merges_two_sessions(run_with_stops):
    def rows_at(*arrival_times, **overrides):
        return [
            make_reading(0, arrival_time=time, **overrides) for time in arrival_times
        ]

    store = run_with_stops(
        monitors.start_recording_sessions,
        phone_accel=[
            rows_at(0, 120_000, 180_001),
            rows_at(0, None) + rows_at(5, subject=None),
            rows_at(500_000, subject="b"),
        ],
        phone_gyro=[rows_at(-60_001), rows_at(130_000, subject="b"), rows_at(60_000)],
    )
    assert_same_rows(
        store.read(monitors.SESSIONS).drop("model", "device"),
        [
            ("a", -60_001, -60_001, 0, 1),
            ("a", 0, 120_000, 3, 1),
            ("a", 180_001, 180_001, 1, 0),
            ("b", 130_000, 130_000, 0, 1),
            ("b", 500_000, 500_000, 1, 0),
        ],
    )


def test_accuracy_monitor_deduplicates_redelivered_entries_and_groups_by_utc_day(
    run_with_stops,
):
    def make_entry(reading_id, label, prediction, hours=0, **extra_fields):
        scored_at = START + timedelta(hours=hours)
        return dict(
            reading_id=reading_id,
            run_id=1,
            scored_at=scored_at,
            label=label,
            prediction=prediction,
            **extra_fields,
        )

    first_batch = [
        make_entry(1, 0.0, 0.0),
        make_entry(2, None, 1.0),
        make_entry(3, NAN, NAN),
        make_entry(4, INF, INF, hours=2),
    ]
    store = run_with_stops(
        monitors.start_accuracy_monitor,
        prediction_log=[
            first_batch,
            [make_entry(1, 0.0, 1.0), make_entry(1, 0.0, 1.0, subject="other")],
            first_batch,
        ],
    )
    assert_same_rows(
        store.read(monitors.DAILY_ACCURACY),
        [(1, date(2024, 3, 4), 4, 2, 1, 0.5), (1, date(2024, 3, 5), 1, 0, 0, None)],
    )


@pytest.mark.parametrize("most_named_zones", [0, 64])
def test_late_rows_load_only_affected_zones_from_compacted_history(
    spark, tmp_path, monkeypatch, most_named_zones
):
    monkeypatch.setattr(
        "sensorfuse.streaming.history.MOST_NAMED_ZONES", most_named_zones
    )
    monkeypatch.setattr("sensorfuse.streaming.history.MERGED_PARTS", 2)
    store = Store(spark, str(tmp_path), kept_commits=1)
    history = HistoryTable("seen", [F.floor(F.col("id") / 10)])
    for start in (0, 100, 200, 300):
        with store.commit() as commit:
            history.add(commit, spark.range(start, start + 100))
    with store.commit() as commit:
        _, existing_df = history.add(commit, spark.range(115, 116))
        assert sorted(row.id for row in existing_df.collect()) == list(range(110, 120))
    assert store.latest().parts("seen") == [4, 5] and store.read("seen").count() == 401
    assert len({file.parent for file in tmp_path.glob("data/*/seen*/*.parquet")}) == 4


def test_late_row_avoids_full_history_scan(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    history = HistoryTable("seen", [F.floor(F.col("id") / 1_000)])
    with store.commit() as commit:
        history.add(commit, spark.range(0, 400_000, 1, 2))
    log_dir = Location(spark, str(tmp_path))
    (log_dir / "events").make()
    with events_logged(log_dir / "events", "late"), store.commit() as commit:
        assert history.add(commit, spark.range(5, 6))[1].count() == 1_000
    assert read_task_metrics(log_dir / "events").rows_read < 100_000


def test_refitted_forest_is_promoted_only_if_accuracy_improves(
    spark, empty_study, tmp_path
):
    tables = make_separable_readings(1_500)
    store = Store(spark, str(tmp_path / "store"))
    schema = read_table(spark, empty_study, "phone_accel").schema

    def ingest_and_refit(row_slice: slice, depth: int) -> None:
        for table, readings in tables.items():
            write_table(
                tmp_path / table / f"{row_slice.start}.parquet",
                table,
                readings[row_slice],
            )
        streams = (
            spark.readStream.schema(schema).parquet(str(tmp_path / table))
            for table in tables
        )
        settings = ForestSettings(max_depth=depth, num_trees=5, max_bins=16)
        model_refresh.start_model_refresh(
            *streams, store, settings=settings
        ).awaitTermination()

    assert model_refresh.load_serving_forest(store) is None
    ingest_and_refit(slice(0, 200), depth=0)
    ingest_and_refit(slice(200, 600), depth=5)
    ingest_and_refit(slice(600, 620), depth=0)
    ingest_and_refit(slice(620, 1_500), depth=0)

    refits = sorted(model_refresh.read_refits(store.latest()).collect())
    decisions = [(row.refit_no, row.promoted, row.serving_refit_no) for row in refits]
    assert decisions == [(1, True, 1), (2, True, 2), (3, False, 2), (4, False, 2)]
    assert [row.train_rows + row.holdout_rows for row in refits] == [
        200,
        600,
        620,
        1_500,
    ]
    assert refits[2].previous_accuracy > 0.9 > refits[2].candidate_accuracy
    assert model_refresh.load_serving_forest(store).nodes.count() > 5
