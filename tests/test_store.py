"""Tests for the transactional store and the sensor tables it holds."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sensorfuse.concurrency import run_concurrently
from sensorfuse.plans import fusion_sql, sensor_store_sql
from sensorfuse.plans.sensor_store import SensorStore
from sensorfuse.sources import scratch
from sensorfuse.sources.store import Store
from sensorfuse.sources.tables import read_sensors, read_table
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.failures import Stopped, CrashingStore


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_writer_vacuums_only_its_own_replaced_parts(spark, tmp_path):
    first_writer, second_writer = (
        Store(spark, str(tmp_path), buckets=1, kept_commits=2) for _ in range(2)
    )
    snapshots = []
    for i, store in enumerate(
        [first_writer, second_writer, second_writer, second_writer, second_writer]
    ):
        with store.commit() as commit:
            commit.replace("t", spark.range(i, i + 1), ["id"])
        snapshots.append(store.latest())
    assert sorted(
        bucket_dir.parts[-3][0] for bucket_dir in tmp_path.glob("data/*/t/bucket=0")
    ) == ["1", "4", "5"]
    assert [ids(snapshot.read("t")) for snapshot in snapshots[-2:]] == [[3], [4]]


def test_scratch_scope_cleans_up_directories_created_by_other_threads(spark):
    unscoped_dir = scratch.scratch_folder(spark)
    with scratch.scratch_scope():
        scoped_dirs = run_concurrently(
            spark, lambda _: scratch.scratch_folder(spark), range(2)
        )
        assert all(directory.exists() for directory in scoped_dirs)
    assert unscoped_dir.exists() and not any(
        directory.exists() for directory in scoped_dirs
    )


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.append("log", spark.range(2))
    with pytest.raises(Stopped), store.commit() as commit:
        commit.append("log", spark.range(2, 4))
        commit.replace("keyed", spark.range(3), ["id"])
        assert ids(commit.read("log")) == [0, 1, 2, 3]
        assert ids(store.read("log")) == [0, 1]
        raise Stopped
    snapshot = Store(spark, str(tmp_path)).latest()
    assert ids(snapshot.read("log")) == [0, 1] and not snapshot.has("keyed")
    assert len(list((tmp_path / "data").iterdir())) == 1


def test_only_affected_buckets_are_rewritten(spark, tmp_path):
    store = Store(spark, str(tmp_path), buckets=4)
    with store.commit() as commit:
        commit.replace("keyed", spark.range(40), ["id"])
    previous_snapshot = store.latest()
    with store.commit() as commit:
        commit.fold("keyed", spark.range(7, 8), ["id"], lambda df: df)
    assert ids(store.read("keyed")) == sorted([*range(40), 7])
    assert (
        len(
            set(previous_snapshot.read("keyed").inputFiles())
            & set(store.read("keyed").inputFiles())
        )
        == 3
    )
    assert ids(previous_snapshot.read("keyed")) == list(range(40))


def test_replace_can_empty_buckets_but_rejects_undeclared_buckets(spark, tmp_path):
    store = Store(spark, str(tmp_path), buckets=4)
    with store.commit() as commit:
        commit.replace("keyed", spark.range(1), ["id"])
    with pytest.raises(
        ValueError, match="outside the buckets"
    ), store.commit() as commit:
        commit.replace("keyed", spark.range(40), ["id"], [0])
    with store.commit() as commit:
        commit.replace("keyed", spark.range(0), ["id"], range(4))
    assert ids(store.read("keyed")) == []


def test_latest_returns_most_recent_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_id in range(11):
        with store.commit(batch_id):
            pass
        assert Store(spark, str(tmp_path)).latest().last_batch == batch_id


def test_second_of_two_concurrent_commits_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(spark, str(tmp_path)).commit(0):
        with Store(spark, str(tmp_path)).commit(0):
            pass


def test_materialize_writes_to_shared_directory(spark, tmp_path):
    session = spark.newSession()
    shared_dir = scratch.shared_folder(session).path.removeprefix("file:")
    (file_uri,) = scratch.materialize(session.range(1).coalesce(1)).inputFiles()
    assert Path(file_uri.removeprefix("file://")).is_relative_to(shared_dir)


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_out_of_order_merges_with_failures_and_replays_match_full_rebuild(
    spark, awkward_study, tmp_path
):
    sensor_dfs = read_sensors(spark, awkward_study)
    uploads_df = read_table(spark, awkward_study, "reading_uploads")
    is_latest = F.col("uploaded_at") == F.lit(
        uploads_df.agg(F.max("uploaded_at")).first()[0]
    )
    sensor_store = SensorStore(Store(spark, str(tmp_path)), *sensor_dfs)
    sensor_store.keep_fused()

    with pytest.raises(Stopped):
        SensorStore(CrashingStore(spark, str(tmp_path)), *sensor_dfs).merge(uploads_df)
    assert_matches_sql(
        sensor_store.fused(), awkward_study, fusion_sql.FUSED_EXAMPLE_COLUMNS
    )
    assert sensor_store.readings().filter("upload_id IS NOT NULL").isEmpty()

    sensor_store.merge(uploads_df.filter(is_latest))
    sensor_store.merge(uploads_df.filter(~is_latest))
    version = sensor_store.store.latest().version
    sensor_store.merge(uploads_df)
    assert sensor_store.store.latest().version == version
    assert_matches_sql(
        sensor_store.readings().drop("uploaded_at"),
        awkward_study,
        sensor_store_sql.SENSOR_STORE_UPSERT,
    )
    assert_matches_sql(
        sensor_store.fused(), awkward_study, sensor_store_sql.FUSED_TABLE_REFRESH
    )
    invalid_predicate = f"NOT coalesce(sensor IN ('accelerometer', 'gyroscope') AND {fusion_sql.HAS_KEY}, false)"
    assert_same_rows(
        sensor_store.set_aside().select("upload_id"),
        fetch_sql_rows(
            awkward_study,
            f"SELECT DISTINCT upload_id FROM reading_uploads WHERE {invalid_predicate}",
        ),
    )
