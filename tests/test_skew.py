"""Data skew tests: no task processes an entire hot key or recording. Spark's size thresholds are scaled to the test data."""

import random

import pytest
from pyspark.sql import functions as F

from sensorfuse.operators import (
    fusion as fusion_steps,
    hot_keys,
    ordered,
    resampling,
    timing as timing_steps,
)
from sensorfuse.plans import datasets, features, fusion, quality, signals, timing
from sensorfuse.schema import READING_SCHEMA
from sensorfuse.sources.folders import Location
from sensorfuse.sources.scratch import materialize
from sensorfuse.sources.store import Store
from sensorfuse.sources.tables import ACCEL_TABLE, GYRO_TABLE, read_sensors, table_path
from sensorfuse.streaming import pairing
from tests.event_log import events_logged, read_task_metrics
from tests.made_up import make_reading, write_study, write_table

HOT_KEY_ROWS = 12_000
N_FILES = 8

SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.shuffle.partitions": "96",
}


@pytest.fixture(scope="module")
def hot_study(tmp_path_factory):
    """Write a skewed study: a third of the accelerometer rows share a counter and timestamp, another third a recording."""
    rng = random.Random(0)
    study_dir = tmp_path_factory.mktemp("hot")

    def make_row(counter, subject):
        return make_reading(
            counter,
            subject=subject,
            creation_time=counter,
            **{axis: rng.random() for axis in "xyz"},
        )

    def make_unique_key_rows():
        return [
            make_row(counter, subject)
            for counter in range(HOT_KEY_ROWS)
            for subject in ("long", f"s{counter // 50}")
        ]

    tables = {
        ACCEL_TABLE: make_unique_key_rows()
        + [make_row(0, "stuck") for _ in range(HOT_KEY_ROWS)],
        GYRO_TABLE: make_unique_key_rows() + [make_row(0, "stuck")],
    }
    for table, rows in tables.items():
        for file_index in range(N_FILES):
            write_table(
                study_dir / f"{table}.parquet" / f"{file_index}.parquet",
                table,
                rows[file_index::N_FILES],
            )
    return str(study_dir)


@pytest.fixture
def scaled_down(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SLICE_BITS", 8)
    monkeypatch.setattr(timing_steps, "COUNTER_BLOCK_BITS", 8)
    original_conf = {key: spark.conf.get(key) for key in SCALED_DOWN_CONF}
    for key, value in SCALED_DOWN_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def measure_max_task_shuffle_rows(spark, tmp_path, run_job) -> int:
    log_dir = Location(spark, str(tmp_path / "events"))
    log_dir.make()
    with events_logged(log_dir, "work"):
        run_job()
    return read_task_metrics(log_dir).most_rows_shuffled_to_a_task


@pytest.mark.parametrize(
    "job",
    [
        fusion.sensor_fusion,
        quality.fusion_funnel,
        features.axis_statistics,
        features.feature_split_ranking,
        features.phone_model_shift,
        timing.counter_gaps,
        timing.recording_timing,
        timing.nearest_time_pairing,
        timing.activity_segments,
        signals.uniform_rate_resampling,
        signals.motion_spectrum,
    ],
)
def test_batch_job_splits_skewed_groups_across_tasks(
    spark, hot_study, scaled_down, tmp_path, job
):
    def run_job():
        job(spark, hot_study).write.format("noop").mode("overwrite").save()

    assert (
        0 < measure_max_task_shuffle_rows(spark, tmp_path, run_job) < HOT_KEY_ROWS / 2
    )


@pytest.mark.parametrize("fuse", [fusion_steps.fuse, fusion_steps.fuse_identified])
@pytest.mark.parametrize("identical", [False, True])
def test_join_key_skewed_on_both_sides_is_split_across_tasks(
    spark, tmp_path, fuse, identical
):
    hot_rows = [make_reading(0, x=0.0 if identical else float(i)) for i in range(2_000)]
    study = write_study(
        tmp_path,
        phone_accel=[*hot_rows, make_reading(1), make_reading(None)],
        phone_gyro=[*hot_rows, make_reading(1)],
    )
    fused_df = fuse(*read_sensors(spark, study))
    partition_stats = (
        fused_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum(F.col("x_a") * F.col("x_g")))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == 4_000_001
        and max(row[1] for row in partition_stats) < 1_200_000
    )
    assert max(row[0] for row in partition_stats) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    unique_key_product = make_reading(1)["x"] ** 2
    assert sum(row[2] for row in partition_stats) == pytest.approx(
        unique_key_product + (0 if identical else sum(range(2_000)) ** 2)
    )


@pytest.mark.parametrize(
    "job",
    [
        fusion.fused_view_coverage,
        quality.unpaired_readings,
        timing.pair_clock_offset,
        datasets.train_test_split,
    ],
)
def test_duplicate_hot_key_rows_are_split_across_tasks(
    spark, scaled_down, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(hot_keys, "PAIRS_PER_CELL", 1_000)
    matched_row = make_reading(0, subject="stuck")
    unmatched_row = make_reading(0, subject="lonely")
    study = write_study(
        tmp_path / "study",
        phone_accel=[matched_row, unmatched_row] * HOT_KEY_ROWS,
        phone_gyro=[matched_row],
    )

    def run_job():
        job(spark, study).write.format("noop").mode("overwrite").save()

    assert (
        0 < measure_max_task_shuffle_rows(spark, tmp_path, run_job) < HOT_KEY_ROWS / 2
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark, tmp_path):
    accel_df, _ = read_sensors(
        spark,
        write_study(
            tmp_path, phone_accel=[make_reading(0, x=float(x)) for x in range(300)]
        ),
    )
    skewed_keys = hot_keys.HotKeys(
        ((accel_df.selectExpr(hot_keys.KEY_ID).first()[0], 4, 4),)
    )
    attempt_dfs = (
        materialize(accel_df.orderBy(order).coalesce(1))
        for order in (F.asc("x"), F.desc("x"))
    )
    first_salts, retry_salts = (
        dict(skewed_keys.dealt(df).select("x", hot_keys.SALT_COLUMN).collect())
        for df in attempt_dfs
    )
    assert first_salts == retry_salts and len(set(first_salts.values())) > 16


@pytest.fixture
def probes(monkeypatch) -> list:
    """Record each key-sampling call to `hot_keys._probe`."""
    calls = []
    monkeypatch.setattr(
        hot_keys,
        "_probe",
        lambda sides, probe=hot_keys._probe: calls.append(sides) or probe(sides),
    )
    return calls


def test_key_statistics_are_cached_until_table_changes(spark, tmp_path, probes):
    for table in (ACCEL_TABLE, GYRO_TABLE):
        write_table(
            tmp_path / f"{table}.parquet" / "0.parquet", table, [make_reading(1)]
        )
    for join in (
        fusion_steps.fuse,
        fusion_steps.fuse_identified,
        fusion_steps.scorable_pairs,
    ):
        join(*read_sensors(spark, tmp_path))
    assert len(probes) == 1
    for table in (ACCEL_TABLE, GYRO_TABLE):
        write_table(
            tmp_path / f"{table}.parquet" / "1.parquet",
            table,
            [make_reading(0)] * 3_000,
        )
    assert (
        len(hot_keys.find_hot_keys(*read_sensors(spark, tmp_path)).grids) == 1
        and len(probes) == 2
    )


def test_resampling_and_calibration_split_large_groups_across_tasks(
    spark, hot_study, scaled_down, tmp_path, monkeypatch
):
    monkeypatch.setattr(resampling, "BLOCK_CELLS", 256)

    def run_jobs():
        resampled_df = signals.uniform_rate_resampling(
            spark, hot_study, tick_ns=1, max_gap_ns=5
        )
        for df in (
            resampled_df,
            signals.handset_calibration(spark, hot_study, ["walk"]),
        ):
            df.write.format("noop").mode("overwrite").save()

    assert 0 < measure_max_task_shuffle_rows(spark, tmp_path, run_jobs) < HOT_KEY_ROWS


def test_streaming_job_splits_skewed_groups_across_tasks(
    spark, hot_study, scaled_down, tmp_path, probes
):
    reader = spark.readStream.schema(READING_SCHEMA)
    store = Store(spark, str(tmp_path / "store"))
    streams = [
        reader.parquet(table_path(hot_study, table))
        for table in (ACCEL_TABLE, GYRO_TABLE)
    ]
    max_task_rows = measure_max_task_shuffle_rows(
        spark,
        tmp_path,
        lambda: pairing.start_fusion(*streams, store).awaitTermination(),
    )
    assert 0 < max_task_rows < HOT_KEY_ROWS / 2
    assert store.read(pairing.FUSED).count() == 3 * HOT_KEY_ROWS
    assert len(probes) == store.latest().version
