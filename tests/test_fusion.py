"""Test cleaning and fusion on hand-written rows, and check their physical plans."""

import pytest
from pyspark.sql import functions as F

from sensorfuse.operators import cleaning, labels
from sensorfuse.operators import fusion as operators
from sensorfuse.plans import datasets, fusion, quality
from sensorfuse.schema import CSV_HEADER, READING_COLUMNS, MissingColumnError
from sensorfuse.sources.folders import Location
from sensorfuse.sources.reports import read_report
from sensorfuse.sources.scratch import materialize, create_local_df
from sensorfuse.sources.tables import (
    ACCEL_TABLE,
    GYRO_TABLE,
    read_sensor,
    read_sensors,
    table_path,
)
from tests.comparing import assert_same_rows
from tests.event_log import events_logged, read_task_metrics
from tests.made_up import NAN, make_reading, write_study


@pytest.fixture(scope="module")
def one_case_per_key(tmp_path_factory):
    accel = [
        make_reading(0),
        make_reading(1, x=None),
        make_reading(2),
        make_reading(3, "null"),
        make_reading(4, None),
        make_reading(5),
        make_reading(6),
        make_reading(7),
        make_reading(8, "sit"),
        make_reading(9, x=NAN),
        make_reading(10, device=None),
        make_reading(11, "NULL"),
    ]
    gyro = [
        make_reading(0, creation_time=5),
        make_reading(1),
        make_reading(2, z=None),
        make_reading(3, "null"),
        make_reading(4),
        make_reading(5, "sit"),
        make_reading(7, device="e"),
        make_reading(8, "sit"),
        make_reading(8, "sit", x=0.125),
        make_reading(9),
        make_reading(10, device=None),
        make_reading(11, "NULL"),
    ]
    return write_study(
        tmp_path_factory.mktemp("cases"), phone_accel=accel, phone_gyro=gyro
    )


def collect_sample_indices(df):
    return sorted(row.sample_idx for row in df.collect())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_fusion_step_drops_expected_rows(spark, one_case_per_key):
    accel, gyro = read_sensors(spark, one_case_per_key)
    assert (
        cleaning.clean_readings(accel).count(),
        cleaning.clean_readings(gyro).count(),
    ) == (9, 10)
    assert collect_sample_indices(operators.join_clean_readings(accel, gyro)) == [
        0,
        5,
        8,
        8,
        9,
        11,
    ]
    assert collect_sample_indices(operators.fuse(accel, gyro)) == [0, 8, 8, 9, 11]
    assert collect_sample_indices(operators.fuse_examples(accel, gyro)) == [0, 8, 8, 11]


def test_missing_label_marker_is_configurable(spark, one_case_per_key):
    assert collect_sample_indices(
        operators.fuse(*read_sensors(spark, one_case_per_key), marker="NULL")
    ) == [0, 3, 8, 8, 9]


def test_unpaired_readings_report_reasons(spark, one_case_per_key):
    reasons_df = quality.unpaired_readings(spark, one_case_per_key).select(
        "sensor", "sample_idx", "reason"
    )
    assert_same_rows(
        reasons_df,
        [
            ("accelerometer", 2, "partner_unclean"),
            ("accelerometer", 6, "no_counter"),
            ("accelerometer", 7, "no_counter"),
            ("accelerometer", 10, "null_key"),
            ("gyroscope", 1, "partner_unclean"),
            ("gyroscope", 4, "partner_unclean"),
            ("gyroscope", 7, "no_recording"),
            ("gyroscope", 10, "null_key"),
        ],
    )


def test_reconcile_labels_prefers_accelerometer_and_falls_back_to_gyroscope(spark):
    expected = [
        ("walk", "walk", True, "walk"),
        ("walk", "sit", False, "walk"),
        ("walk", None, None, "walk"),
        (None, "sit", None, "sit"),
        (None, None, None, None),
    ]
    pairs_df = create_local_df(
        spark, (row[:2] for row in expected), "gt_a string, gt_g string"
    )
    assert_same_rows(operators.reconcile_labels(pairs_df), expected)


def test_fusion_registers_views_and_writes_summary_and_preview(
    spark, one_case_per_key, tmp_path
):
    fusion.sensor_fusion(spark, one_case_per_key, str(tmp_path / "out"))
    assert collect_sample_indices(spark.table("joined_readings")) == [0, 5, 8, 8, 9, 11]
    assert collect_sample_indices(spark.table("fused_readings")) == [0, 8, 8, 9, 11]
    assert read_report(spark, str(tmp_path / "out"), "summary").first().fused_rows == 5
    assert collect_sample_indices(
        read_report(spark, str(tmp_path / "out"), "preview")
    ) == [0, 8, 8, 9, 11]


def test_read_sensor_accepts_csv_header_names_and_missing_timestamp_column(
    spark, one_case_per_key, tmp_path
):
    accel, _ = read_sensors(spark, one_case_per_key)
    renamed_df = (
        accel.select(*READING_COLUMNS).toDF(*CSV_HEADER.split(",")).drop("Arrival_Time")
    )
    renamed_df.withColumn("Index", F.col("Index").cast("int")).write.parquet(
        str(tmp_path / "old")
    )
    loaded_df = read_sensor(spark, str(tmp_path / "old"))
    assert loaded_df.dtypes == accel.dtypes
    assert_same_rows(loaded_df.drop("arrival_time"), accel.drop("arrival_time"))


def test_missing_column_error_lists_column_names(spark, one_case_per_key, tmp_path):
    read_sensors(spark, one_case_per_key)[0].drop("subject", "z").write.parquet(
        str(tmp_path / "short")
    )
    with pytest.raises(MissingColumnError, match="z, subject"):
        read_sensor(spark, str(tmp_path / "short"))


def test_vocabulary_counts_rows_with_nan_and_breaks_ties_by_name(
    spark, one_case_per_key
):
    fused_df = operators.fuse(*read_sensors(spark, one_case_per_key))
    assert labels.learn_class_names(fused_df) == ["sit", "walk", "NULL"]
    assert labels.learn_class_names(operators.drop_incomplete(fused_df)) == [
        "sit",
        "NULL",
        "walk",
    ]


@pytest.mark.parametrize("most_classes", [1_000, 3])
def test_label_indices_match_above_and_below_class_limit(
    spark, monkeypatch, tiny_slices, most_classes
):
    monkeypatch.setattr(labels, "MAX_CLASSES", most_classes)
    label_counts = {f"note {i}": 1 + i % 4 for i in range(100)} | {
        "": 2,
        "Walk": 2,
        "vélo": 2,
        "walk": 9,
    }
    df = spark.createDataFrame(
        [(name,) for name, count in label_counts.items() for _ in range(count)],
        "activity string",
    )
    ranked_labels = sorted(
        label_counts.items(), key=lambda entry: (-entry[1], entry[0])
    )
    vocabulary = labels.learn_vocabulary(df)
    assert vocabulary.dtypes == [
        ("activity", "string"),
        ("n_rows", "bigint"),
        ("label", "double"),
    ]
    assert sorted(map(tuple, vocabulary.collect())) == sorted(
        (*entry, index) for index, entry in enumerate(ranked_labels)
    )
    assert labels.learn_vocabulary(df.limit(0)).collect() == []


def test_out_of_vocabulary_error_includes_label(spark, one_case_per_key):
    examples = operators.fuse_examples(*read_sensors(spark, one_case_per_key))
    vocabulary = labels.learn_vocabulary(examples.filter("activity <> 'sit'"))
    with pytest.raises(Exception, match="label outside the vocabulary: sit"):
        labels.assemble_matrix(examples, vocabulary).collect()
    with pytest.raises(Exception, match="label outside the vocabulary: sit"):
        examples.select(
            labels.class_index(F.col("activity"), ["walk", "NULL"])
        ).collect()


def test_learn_class_names_rejects_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr(labels, "MAX_CLASSES", 3)
    with pytest.raises(ValueError, match="more than 3 classes"):
        labels.learn_class_names(
            spark.range(4).select(F.col("id").cast("string").alias("activity"))
        )


def test_fusion_prunes_unused_columns_and_pushes_down_filters(spark, small_study):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_executed_plan(
        operators.register_views(*read_sensors(spark, small_study))
    )
    assert (
        "creation_time" not in plan and "row_index" not in plan and "Python" not in plan
    )
    assert plan.count("Not(EqualTo(gt,null))") == 2


def test_assigning_pair_ids_adds_no_shuffle(spark, small_study):
    assert (
        get_executed_plan(
            operators.fuse_identified(*read_sensors(spark, small_study))
        ).count("Exchange hashpartitioning")
        == 2
    )


def test_stored_table_preview_scans_only_leading_key_range(spark, tmp_path):
    readings_df = spark.range(400_000).selectExpr(
        "id % 1000 AS sample_idx",
        "format_string('s%03d', id div 1000) AS subject",
        "'m' AS model",
        "'d' AS device",
        "1D AS x",
        "2D AS y",
        "3D AS z",
        "'walk' AS gt",
    )
    for table in (ACCEL_TABLE, GYRO_TABLE):
        readings_df.repartition(2).write.parquet(table_path(tmp_path, table))
    two_partition_session = spark.newSession()
    two_partition_session.conf.set("spark.sql.shuffle.partitions", 2)
    fused_df = fusion.sensor_fusion(
        two_partition_session, str(tmp_path), str(tmp_path / "out")
    )
    event_log_dir = Location(spark, str(tmp_path / "events"))
    event_log_dir.make()
    with events_logged(event_log_dir, "preview"):
        preview_rows = operators.preview(
            operators.filter_leading_key_range(fused_df)
        ).collect()
    assert read_task_metrics(event_log_dir).rows_read < 50_000
    assert_same_rows(preview_rows, operators.preview(fused_df))
    assert_same_rows(preview_rows, read_report(spark, str(tmp_path / "out"), "preview"))


@pytest.mark.parametrize("rows", [1, 100, 10**6])
def test_leading_key_range_contains_all_preview_rows(spark, awkward_study, rows):
    fused_df = materialize(
        operators.fuse(*read_sensors(spark, awkward_study)).repartition(3)
    )
    assert_same_rows(
        operators.preview(operators.filter_leading_key_range(fused_df, rows), rows),
        operators.preview(fused_df, rows),
    )


def test_key_sample_filters_both_sides_before_join(spark, small_study):
    plan_below_join = get_executed_plan(
        datasets.key_sample_fusion(spark, small_study)
    ).split("Join", 1)[1]
    filters = [line for line in plan_below_join.splitlines() if "+- Filter " in line]
    assert ["xxhash64(sample_idx" in line for line in filters] == [True, True]


def test_count_reports_avoid_join_explosion_on_hot_key(spark, tmp_path):
    n_duplicates = 200_000
    study = write_study(
        tmp_path,
        phone_accel=[make_reading(1)] * n_duplicates,
        phone_gyro=[make_reading(1)] * n_duplicates,
    )
    assert fusion.fused_row_count(spark, study).first().fused_rows == n_duplicates**2
    assert quality.fusion_funnel(spark, study).first().example_rows == n_duplicates**2
    assert (
        quality.label_conflict_matrix(spark, study).first().n_pairs == n_duplicates**2
    )
    assert (
        quality.repeated_key_report(spark, study).first().fused_rows == n_duplicates**2
    )
    assert datasets.label_vocabulary(spark, study).first().n_rows == n_duplicates**2
