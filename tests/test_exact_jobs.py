"""Test that every job with an exact result matches its reference SQL query."""

import pytest

from sensorfuse.plans import (
    datasets,
    datasets_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    fusion,
    fusion_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    sensor_store,
    sensor_store_sql,
    signals,
    signals_sql,
    timing,
    timing_sql,
)
from tests.comparing import assert_matches_sql
from tests.made_up import make_reading, write_study

JOBS = [
    (deliveries.csv_quarantine, deliveries_sql.CSV_QUARANTINE),
    (deliveries.csv_type_inference, deliveries_sql.CSV_TYPE_INFERENCE),
    (sensor_store.sensor_store_upsert, sensor_store_sql.SENSOR_STORE_UPSERT),
    (sensor_store.fused_table_refresh, sensor_store_sql.FUSED_TABLE_REFRESH),
    (fusion.sensor_fusion, fusion_sql.SENSOR_FUSION),
    (fusion.sensor_join, fusion_sql.SENSOR_JOIN),
    (fusion.fused_row_count, fusion_sql.FUSED_ROW_COUNT),
    (fusion.fused_preview, fusion_sql.FUSED_PREVIEW),
    (fusion.clean_sensor_readings, fusion_sql.CLEAN_SENSOR_READINGS),
    (fusion.label_reconcile, fusion_sql.LABEL_RECONCILE),
    (fusion.fused_view_coverage, fusion_sql.FUSED_VIEW_COVERAGE),
    (datasets.stable_split_and_folds, datasets_sql.STABLE_SPLIT_AND_FOLDS),
    (datasets.label_vocabulary, datasets_sql.LABEL_VOCABULARY),
    (datasets.training_matrix, datasets_sql.TRAINING_MATRIX),
    (quality.fusion_funnel, quality_sql.FUSION_FUNNEL),
    (quality.unpaired_readings, quality_sql.UNPAIRED_READINGS),
    (quality.label_conflict_matrix, quality_sql.LABEL_CONFLICT_MATRIX),
    (quality.repeated_key_report, quality_sql.REPEATED_KEY_REPORT),
    (quality.handset_quality_profile, quality_sql.HANDSET_QUALITY_PROFILE),
    (quality.approx_heavy_recordings, quality_sql.HEAVY_RECORDINGS),
    (timing.counter_gaps, timing_sql.COUNTER_GAPS),
    (timing.recording_timing, timing_sql.RECORDING_TIMING),
    (timing.pair_clock_offset, timing_sql.PAIR_CLOCK_OFFSET),
    (timing.nearest_time_pairing, timing_sql.NEAREST_TIME_PAIRING),
    (timing.activity_segments, timing_sql.ACTIVITY_SEGMENTS),
    (signals.uniform_rate_resampling, signals_sql.UNIFORM_RATE_RESAMPLING),
    (signals.handset_calibration, signals_sql.HANDSET_CALIBRATION),
    (signals.motion_spectrum, signals_sql.MOTION_SPECTRUM),
    (features.axis_statistics, features_sql.AXIS_STATISTICS),
    (features.feature_correlation, features_sql.FEATURE_CORRELATION),
    (features.feature_split_ranking, features_sql.FEATURE_SPLIT_RANKING),
    (features.phone_model_shift, features_sql.PHONE_MODEL_SHIFT),
    (evaluation.label_decode, evaluation_sql.LABEL_DECODE),
    (evaluation.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS),
    (evaluation.index_error_metrics, evaluation_sql.INDEX_ERROR_METRICS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.per_class_report, evaluation_sql.PER_CLASS_REPORT),
    (evaluation.accuracy_by_slice, evaluation_sql.ACCURACY_BY_SLICE),
    (evaluation.fold_score_ranking, evaluation_sql.FOLD_SCORE_RANKING),
    (evaluation.run_comparison, evaluation_sql.RUN_COMPARISON),
    (evaluation.confidence_calibration, evaluation_sql.CONFIDENCE_CALIBRATION),
    (evaluation.one_vs_rest_auc, evaluation_sql.ONE_VS_REST_AUC),
    (scoring.stored_forest_scoring, scoring_sql.STORED_FOREST_SCORING),
    (scoring.stored_forest_timeline, scoring_sql.STORED_FOREST_TIMELINE),
    (scoring.stored_forest_leaf_audit, scoring_sql.STORED_FOREST_LEAF_AUDIT),
]

parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)


@parametrize_jobs
def test_job_matches_reference_sql(spark, study, job, sql):
    assert_matches_sql(job(spark, study), study, sql, at_least=1)


@parametrize_jobs
def test_job_handles_empty_tables(spark, empty_study, job, sql):
    assert_matches_sql(job(spark, empty_study), empty_study, sql)


def test_feature_split_ranking_supports_labels_beyond_forest_class_limit(
    spark, tmp_path
):
    labels = [f"note {n}" if n % 5 else "walk" for n in range(1_500)]
    readings = [
        make_reading(n, label, x=float(n % 5 + n % 3), y=n % 7 / 1e6)
        for n, label in enumerate(labels)
    ]
    study = write_study(tmp_path, phone_accel=readings, phone_gyro=readings)
    assert_matches_sql(
        features.feature_split_ranking(spark, study),
        study,
        features_sql.FEATURE_SPLIT_RANKING,
        8,
    )
