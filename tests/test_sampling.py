"""Test the size, contents and reproducibility of random samples and splits."""

import math
from collections import Counter

import pytest

from sensorfuse.operators import fusion, hot_keys, sampling, training
from sensorfuse.plans import datasets, fusion_sql
from sensorfuse.sources.tables import (
    ACCEL_TABLE,
    GYRO_TABLE,
    read_sensors,
    read_table,
    table_path,
)
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.made_up import make_reading, write_study


def to_multiset(rows) -> Counter:
    return Counter(repr(tuple(row)) for row in rows)


def is_near_expected_fraction(sample_size: int, total: int, fraction: float) -> bool:
    return (
        abs(sample_size - total * fraction)
        <= 4 * math.sqrt(total * fraction * (1 - fraction)) + 1
    )


@pytest.fixture(scope="module")
def only_copies(tmp_path_factory):
    readings = [make_reading(1)] * 70
    return write_study(
        tmp_path_factory.mktemp("copies"), phone_accel=readings, phone_gyro=readings
    )


def test_bernoulli_samples_are_nested_subsets_of_expected_size(spark, study):
    fused_rows = to_multiset(fetch_sql_rows(study, fusion_sql.FUSED_EXAMPLE_COLUMNS))
    sampled_rows = datasets.bernoulli_sample(
        spark, study, fractions=(0.01, 0.3, 1)
    ).collect()
    samples = {
        fraction: to_multiset(
            row[1:] for row in sampled_rows if row.fraction == fraction
        )
        for fraction in (0.01, 0.3, 1)
    }
    assert samples[0.01] <= samples[0.3] <= samples[1] == fused_rows
    assert all(
        is_near_expected_fraction(sample.total(), fused_rows.total(), fraction)
        for fraction, sample in samples.items()
    )


def test_duplicates_are_sampled_independently(spark, only_copies):
    assert is_near_expected_fraction(
        datasets.bernoulli_sample(spark, only_copies, fractions=[0.1]).count(),
        70 * 70,
        0.1,
    )
    assert is_near_expected_fraction(
        datasets.train_test_split(spark, only_copies).filter("side = 'train'").count(),
        70 * 70,
        0.7,
    )


def test_pair_ids_are_unique_and_independent_of_hot_key_salting(
    spark, awkward_study, tiny_slices
):
    accel, gyro = read_sensors(spark, awkward_study)
    keys_to_salt = (
        accel.filter("sample_idx < 10").selectExpr(hot_keys.KEY_ID).distinct().collect()
    )
    unsalted_rows, salted_rows = (
        fusion.fuse_identified(accel, gyro, hot=hot_keys.HotKeys(grids)).collect()
        for grids in ((), tuple((key, 2, 3) for (key,) in keys_to_salt))
    )
    assert to_multiset(unsalted_rows) == to_multiset(salted_rows) and len(
        {row.pair_id for row in unsalted_rows}
    ) == len(unsalted_rows)


def test_key_sample_includes_all_rows_for_each_sampled_key(spark, study):
    fused_rows = fetch_sql_rows(study, fusion_sql.FUSED_EXAMPLE_COLUMNS)
    sampled_rows = datasets.key_sample_fusion(
        spark, study, fractions=(0.1, 0.5)
    ).collect()
    keys_by_fraction = {
        fraction: {row[1:5] for row in sampled_rows if row.fraction == fraction}
        for fraction in (0.1, 0.5)
    }
    assert keys_by_fraction[0.1] <= keys_by_fraction[0.5]
    for fraction, sampled_keys in keys_by_fraction.items():
        assert is_near_expected_fraction(
            len(sampled_keys), len({row[:4] for row in fused_rows}), fraction
        )
        assert to_multiset(
            row[1:] for row in sampled_rows if row.fraction == fraction
        ) == to_multiset(row for row in fused_rows if row[:4] in sampled_keys)


def test_split_contains_each_example_exactly_once(spark, study):
    split_rows = datasets.train_test_split(spark, study).collect()
    examples = fetch_sql_rows(
        study,
        f"SELECT {fusion_sql.KEY}, {fusion_sql.FEATURES}, activity FROM {fusion_sql.EXAMPLES}",
    )
    assert to_multiset(row[:-1] for row in split_rows) == to_multiset(examples)
    for activity, total in Counter(row.activity for row in split_rows).items():
        assert is_near_expected_fraction(
            sum(row.activity == activity and row.side == "train" for row in split_rows),
            total,
            0.7,
        )


def test_split_is_independent_of_storage_partitioning(spark, tmp_path):
    readings = [
        make_reading(sample_idx, subject=f"s{subject:02d}")
        for subject in range(10)
        for sample_idx in range(200)
    ]
    unpartitioned_study = write_study(
        tmp_path / "plain", phone_accel=readings, phone_gyro=readings
    )
    partitioned_study = tmp_path / "by subject"
    for table in (ACCEL_TABLE, GYRO_TABLE):
        read_table(spark, unpartitioned_study, table).write.partitionBy(
            "subject"
        ).parquet(table_path(partitioned_study, table))
    split_df = datasets.train_test_split(spark, str(partitioned_study))
    assert_same_rows(split_df, datasets.train_test_split(spark, unpartitioned_study))
    assert (
        split_df.filter("side = 'train'")
        .groupBy("subject")
        .count()
        .select("count")
        .distinct()
        .count()
        > 3
    )


def test_split_depends_on_seed_but_not_physical_plan(spark, small_study):
    baseline = datasets.train_test_split(spark, small_study).collect()
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    no_broadcast_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        datasets.train_test_split(no_broadcast_session, small_study), baseline
    )
    assert to_multiset(
        datasets.train_test_split(spark, small_study, seed=1).collect()
    ) != to_multiset(baseline)


def test_split_is_independent_of_sampling(spark):
    sampled_df = spark.range(50_000).filter(sampling.in_sample("id", fraction=0.1))
    assert is_near_expected_fraction(
        sampled_df.filter(sampling.random_split_column("id") == "train").count(),
        sampled_df.count(),
        0.7,
    )


def test_random_folds_are_balanced(spark):
    fold_sizes = dict(
        spark.range(20_000).groupBy(sampling.random_fold("id")).count().collect()
    )
    assert sorted(fold_sizes) == list(range(10))
    assert all(
        is_near_expected_fraction(size, 20_000, 0.1) for size in fold_sizes.values()
    )


def test_out_of_range_fraction_is_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.in_sample("id", fraction=1.5)
