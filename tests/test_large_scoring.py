"""Test scoring with forests too large to broadcast in a few passes. All data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sensorfuse.operators import learning, tree_walks
from sensorfuse.schema import FEATURES
from sensorfuse.settings import ForestSettings
from tests.comparing import assert_same_rows
from tests.made_up import NAN
from tests.test_tree_growth import CLASSES, make_noisy_examples


def forbid_broadcasts(monkeypatch):
    def fail_on_broadcast(*_):
        pytest.fail("trees passed through the submitting process")

    monkeypatch.setattr(tree_walks.BroadcastWalker, "__init__", fail_on_broadcast)


@pytest.fixture(scope="module")
def examples(spark):
    return make_noisy_examples(spark)


@pytest.fixture(scope="module")
def forest(examples):
    return learning.fit_trained_forest(
        examples, CLASSES, ForestSettings(num_trees=6, max_bins=12), on_executors=True
    ).table


def test_region_votes_match_full_forest_without_broadcast(
    examples, forest, monkeypatch
):
    fold_df = examples.filter("fold = 0")
    with_missing_df = examples.union(fold_df.withColumn("x_a", F.lit(NAN))).union(
        fold_df.withColumn("y_g", F.lit(None).cast("double"))
    )
    all_nan_df = with_missing_df.select(
        *(F.lit(NAN).alias(name) for name in FEATURES)
    ).limit(2)
    input_dfs = (
        with_missing_df,
        with_missing_df.orderBy(*with_missing_df.columns).limit(1),
        with_missing_df.limit(0),
        all_nan_df,
    )
    expected_dfs = [forest.with_votes(input_df) for input_df in input_dfs]
    forbid_broadcasts(monkeypatch)
    monkeypatch.setattr(tree_walks, "REGION_ROWS", 170)
    for input_df, expected_df in zip(input_dfs, expected_dfs):
        assert_same_rows(
            replace(forest, broadcast_bytes=100).with_votes(input_df), expected_df
        )


def test_duplicate_feature_vectors_are_distributed_across_partitions(
    spark, forest, monkeypatch
):
    monkeypatch.setattr(tree_walks, "REGION_ROWS", 100)
    duplicates_df = spark.range(1_000).select(
        "id", *(F.lit(0.5).alias(name) for name in FEATURES)
    )
    scored_df = (
        replace(forest, broadcast_bytes=100)
        .with_votes(duplicates_df)
        .select("id", F.spark_partition_id().alias("task"))
    )
    row_ids, partition_ids = zip(*scored_df.collect())
    assert (
        sorted(row_ids) == list(range(1_000))
        and max(map(partition_ids.count, set(partition_ids))) <= 400
    )
