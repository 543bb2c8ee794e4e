"""Test using large forests directly in the packed format produced by training. All data is synthetic."""

import gzip
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorfuse.operators import learning, quantiles, tree_growth, tree_walks
from sensorfuse.operators.forest import Forest
from sensorfuse.settings import ForestSettings
from sensorfuse.sources.folders import Location
from tests.comparing import assert_same_rows
from tests.event_log import events_logged, read_task_metrics
from tests.made_up import make_reading, make_separable_readings, write_study
from tests.test_tree_growth import CLASSES, make_noisy_examples, forbid_driver_training

DEEP_FOREST_SETTINGS = ForestSettings(num_trees=5, max_bins=12)


@pytest.fixture
def tables(tmp_path, monkeypatch):
    forbid_driver_training(monkeypatch)
    readings = make_separable_readings(600)
    readings["phone_accel"].append(make_reading(-2, "null", x=6.0, y=0.0, z=0.0))
    readings["phone_gyro"].append(make_reading(-2, None, x=0.0, y=6.0, z=0.0))
    return write_study(tmp_path, **readings)


@pytest.fixture
def no_node_table(monkeypatch):
    monkeypatch.setattr(
        tree_growth,
        "node_table",
        lambda *_: pytest.fail("the trees were unpacked to a row per node"),
    )


@pytest.fixture
def huge_trees(monkeypatch):
    monkeypatch.setattr(tree_walks, "_BYTES_PER_NODE", 2**40)


@pytest.fixture(scope="module")
def examples(spark):
    return make_noisy_examples(spark)


@pytest.fixture(scope="module")
def grown(examples):
    """Train a forest whose trees are each stored in multiple parts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tree_growth, "TASK_CELLS", 800)
        return learning.fit_trained_forest(
            examples, CLASSES, DEEP_FOREST_SETTINGS, on_executors=True
        )


def test_packed_forest_importances_match_node_table(grown):
    assert grown.packed.trees.count() > DEEP_FOREST_SETTINGS.num_trees
    actual, expected = (
        dict(forest.importances().drop("place").collect())
        for forest in (grown, grown.table)
    )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_packed_forest_is_saved_as_node_table(spark, grown, tmp_path):
    grown.save(str(tmp_path / "forest"))
    loaded = Forest.load(spark, str(tmp_path / "forest"))
    expected = grown.table
    assert (loaded.class_names, loaded.features, loaded.fit) == (
        expected.class_names,
        expected.features,
        expected.fit,
    )
    assert_same_rows(loaded.nodes, expected.nodes)


def test_reloaded_forest_does_not_shuffle_individual_nodes(
    spark, examples, grown, tmp_path
):
    grown.table.save(str(tmp_path / "forest"))
    loaded = Forest.load(spark, str(tmp_path / "forest"))
    input_df = examples.orderBy(*examples.columns).limit(20)
    scored_df = replace(loaded, broadcast_bytes=100).with_votes(input_df)
    (tmp_path / "events").mkdir()
    with events_logged(
        event_log_dir := Location(spark, str(tmp_path / "events")), "voting"
    ):
        actual = scored_df.collect()
    assert (
        read_task_metrics(event_log_dir).most_rows_shuffled_to_a_task
        < loaded.nodes.count() / DEEP_FOREST_SETTINGS.num_trees / 4
    )
    assert_same_rows(actual, loaded.with_votes(input_df))


@pytest.mark.parametrize("depth", [0, 30])
def test_packed_forest_predictions_match_node_table(examples, grown, depth, request):
    if not depth:
        grown = learning.fit_trained_forest(
            examples,
            CLASSES,
            replace(DEEP_FOREST_SETTINGS, max_depth=0),
            on_executors=True,
        )
    expected = grown.table.predict(examples).collect()
    for fixture_name in ("huge_trees", "no_node_table"):
        request.getfixturevalue(fixture_name)
    assert_same_rows(replace(grown).predict(examples), expected)


def test_quantile_task_emits_counts_per_range_instead_of_per_value(monkeypatch):
    monkeypatch.setattr(quantiles, "_COUNTED_ROWS", 600)
    batches = pa.table(
        {"x": np.arange(1_000.0), "fold": np.arange(1_000) % 2}
    ).to_batches(100)
    counts = pa.Table.from_batches(
        quantiles._count_keys(iter(batches), [np.array([99.0])], None)
    )
    assert list(zip(*counts.drop_columns("feature").to_pydict().values())) == [
        (0, 0.0, 50),
        (0, 1.0, 250),
        (1, 0.0, 50),
        (1, 1.0, 250),
        (0, 1.0, 200),
        (1, 1.0, 200),
    ]


def test_forests_differing_only_in_impurity_share_bootstrap_samples(
    spark, examples, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)

    def bagged_spy(*args, original_bagged=tree_growth._bagged):
        call_count.add(1)
        return original_bagged(*args)

    monkeypatch.setattr(tree_growth, "_bagged", bagged_spy)
    views = [tree_growth.BinnedView([[-1.0, 0.0, 1.0]] * 2, 1_500)]
    train_df = examples.withColumn("label", (F.col("activity") == "sit").cast("int"))
    blocks = tree_growth.build_binned_blocks(train_df, ["x_a", "y_g"], views)
    specs = [
        tree_growth.ForestSpec(0, 2, impurity, 4, 3, 1, 7)
        for impurity in ("gini", "entropy")
    ]
    batched_trees = tree_growth.grow_trees(blocks, views, specs).collect()
    assert call_count.value == 3
    standalone_trees = tree_growth.grow_trees(blocks, views, specs[1:]).collect()
    assert sorted(row[1:] for row in batched_trees if row.forest == 1) == sorted(
        row[1:] for row in standalone_trees
    )
