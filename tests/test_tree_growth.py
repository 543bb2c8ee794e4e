"""Tests for distributed random forest training on the executors. All test data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorfuse.operators import learning, tree_growth
from sensorfuse.operators.quantiles import exact_quantiles
from sensorfuse.operators.training import count_correct_predictions
from sensorfuse.schema import FEATURES
from sensorfuse.settings import ForestSettings
from sensorfuse.sources.scratch import materialize, create_local_df
from tests.comparing import assert_same_rows
from tests.made_up import INF
from tests.test_forest import assert_valid_forest

CLASSES = ["sit", "walk", "bike"]
SETTINGS = ForestSettings(num_trees=3, max_bins=12)


def make_noisy_examples(spark, n_rows=1_500):
    """Generate examples labelled by two features, with label noise, infinite values and one heavily duplicated row."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n_rows, len(FEATURES)))
    points[:5, 0], points[5:10, 4], points[-200:] = INF, -INF, points[-1]
    labels = np.where(
        rng.random(n_rows) < 0.1,
        0,
        (points[:, 0] > 0).astype(int) + (points[:, 4] > 0.5),
    )
    rows = (
        (*point, CLASSES[labels[i]], i % 3) for i, point in enumerate(points.tolist())
    )
    schema = ", ".join(
        [*(f"{name} double" for name in FEATURES), "activity string", "fold int"]
    )
    return materialize(create_local_df(spark, rows, schema))


def forbid_driver_training(monkeypatch):
    monkeypatch.setattr(learning, "MOST_MLLIB_WORK", 0)
    monkeypatch.setattr(
        learning.SubForest,
        "fit",
        lambda *_: pytest.fail("the forest was grown in the submitting process"),
    )


@pytest.fixture(scope="module")
def examples(spark):
    return make_noisy_examples(spark)


def test_large_deep_forest_trains_on_executors_using_all_rows(spark, monkeypatch):
    monkeypatch.setattr(
        learning.SubForest,
        "fit",
        lambda *_: pytest.fail("the forest was grown in the submitting process"),
    )
    activity = F.when(F.col("id") % 2 == 0, "sit").otherwise("walk").alias("activity")
    train_df = spark.range(1_100_000).select(
        (F.col("id") % 2).cast("double").alias("x_a"), activity
    )
    forest = learning.fit_forest(
        train_df, CLASSES, ForestSettings(num_trees=2), ["x_a"]
    )
    assert forest.fit["fitted_rows"] == 1_100_000
    assert (
        forest.nodes.count() == 6
        and count_correct_predictions(forest, train_df.limit(100)) == 100
    )


def test_exact_quantiles_match_sort_based_quantiles_excluding_holdout_fold(examples):
    quantile_specs = [(-1, 70), (0, 2), (2, 17)]
    for (fold, n_bins), quantiles in zip(
        quantile_specs,
        exact_quantiles(examples, FEATURES, quantile_specs, 1_500),
        strict=True,
    ):
        expected = learning.Bins.of(
            examples.filter(F.col("fold") != fold),
            [],
            FEATURES,
            ForestSettings(max_bins=n_bins),
        )
        assert learning.Bins.at([], FEATURES, quantiles) == expected


def test_trees_are_identical_whether_subtree_tasks_start_at_or_below_root(
    examples, monkeypatch
):
    forbid_driver_training(monkeypatch)
    monkeypatch.setattr(tree_growth, "BLOCK_ROWS", 400)
    baseline_forest = learning.fit_forest(examples, CLASSES, SETTINGS)
    assert_valid_forest(baseline_forest, SETTINGS)
    assert count_correct_predictions(baseline_forest, examples) > 0.9 * 1_500
    assert {
        row.feature
        for row in baseline_forest.importances().filter("place <= 2").collect()
    } == {"x_a", "y_g"}
    monkeypatch.setattr(tree_growth, "TASK_CELLS", 600)
    assert_same_rows(
        learning.fit_forest(examples.repartition(3), CLASSES, SETTINGS).nodes,
        baseline_forest.nodes,
    )


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_each_split_maximizes_weighted_impurity_decrease(impurity):
    rng = np.random.default_rng(1)
    view = tree_growth.BinnedView([[0.0, 1.0, 2.0, 3.0]] * 3, 300)
    samples = np.zeros(300, view.cell_type)
    spec = tree_growth.ForestSpec(0, 3, impurity, 6, 1, 3, 1)
    samples["bins"], samples["label"] = rng.integers(5, size=(300, 3)), rng.integers(
        3, size=300
    )
    samples["weight"] = rng.integers(1, 4, size=300)
    nodes = np.frombuffer(
        tree_growth._grow_subtree(samples, 1, view, spec, 0), spec.node_type
    )

    def weighted_impurity(subset):
        counts = np.bincount(subset["label"], subset["weight"], 3)
        probs = counts[counts > 0] / max(counts.sum(), 1)
        return counts.sum() * (
            1 - probs @ probs if impurity == "gini" else -probs @ np.log2(probs)
        )

    samples_by_node = {1: samples}
    for node in np.sort(nodes, order="id"):
        subset = samples_by_node.pop(int(node["id"]))
        assert (
            node["counts"].tolist()
            == np.bincount(subset["label"], subset["weight"], 3).tolist()
        )
        left_masks = {
            (feature, split_bin): subset["bins"][:, feature] <= split_bin
            for feature in range(3)
            for split_bin in range(4)
        }
        gains = {
            split: weighted_impurity(subset)
            - weighted_impurity(subset[mask])
            - weighted_impurity(subset[~mask])
            for split, mask in left_masks.items()
        }
        if node["feature"] < 0:
            assert node["id"] >= 2**6 or max(gains.values()) < 1e-9
            continue
        split = node["feature"], node["bin"]
        assert [node["decrease"], gains[split]] == pytest.approx(
            [max(gains.values())] * 2
        )
        samples_by_node |= {
            2 * int(node["id"]): subset[left_masks[split]],
            2 * int(node["id"]) + 1: subset[~left_masks[split]],
        }
    assert not samples_by_node


def test_scoring_in_tree_batches_removes_intermediate_results(examples, monkeypatch):
    forbid_driver_training(monkeypatch)
    forest = learning.fit_forest(examples, CLASSES, SETTINGS)
    removed_dirs = []
    monkeypatch.setattr(
        "sensorfuse.sources.folders.OwnFolder.remove",
        lambda directory: removed_dirs.append(directory),
    )
    assert_same_rows(
        replace(forest, broadcast_bytes=100).predict(examples), forest.predict(examples)
    )
    assert len(removed_dirs) == SETTINGS.num_trees - 1


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
@pytest.mark.parametrize(
    ("n_features", "n_bins", "heaviest"),
    [(6, 17, 3), (8, 127, 2**31), (9, 5, 3), (2, 128, 3)],
)
def test_histogram_subtraction_builds_same_tree_as_direct_counting(
    monkeypatch, impurity, n_features, n_bins, heaviest
):
    rng = np.random.default_rng(2)
    view = tree_growth.BinnedView([list(range(n_bins - 1))] * n_features, 20_000)
    samples = np.zeros(20_000, view.cell_type)
    spec = tree_growth.ForestSpec(0, 3, impurity, 12, 1, 2, 1)
    samples["bins"] = rng.integers(n_bins, size=(20_000, n_features))
    samples["label"] = (samples["bins"][:, -1] > n_bins // 3) + (
        rng.random(20_000) < samples["bins"][:, 0] / n_bins
    ) * 1
    samples["weight"] = rng.integers(1, heaviest, size=20_000)
    tree_with_subtraction = tree_growth._grow_subtree(samples, 1, view, spec, 0)
    monkeypatch.setattr(tree_growth, "_KEPT_COUNTS_PER_CELL", 0)
    assert tree_with_subtraction == tree_growth._grow_subtree(samples, 1, view, spec, 0)
