"""Test random forest training, persistence and tree traversal."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sensorfuse.operators import fusion, learning, voting
from sensorfuse.operators.forest import Forest
from sensorfuse.operators.labels import learn_class_names
from sensorfuse.operators.training import count_correct_predictions
from sensorfuse.operators.tree_walks import BroadcastWalker, GroupWalker
from sensorfuse.plans import scoring_sql
from sensorfuse.plans.scoring import read_stored_forest
from sensorfuse.schema import FEATURES, READING_KEY
from sensorfuse.settings import ForestSettings
from sensorfuse.sources.scratch import materialize, create_local_df
from sensorfuse.sources.tables import read_sensors
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import INF, NAN, make_separable_readings, write_study

SMALL_FOREST_SETTINGS = ForestSettings(max_depth=5, num_trees=6, max_bins=12)


def load_examples(spark, study):
    return materialize(
        fusion.fuse_examples(*read_sensors(spark, study)).select(
            "sample_idx", *FEATURES, "activity"
        )
    )


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    return load_examples(
        spark,
        write_study(
            tmp_path_factory.mktemp("separable"), **make_separable_readings(900)
        ),
    )


@pytest.fixture(scope="module")
def forest(examples):
    return learning.fit_forest(
        examples, learn_class_names(examples), SMALL_FOREST_SETTINGS
    )


def assert_valid_forest(forest, settings):
    nodes = {node.node_id: node for node in forest.nodes.collect()}
    internal_nodes = [node for node in nodes.values() if node.leaf_class is None]
    assert sorted(
        node.tree_id for node in nodes.values() if node.node_depth == 0
    ) == list(range(settings.num_trees))
    assert all(node.is_root == (node.node_depth == 0) for node in nodes.values())
    parent_counts = Counter(
        child for node in internal_nodes for child in (node.left_id, node.right_id)
    )
    assert parent_counts == Counter(
        node_id for node_id, node in nodes.items() if node.node_depth > 0
    )
    for node in internal_nodes:
        for child in (nodes[node.left_id], nodes[node.right_id]):
            assert (child.tree_id, child.node_depth) == (
                node.tree_id,
                node.node_depth + 1,
            )
    assert max(node.node_depth for node in nodes.values()) <= settings.max_depth
    for feature in forest.features:
        assert (
            len({node.threshold for node in internal_nodes if node.feature == feature})
            < settings.max_bins
        )


def test_forest_is_valid_and_accurate_on_holdout_data(spark, forest, tmp_path):
    assert_valid_forest(forest, SMALL_FOREST_SETTINGS)
    holdout_df = load_examples(
        spark, write_study(tmp_path, **make_separable_readings(400, seed=1))
    )
    assert count_correct_predictions(forest, holdout_df) > 0.95 * 400


def test_subforests_share_bins_and_have_distinct_trees(examples, monkeypatch):
    monkeypatch.setattr(learning, "SHALLOW_GROVE_TREES", 2)
    monkeypatch.setattr(learning, "ROWS_PER_TASK", 500)
    forest = learning.fit_forest(
        examples,
        learn_class_names(examples),
        replace(SMALL_FOREST_SETTINGS, num_trees=7),
    )
    assert_valid_forest(forest, replace(SMALL_FOREST_SETTINGS, num_trees=7))
    tree_gains_df = forest.nodes.groupBy("tree_id").agg(
        F.sum("impurity_decrease").alias("decrease")
    )
    assert tree_gains_df.select("decrease").distinct().count() == 7


def test_node_table_matches_mllib_probabilities_and_importances(
    spark, awkward_study, monkeypatch
):
    recorded_fits = []
    original_fit = learning.RandomForestClassifier.fit

    def record_fit(estimator, train_df):
        recorded_fits.append((original_fit(estimator, train_df), train_df))
        return recorded_fits[-1][0]

    monkeypatch.setattr(learning.RandomForestClassifier, "fit", record_fit)
    examples = load_examples(spark, awkward_study)
    assert examples.filter(F.col("x_a") == INF).count() > 0
    forest = learning.fit_forest(
        examples, learn_class_names(examples), SMALL_FOREST_SETTINGS
    )
    ((model, train_df),) = recorded_fits
    assert_same_rows(
        forest.predict(examples).select("probability"),
        model.transform(train_df).select(vector_to_array("probability")),
    )
    importances = {
        row.feature: row.importance for row in forest.importances().collect()
    }
    assert [importances[name] for name in FEATURES] == pytest.approx(
        model.featureImportances.toArray().tolist()
    )


def test_fit_is_deterministic_across_cluster_sizes(examples, forest, monkeypatch):
    monkeypatch.setattr(learning, "ROWS_PER_TASK", 400)
    settings = ForestSettings(num_trees=7)
    forests = []
    for cores in (1, 4):
        monkeypatch.setattr(learning, "usable_cores", lambda spark: cores)
        forests.append(
            learning.fit_forest(
                materialize(examples.repartition(cores)), forest.class_names, settings
            )
        )
    assert_same_rows(forests[0].nodes, forests[1].nodes)


def make_random_examples(spark, n_rows: int):
    feature_cols = (
        F.hash("id", F.lit(name)).cast("double").alias(name) for name in FEATURES
    )
    return spark.range(n_rows).select(
        *feature_cols,
        F.when(F.hash("id") > 0, "walk").otherwise("sit").alias("activity"),
    )


def test_subforest_params_depend_only_on_settings(spark):
    settings = ForestSettings(max_depth=13, num_trees=6, max_bins=2)
    tiny_fit, small_fit, larger_fit = (
        learning.fit_trained_forest(
            make_random_examples(spark, n), ["sit", "walk"], settings
        )
        for n in (5, 2_000, 2_001)
    )
    assert (
        tiny_fit.fit["groves"] == small_fit.fit["groves"] == larger_fit.fit["groves"]
        and len(tiny_fit.models) == 2
    )


def test_bins_use_exact_quantiles_unless_max_bin_rows_is_set(spark):
    df = spark.range(120_000).select(F.col("id").cast("double").alias("x_a"))
    settings = ForestSettings(max_bins=4)
    exact_bins, sampled_bins = (
        learning.Bins.of(df, [], ["x_a"], replace(settings, max_bin_rows=n))
        for n in (None, 2_000)
    )
    assert sampled_bins.cuts != exact_bins.cuts == [[29_999, 59_999, 89_999]]
    assert sampled_bins.cuts[0] == pytest.approx(exact_bins.cuts[0], abs=5_000)


def test_newly_trained_forest_scores_in_jvm_and_matches_node_table(
    examples, forest, monkeypatch
):
    monkeypatch.setattr(learning, "SHALLOW_GROVE_TREES", 4)
    trained_forest = learning.fit_trained_forest(
        examples, forest.class_names, SMALL_FOREST_SETTINGS
    )
    jvm_predictions_df = trained_forest.predict(examples)
    assert (
        "Python"
        not in jvm_predictions_df._jdf.queryExecution().executedPlan().toString()
        and "table" not in vars(trained_forest)
    )
    monkeypatch.setattr(learning, "MOST_NODES_PER_TASK", 1)
    table_predictions_df = trained_forest.predict(examples)
    assert (
        jvm_predictions_df.columns == table_predictions_df.columns
        and "table" in vars(trained_forest)
    )
    assert_same_rows(jvm_predictions_df, table_predictions_df)


def test_large_fit_applies_no_leaf_limit(spark):
    forest = learning.fit_forest(
        make_random_examples(spark, 140_000),
        ["sit", "walk"],
        ForestSettings(num_trees=1, max_depth=3),
    )
    (fit_params,), default_params = (
        forest.fit["groves"],
        learning.RandomForestClassifier().extractParamMap(),
    )
    overridden_params = {
        param.name
        for param, value in default_params.items()
        if fit_params[param.name] != value
    }
    assert overridden_params == {
        "numTrees",
        "maxDepth",
        "maxBins",
        "featureSubsetStrategy",
        "seed",
    }
    assert forest.fit["fitted_rows"] == 140_000


def test_fit_downsamples_to_max_fit_rows_and_reports_row_count(examples, forest):
    with_duplicates_df = examples.union(
        materialize(examples.limit(1))
        .withColumn("n", F.explode(F.array_repeat(F.lit(0), 900)))
        .drop("n")
    )
    sampled_forest = learning.fit_forest(
        with_duplicates_df,
        forest.class_names,
        replace(SMALL_FOREST_SETTINGS, max_fit_rows=600),
    )
    assert (
        sampled_forest.fit["fitted_rows"] == pytest.approx(600, abs=60)
        and count_correct_predictions(sampled_forest, examples) > 0.9 * 900
    )


def test_save_and_load_preserves_predictions(spark, examples, forest, tmp_path):
    forest.save(str(tmp_path / "forest"))
    loaded = Forest.load(spark, str(tmp_path / "forest"))
    assert (loaded.class_names, loaded.features, loaded.fit) == (
        forest.class_names,
        forest.features,
        forest.fit,
    )
    assert_same_rows(loaded.predict(examples), forest.predict(examples))


def test_tree_group_votes_match_full_forest(examples, forest):
    grouped_forest = replace(forest, broadcast_bytes=forest.nodes.count() * 40)
    assert isinstance(grouped_forest._walker, GroupWalker)
    assert_same_rows(grouped_forest.with_votes(examples), forest.with_votes(examples))


def test_broadcast_is_destroyed_on_context_exit(examples, forest):
    with forest.on_executors() as broadcast_forest:
        assert broadcast_forest.predict(examples).count() == 900
    assert not broadcast_forest._walker._arrays._jbroadcast.isValid()
    assert count_correct_predictions(forest, examples) > 0


def test_fit_handles_single_class_single_row_and_empty_input(examples):
    walking_df = examples.filter("activity = 'walk'")
    for train_df in (walking_df, materialize(walking_df.limit(1))):
        forest = learning.fit_forest(train_df, ["walk"], SMALL_FOREST_SETTINGS)
        predictions_df = (
            forest.predict(examples).select("probability", "predicted_label").distinct()
        )
        assert_same_rows(predictions_df, [([1.0], "walk")])
    assert [row.importance for row in forest.importances().collect()] == [0.0] * 6
    empty_forest = learning.fit_forest(
        examples.limit(0), ["walk"], SMALL_FOREST_SETTINGS
    )
    assert_same_rows(
        empty_forest.predict(examples)
        .select("probability", "predicted_label")
        .distinct(),
        [(None, None)],
    )


def test_forest_over_broadcast_limit_is_traversed_in_tree_groups(
    spark, awkward_study, monkeypatch
):
    monkeypatch.setattr("sensorfuse.operators.tree_walks._FIRST_CIRCLE_CHECK", 1)
    broadcast_forest = read_stored_forest(spark, awkward_study)
    grouped_forest = replace(broadcast_forest, broadcast_bytes=100)
    assert isinstance(broadcast_forest._walker, BroadcastWalker) and isinstance(
        grouped_forest._walker, GroupWalker
    )
    accel, gyro = read_sensors(spark, awkward_study)
    pairs_df = fusion.scorable_pairs(accel, gyro).select(*READING_KEY, *FEATURES)
    assert_matches_sql(
        voting.majority_vote(pairs_df, grouped_forest),
        awkward_study,
        scoring_sql.STORED_FOREST_SCORING,
    )
    audit_df = voting.audit_leaves(fusion.fuse_examples(accel, gyro), grouped_forest)
    assert_matches_sql(audit_df, awkward_study, scoring_sql.STORED_FOREST_LEAF_AUDIT)


def test_deep_tree_is_not_treated_as_cycle_and_missing_values_get_no_vote(spark):
    internal_nodes = [
        (depth, 1, depth, "x_a", float(depth), 200, depth + 1, None)
        for depth in range(100)
    ]
    leaves = [
        (100, 1, 100, None, None, None, None, "far"),
        (200, 1, 1, None, None, None, None, "near"),
    ]
    nodes_df = create_local_df(
        spark,
        internal_nodes + leaves,
        "node_id bigint, tree_id bigint, node_depth int, feature string, threshold double, left_id bigint, "
        "right_id bigint, leaf_class string",
    )
    input_df = create_local_df(
        spark, zip([99.0, np.nextafter(99, 100), NAN, None]), "x_a double"
    )
    votes = voting.majority_vote(
        input_df, Forest.from_nodes(nodes_df, ("x_a",))
    ).collect()
    assert [row.predicted_label for row in votes] == ["near", "far", None, None]


def test_class_probabilities_are_broadcast_only_for_leaves(forest):
    with forest.on_executors() as broadcast_forest:
        leaf_probabilities = broadcast_forest._walker._arrays.value["shares"]
    assert (
        len(leaf_probabilities)
        == forest.nodes.filter("leaf_class is not null").count() + 1
    )
