"""Test small-batch prediction, which sends the rows to the trees of a large forest. All data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sensorfuse.operators import learning, tree_growth
from sensorfuse.settings import ForestSettings
from tests.comparing import assert_same_rows
from tests.made_up import NAN
from tests.test_tree_growth import CLASSES, make_noisy_examples

DEEP_FOREST_SETTINGS = ForestSettings(num_trees=5, max_bins=12)


@pytest.mark.parametrize("depth", [0, 30])
def test_small_batch_predictions_match_node_table(spark, monkeypatch, depth):
    monkeypatch.setattr(tree_growth, "TASK_CELLS", 800)
    examples = make_noisy_examples(spark)
    trained_forest = learning.fit_trained_forest(
        examples,
        CLASSES,
        replace(DEEP_FOREST_SETTINGS, max_depth=depth),
        on_executors=True,
    )
    with_nan_df = examples.union(
        examples.filter("fold = 0").withColumn("x_a", F.lit(NAN))
    )
    for input_df in (with_nan_df, with_nan_df.limit(0)):
        assert_same_rows(
            trained_forest.predict_few(input_df), trained_forest.table.predict(input_df)
        )
