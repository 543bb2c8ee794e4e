"""Represent a random forest, whether fitted here or imported, as a node table."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorfuse.functions.values import array_sum
from sensorfuse.operators.labels import (
    lookup_class_name,
    collect_classes,
    class_names_array,
)
from sensorfuse.operators.tree_walks import (
    BROADCAST_BYTES,
    BroadcastWalker,
    GroupWalker,
    select_walker,
)
from sensorfuse.schema import FEATURES, require_columns
from sensorfuse.sources.folders import Location
from sensorfuse.sources.scratch import create_local_df

NODE_COLUMNS = (
    "node_id",
    "tree_id",
    "node_depth",
    "feature",
    "threshold",
    "left_id",
    "right_id",
    "leaf_class",
)


def argmax_class_index(votes: Column) -> Column:
    """Return the class index with the most votes, taking the first on ties; null if there are no votes."""
    max_votes = F.array_max(votes)
    return F.when(max_votes > 0, F.array_position(votes, max_votes) - 1).cast("double")


def predict_from_votes(
    df: DataFrame, votes_column: str, class_names: Sequence[str]
) -> DataFrame:
    """Replace ``votes_column`` with ``probability``, the class index ``prediction`` and ``predicted_label``."""
    total_votes = F.col("_total")
    return (
        df.withColumn("_total", array_sum(F.col(votes_column)))
        .withColumn(
            "probability",
            F.when(
                total_votes > 0,
                F.transform(votes_column, lambda vote: vote / total_votes),
            ),
        )
        .withColumn("prediction", argmax_class_index(F.col("probability")))
        .withColumn(
            "predicted_label", lookup_class_name(F.col("prediction"), class_names)
        )
        .drop(votes_column, "_total")
    )


def rank_features(splits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``Forest.importances`` from rows with ``tree_id``, ``feature`` and ``impurity_decrease``."""
    tree_importances = (
        splits.filter(F.col("impurity_decrease") > 0)
        .groupBy("tree_id", "feature")
        .agg(F.sum("impurity_decrease").alias("decrease"))
        .withColumn(
            "share",
            F.col("decrease") / F.sum("decrease").over(Window.partitionBy("tree_id")),
        )
    )
    importance_sums = dict(
        tree_importances.groupBy("feature").agg(F.sum("share")).collect()
    )
    n_trees = sum(importance_sums.values()) or 1.0
    ranked = sorted(
        features,
        key=lambda feature: (-importance_sums.get(feature, 0.0) / n_trees, feature),
    )
    return create_local_df(
        splits.sparkSession,
        (
            (feature, importance_sums.get(feature, 0.0) / n_trees, rank)
            for rank, feature in enumerate(ranked, 1)
        ),
        "feature string, importance double, place int",
    )


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with its class vocabulary and feature order.

    ``nodes`` has ``NODE_COLUMNS``, ``is_root`` and ``class_shares``: the fraction of its tree's vote that a
    node assigns to each of ``class_names``. A fitted forest also has each split's ``impurity_decrease``.
    Scoring uses ``is_root`` rather than node depths, which take two sorts to compute for a fitted forest.
    ``fit`` holds training metadata: ``settings``, ``fitted_rows`` and the learners used for its ``groves``.
    """

    nodes: DataFrame
    class_names: tuple[str, ...]
    features: tuple[str, ...] = FEATURES
    fit: dict = field(default_factory=dict)
    broadcast_bytes: int = BROADCAST_BYTES

    @classmethod
    def from_nodes(
        cls, nodes: DataFrame, features: tuple[str, ...] = FEATURES
    ) -> Forest:
        """Build a hard-voting forest from a node table; ties go to the class name that sorts first."""
        require_columns(nodes, NODE_COLUMNS, "the node table")
        class_rows = collect_classes(nodes.select("leaf_class").dropna().distinct())
        class_names = tuple(sorted(row.leaf_class for row in class_rows))
        one_hot_vote = F.transform(
            class_names_array(class_names),
            lambda name: name.eqNullSafe(F.col("leaf_class")).cast("double"),
        )
        is_root = (F.col("node_depth") == 0).alias("is_root")
        return cls(
            nodes.select(*NODE_COLUMNS, is_root, one_hot_vote.alias("class_shares")),
            class_names,
            features,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        model_dir = Location(spark, path)
        metadata = json.loads((model_dir / "forest.json").read_text())
        nodes = spark.read.parquet((model_dir / "nodes").path)
        return cls(
            nodes,
            tuple(metadata["class_names"]),
            tuple(metadata["features"]),
            metadata.get("fit", {}),
        )

    def save(self, path: str) -> None:
        """Write the forest to a new directory. Metadata is written last, so a partial save cannot be loaded."""
        model_dir = Location(self.nodes.sparkSession, path)
        self.nodes.write.parquet((model_dir / "nodes").path)
        metadata = {
            "class_names": self.class_names,
            "features": self.features,
            "fit": self.fit,
        }
        (model_dir / "forest.json").write_text(json.dumps(metadata))

    @cached_property
    def _walker(self) -> BroadcastWalker | GroupWalker:
        return select_walker(
            self.nodes,
            self.features,
            len(self.class_names),
            self.broadcast_bytes,
            bool(self.fit),
        )

    @contextmanager
    def on_executors(self) -> Iterator[Forest]:
        """Yield a copy of this forest and release its broadcast on exit. Run any actions on it inside the block."""
        forest = replace(self)
        with closing(forest._walker):
            yield forest

    def with_votes(self, df: DataFrame, votes_column: str = "class_votes") -> DataFrame:
        """Add an array column with the votes for each of ``class_names``."""
        return self._walker.with_votes(df, votes_column)

    def at_leaves(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and tree in which it reaches a leaf, adding that leaf's ``node_id``."""
        return self._walker.at_leaves(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the class index ``prediction`` and ``predicted_label``; null for rows with no votes."""
        return predict_from_votes(
            self.with_votes(df, "_votes"), "_votes", self.class_names
        )

    def importances(self) -> DataFrame:
        """Return each ``feature``'s fraction of a tree's impurity decrease, averaged over the trees that split."""
        return rank_features(self.nodes, self.features)
