"""Train random forests, score with them, and export them as node tables.

MLlib keeps the forest in driver memory during training, at about six nodes per row with the default settings, so it is
used only for small fits. Larger forests are trained on the executors by ``tree_growth``.

MLlib sends one histogram per tree node from every partition, so for deep trees the per-partition overhead outweighs the
cost of the rows. The data is therefore kept in a few large partitions. To use the remaining cores, the forest is split
into subforests that are fitted concurrently on the same bins.

Subforests and seeds depend only on the settings; bins and partitions depend only on the settings and the row values.
Cluster size affects only how many subforests are fitted concurrently, so the same data and seed produce the same forest
on any cluster.
"""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorfuse.concurrency import run_concurrently, usable_cores
from sensorfuse.functions.draws import hash_uniform
from sensorfuse.functions.values import array_sum, nested_literal
from sensorfuse.operators import tree_growth
from sensorfuse.operators.forest import Forest, predict_from_votes, rank_features
from sensorfuse.operators.labels import (
    class_index,
    lookup_class_name,
    class_names_array,
)
from sensorfuse.operators.quantiles import exact_quantiles, quantile_positions
from sensorfuse.operators.tree_walks import (
    PackedTrees,
    max_broadcast_nodes,
    with_small_batch_votes,
    with_region_votes,
)
from sensorfuse.schema import FEATURES
from sensorfuse.settings import ForestSettings
from sensorfuse.sources.scratch import (
    cached,
    materialize,
    scratch_folder,
    create_local_df,
)

ROWS_PER_TASK = 200_000

# Trees deeper than this occupy a core for a long time, so they are trained in small subforests. Each subforest launches
# its own jobs, so shallow trees are trained in large ones.
SHALLOW_DEPTH = 12
DEEP_GROVE_TREES, SHALLOW_GROVE_TREES = 5, 50

# Limits for training with MLlib: rows times trees for deep trees, and rows for shallow ones.
MOST_MLLIB_WORK = 1_000_000
MAX_MLLIB_ROWS = 2_000_000

# Each running fit uses a thread and memory on the driver, regardless of cluster size.
MAX_CONCURRENT_FITS = 40

# Each scoring task deserializes its own copy of the MLlib trees. Larger forests are scored from the node table instead,
# which needs only one compact copy per worker.
MOST_NODES_PER_TASK = 1_000_000

# Approximate cut points have a relative rank error of at most 1 / CUT_POINT_ACCURACY.
CUT_POINT_ACCURACY = 5_000

_NODE_SCHEMA = (
    "node_id bigint, tree_id bigint, node_depth int, feature string, threshold double, left_id bigint, "
    "right_id bigint, leaf_class string, is_root boolean, class_shares array<double>, impurity_decrease double"
)

# Names of the MLlib parameters that also apply to forests trained on the executors.
_MODEL_PARAMS = (
    "impurity",
    "maxDepth",
    "numTrees",
    "maxBins",
    "featureSubsetStrategy",
    "seed",
    "bootstrap",
    "subsamplingRate",
    "minInstancesPerNode",
    "minInfoGain",
)

# The subset of fields read from a saved MLlib forest.
_SAVED_MODEL_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurityStats array<double>, gain double, "
    "leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"
)


def cut_points(feature: str, bins: int) -> Column:
    """Aggregate a feature into the ``bins - 1`` values that split it into approximately equal-frequency bins."""
    probabilities = ", ".join(f"{i} / {bins}" for i in range(1, bins))
    return F.percentile_approx(
        feature, F.expr(f"array({probabilities})"), CUT_POINT_ACCURACY
    )


def get_num_partitions(n_rows: int, rows_per_task: int | None = None) -> int:
    return max(1, math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK)))


def get_fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return how many concurrent fits of this size keep the cluster busy while some are between jobs."""
    return min(
        math.ceil(1.75 * usable_cores(spark) / get_num_partitions(n_rows)),
        MAX_CONCURRENT_FITS,
    )


def exceeds_mllib_limits(n_rows: int, settings: ForestSettings) -> bool:
    is_deep = settings.max_depth > SHALLOW_DEPTH
    return n_rows > MAX_MLLIB_ROWS or (
        is_deep and n_rows * settings.num_trees > MOST_MLLIB_WORK
    )


def rows_to_fit(
    examples: DataFrame, features: Sequence[str], settings: ForestSettings
) -> tuple[DataFrame, int]:
    """Return the training rows and their count, downsampling to about ``max_fit_rows`` if there are more.

    The sample is materialized. Duplicate rows are sampled as a group, in proportion to their count, so no row ids are
    needed.
    """
    n_rows = examples.count()
    if n_rows == settings.rows_fitted(n_rows):
        return examples, n_rows
    columns = ["activity", *features]
    rounding_offset = hash_uniform(*columns, purpose="fit", seed=settings.seed)
    n_copies = F.floor(
        F.col("count") * (settings.max_fit_rows / n_rows) + rounding_offset
    ).cast("int")
    sample = (
        examples.groupBy(*columns)
        .count()
        .select(*columns, F.explode(F.array_repeat(F.lit(0), n_copies)))
    )
    sample = materialize(sample.select(*columns))
    return sample, sample.count()


def repartition_deterministically(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort so that partition assignment and row order depend only on the row values."""
    return rows.repartition(n_partitions, *rows.columns).sortWithinPartitions(
        *rows.columns
    )


@dataclass(frozen=True)
class Bins:
    """Ascending cut points for each feature. A value equal to a cut point falls in the lower bin."""

    class_names: Sequence[str]
    features: Sequence[str]
    cuts: list[list[float]]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        class_names: Sequence[str],
        features: Sequence[str],
        settings: ForestSettings,
    ) -> Bins:
        """Compute quantile bins on the driver. Unless ``max_bin_rows`` is set, ``rows`` must fit the MLlib limits."""
        values = rows.select(*features)
        max_bins = settings.max_bins
        if settings.max_bin_rows:
            values = values.orderBy(F.xxhash64(*features), *features).limit(
                settings.max_bin_rows
            )
        sample = values.toArrow()
        positions = quantile_positions(sample.num_rows, max_bins)
        cuts = [
            (
                np.sort(sample[name].to_numpy())[positions].tolist()
                if sample.num_rows
                else []
            )
            for name in features
        ]
        return cls.at(class_names, features, cuts)

    @classmethod
    def at(
        cls,
        class_names: Sequence[str],
        features: Sequence[str],
        cuts: list[list[float]],
    ) -> Bins:
        """Build bins from quantiles, which may contain duplicate or infinite values."""
        max_cut = math.nextafter(sys.float_info.max, 0)
        return cls(
            class_names,
            features,
            [sorted({min(cut, max_cut) for cut in points}) for points in cuts],
        )

    def with_bins(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a bin index column per feature, and return the DataFrame and the new column names."""
        bin_columns = [f"_bin_{i}" for i in range(len(self.features))]
        splits = [
            [-math.inf, *(math.nextafter(cut, math.inf) for cut in points), math.inf]
            for points in self.cuts
        ]
        return (
            Bucketizer(
                splitsArray=splits,
                inputCols=list(self.features),
                outputCols=bin_columns,
            ).transform(rows),
            bin_columns,
        )

    def encode(self, examples: DataFrame, n_partitions: int | None = None) -> DataFrame:
        """Encode as a class index ``label`` and binned ``features``, optionally repartitioning deterministically."""
        binned, bin_columns = self.with_bins(examples)
        rows = binned.select(
            class_index(F.col("activity"), self.class_names).alias("label"),
            *bin_columns,
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(self.class_names))}
        }
        return (
            repartition_deterministically(rows, n_partitions) if n_partitions else rows
        ).select(
            F.col("label").alias("label", metadata=label_metadata),
            _bin_vector(bin_columns).alias("features"),
        )


def _bin_vector(bin_columns: Sequence[str]) -> Column:
    """Build a vector of 1-based bin indices, because MLlib treats 0 as a value omitted from a sparse vector.

    Binning also maps infinite axis values, which MLlib rejects, to the outermost bins.
    """
    return array_to_vector(F.array(*(F.col(name) + 1 for name in bin_columns)))


@dataclass(frozen=True)
class BinnedExamples:
    bins: Bins
    rows: DataFrame | None
    n_rows: int


@contextmanager
def binned_examples(
    rows: DataFrame,
    n_rows: int,
    class_names: Sequence[str],
    settings: ForestSettings,
    features: Sequence[str],
) -> Iterator[BinnedExamples]:
    """Encode ``rows_to_fit`` output for MLlib and cache it within the context. Empty input yields ``rows=None``."""
    bins = Bins.of(rows, class_names, features, settings)
    if not n_rows:
        yield BinnedExamples(bins, None, 0)
        return
    with cached(bins.encode(rows, get_num_partitions(n_rows))) as encoded:
        yield BinnedExamples(bins, encoded, n_rows)


def build_classifier(settings: ForestSettings) -> RandomForestClassifier:
    """Build an MLlib estimator with these settings that predicts ``label`` from ``features``."""
    return RandomForestClassifier(
        impurity=settings.impurity,
        maxDepth=settings.max_depth,
        numTrees=settings.num_trees,
        maxBins=settings.max_bins,
        featureSubsetStrategy=settings.feature_subset,
        seed=settings.seed,
        cacheNodeIds=settings.max_depth > SHALLOW_DEPTH,
    )


@dataclass(frozen=True)
class SubForest:
    """A contiguous range of a forest's trees, trained in a single MLlib fit."""

    first_tree: int
    settings: ForestSettings

    def fit(self, rows: DataFrame) -> RandomForestClassificationModel:
        return build_classifier(self.settings).fit(rows)

    def learner_settings(self) -> dict:
        """Return all estimator parameters, keyed by their MLlib names."""
        return {
            param.name: value
            for param, value in build_classifier(self.settings)
            .extractParamMap()
            .items()
        }


def plan_subforests(settings: ForestSettings) -> list[SubForest]:
    """Split a forest into subforests, each with its own seed.

    An extra bin is reserved for the implicit zeros that MLlib may assume, so that no two bins are merged.
    """
    size = (
        DEEP_GROVE_TREES if settings.max_depth > SHALLOW_DEPTH else SHALLOW_GROVE_TREES
    )
    base_settings = replace(settings, max_bins=settings.max_bins + 1)
    return [
        SubForest(
            start,
            replace(
                base_settings,
                num_trees=min(size, settings.num_trees - start),
                seed=settings.seed + (start << 20),
            ),
        )
        for start in range(0, settings.num_trees, size)
    ]


def with_subforest_votes(
    rows: DataFrame, models: Mapping[SubForest, RandomForestClassificationModel]
) -> tuple[DataFrame, dict[SubForest, Column]]:
    """Score the ``features`` column in the JVM, and return the scored rows and each subforest's class votes column."""
    votes = {}
    for i, (subforest, model) in enumerate(models.items()):
        rows = (
            model.setRawPredictionCol(f"_votes_{i}")
            .setProbabilityCol("")
            .setPredictionCol("")
            .transform(rows)
        )
        votes[subforest] = vector_to_array(F.col(f"_votes_{i}"))
    return rows, votes


def sum_votes(votes: Iterable[Column]) -> Column:
    return reduce(lambda left, right: F.zip_with(left, right, operator.add), votes)


@dataclass(frozen=True)
class PackedForest:
    """Materialized ``trees`` from ``tree_growth.grow_trees``, with the metadata needed to decode them."""

    trees: DataFrame
    view: tree_growth.BinnedView
    recipe: tree_growth.ForestSpec

    def nodes(self, bins: Bins) -> DataFrame:
        return tree_growth.node_table(
            self.trees,
            self.view,
            self.recipe,
            bins.class_names,
            bins.features,
            _NODE_SCHEMA,
        )

    @cached_property
    def walkable(self) -> PackedTrees:
        tree_sizes = [
            size for _, size in self.trees.groupBy("tree").sum("n_nodes").collect()
        ]
        tree_parts = self.trees.select(F.col("tree").alias("tree_id"), "data")
        return PackedTrees(
            tree_parts,
            tree_sizes,
            partial(tree_growth.walking_arrays, view=self.view, recipe=self.recipe),
        )


@dataclass(frozen=True)
class TrainedForest:
    """A trained forest in its native format: MLlib ``models``, or ``packed`` trees materialized by the executors.

    Converting a node to a row costs about as much as training it, so the node ``table`` is built lazily.
    """

    spark: SparkSession
    bins: Bins
    models: dict[SubForest, RandomForestClassificationModel]
    fit: dict
    packed: PackedForest | None = None

    @property
    def class_names(self) -> tuple[str, ...]:
        return tuple(self.bins.class_names)

    @cached_property
    def table(self) -> Forest:
        bins = self.bins
        nodes = (
            materialize(self.packed.nodes(bins))
            if self.packed
            else create_local_df(self.spark, [], _NODE_SCHEMA)
        )
        if self.models:

            def extract_nodes(subforest: SubForest) -> DataFrame:
                return _read_model_nodes(
                    self.spark, self.models[subforest], subforest.first_tree
                )

            subforest_nodes = run_concurrently(
                self.spark, extract_nodes, list(self.models), MAX_CONCURRENT_FITS
            )
            mllib_nodes = _with_depths(reduce(DataFrame.unionByName, subforest_nodes))
            nodes = _build_node_table(
                mllib_nodes, bins.class_names, bins.features, bins.cuts
            )
        return Forest(nodes, self.class_names, tuple(bins.features), self.fit)

    def save(self, path: str) -> None:
        """Save in the ``Forest.save`` format. Packed trees are unpacked directly to ``path``."""
        if self.packed:
            Forest(
                self.packed.nodes(self.bins),
                self.class_names,
                tuple(self.bins.features),
                self.fit,
            ).save(path)
        else:
            self.table.save(path)

    def importances(self) -> DataFrame:
        """Return the same feature importances as ``Forest.importances``."""
        if not self.packed:
            return self.table.importances()
        features = self.bins.features
        return rank_features(
            tree_growth.impurity_decreases(
                self.packed.trees, self.packed.recipe, features
            ),
            features,
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the same predictions as ``Forest.predict``. Features must not be null or NaN."""
        n_classes = len(self.class_names)
        if self.packed and sum(self.packed.walkable.sizes) > max_broadcast_nodes(
            n_classes
        ):
            scored = with_region_votes(
                examples, "_votes", self.packed.walkable, self.bins.features, n_classes
            )
            return predict_from_votes(scored, "_votes", self.class_names)
        if (
            not 0
            < sum(model.totalNumNodes for model in self.models.values())
            <= MOST_NODES_PER_TASK
        ):
            return self.table.predict(examples)
        # Use few tasks, because deserializing the trees costs more than scoring a small file.
        n_tasks = min(usable_cores(self.spark), get_num_partitions(examples.count()))
        binned, bin_columns = self.bins.with_bins(examples.coalesce(n_tasks))
        input_struct = F.struct(*(examples[name] for name in examples.columns)).alias(
            "example"
        )
        scored, votes = with_subforest_votes(
            binned.select(input_struct, _bin_vector(bin_columns).alias("features")),
            self.models,
        )
        summed = scored.select("example.*", sum_votes(votes.values()).alias("_votes"))
        return predict_from_votes(summed, "_votes", self.class_names)

    def predict_few(self, examples: DataFrame) -> DataFrame:
        """``predict`` for ``tree_walks.FEW_ROWS`` at most, which pass through the submitting process."""
        if not self.packed:
            return self.predict(examples)
        scored = with_small_batch_votes(
            examples,
            "_votes",
            self.packed.walkable,
            self.bins.features,
            len(self.class_names),
        )
        return predict_from_votes(scored, "_votes", self.class_names)


def build_forest_spec(
    view: int, n_classes: int, n_features: int, settings: ForestSettings
) -> tree_growth.ForestSpec:
    hyperparams = (
        settings.impurity,
        settings.max_depth,
        settings.num_trees,
        settings.features_per_node(n_features),
    )
    return tree_growth.ForestSpec(view, n_classes, *hyperparams, settings.seed)


def train_on_executors(
    rows: DataFrame,
    n_rows: int,
    class_names: Sequence[str],
    settings: ForestSettings,
    features: Sequence[str],
) -> TrainedForest:
    """Train packed trees on all of ``rows``. Expects the rows and count returned by ``rows_to_fit``."""
    rows = rows.select(
        *features,
        class_index(F.col("activity"), class_names).alias("label"),
        F.lit(0).alias("fold"),
    )
    if settings.max_bin_rows:
        bins = Bins.of(rows, class_names, features, settings)
    else:
        bins = Bins.at(
            class_names,
            features,
            *exact_quantiles(rows, features, [(-1, settings.max_bins)], n_rows),
        )
    view = tree_growth.BinnedView(bins.cuts, n_rows)
    spec = build_forest_spec(0, len(class_names), len(features), settings)
    trees = tree_growth.grow_trees(
        tree_growth.build_binned_blocks(rows, features, [view]), [view], [spec]
    )
    params = {
        name: value
        for name, value in SubForest(0, settings).learner_settings().items()
        if name in _MODEL_PARAMS
    }
    fit_metadata = {
        "settings": asdict(settings),
        "fitted_rows": n_rows,
        "groves": [params],
    }
    return TrainedForest(
        rows.sparkSession,
        bins,
        {},
        fit_metadata,
        PackedForest(materialize(trees), view, spec),
    )


def fit_trained_forest(
    examples: DataFrame,
    class_names: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURES,
    parallelism: int | None = None,
    on_executors: bool = False,
) -> TrainedForest:
    """Fit a forest that predicts ``activity`` from ``features``. Empty input produces a forest with no trees.

    ``examples`` is read several times, so it should be materialized. ``parallelism`` limits how many subforests are
    fitted concurrently, by default enough to saturate the cluster; it does not affect the result. ``on_executors``
    forces training on the executors even for a small forest.
    """
    spark = examples.sparkSession
    subforests = plan_subforests(settings)
    models = []
    rows, n_rows = rows_to_fit(examples, features, settings)
    if exceeds_mllib_limits(n_rows, settings) or (on_executors and n_rows):
        return train_on_executors(rows, n_rows, class_names, settings, features)
    with binned_examples(rows, n_rows, class_names, settings, features) as binned:
        if binned.n_rows:
            parallelism = parallelism or get_fit_parallelism(spark, binned.n_rows)
            models = run_concurrently(
                spark,
                lambda subforest: subforest.fit(binned.rows),
                subforests,
                parallelism,
            )
    fit_metadata = {
        "settings": asdict(settings),
        "fitted_rows": binned.n_rows,
        "groves": [subforest.learner_settings() for subforest in subforests],
    }
    return TrainedForest(
        spark, binned.bins, dict(zip(subforests, models)), fit_metadata
    )


def fit_forest(
    examples: DataFrame,
    class_names: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURES,
    parallelism: int | None = None,
) -> Forest:
    """Fit a forest with ``fit_trained_forest`` and return it as a node table."""
    return fit_trained_forest(
        examples, class_names, settings, features, parallelism
    ).table


def _read_model_nodes(
    spark: SparkSession, model: RandomForestClassificationModel, first_tree: int
) -> DataFrame:
    """Save a model and read back its nodes. No other public API exposes the class counts of internal nodes."""
    model_dir = scratch_folder(spark) / "model"
    model.save(model_dir.path)
    nodes = spark.read.schema(_SAVED_MODEL_SCHEMA).parquet((model_dir / "data").path)
    return nodes.select(
        (F.col("treeID") + first_tree).cast("long").alias("tree_id"), "nodeData.*"
    )


def _is_split() -> Column:
    return F.col("leftChild") >= 0


def _build_node_table(
    mllib_nodes: DataFrame,
    class_names: Sequence[str],
    features: Sequence[str],
    cuts: list[list[float]],
) -> DataFrame:
    """Convert MLlib nodes to a node table with forest-wide unique ids and thresholds in the original feature units."""
    is_split = _is_split()
    feature_index = F.col("split.featureIndex")
    last_left_bin = F.floor(F.get("split.leftCategoriesOrThreshold", 0)).cast("int")
    all_cuts = nested_literal(cuts, "array<array<double>>")
    class_counts = F.slice("impurityStats", 1, len(class_names))

    def to_global_id(id_column: str) -> Column:
        return F.shiftleft("tree_id", 32) + F.col(id_column)

    return mllib_nodes.withColumn("_rows", array_sum(class_counts)).select(
        to_global_id("id").alias("node_id"),
        "tree_id",
        "node_depth",
        F.when(is_split, F.get(class_names_array(features), feature_index)).alias(
            "feature"
        ),
        F.when(
            is_split, F.get(F.get(all_cuts, feature_index), last_left_bin - 1)
        ).alias("threshold"),
        F.when(is_split, to_global_id("leftChild")).alias("left_id"),
        F.when(is_split, to_global_id("rightChild")).alias("right_id"),
        F.when(~is_split, lookup_class_name(F.col("prediction"), class_names)).alias(
            "leaf_class"
        ),
        (F.col("id") == 0).alias("is_root"),
        F.transform(
            class_counts, lambda count: count / F.greatest("_rows", F.lit(1.0))
        ).alias("class_shares"),
        F.when(is_split, F.col("gain") * F.col("_rows")).alias("impurity_decrease"),
    )


def _with_depths(nodes: DataFrame) -> DataFrame:
    """Add ``node_depth``, computed as the number of subtrees opened before a node and not yet closed.

    MLlib numbers nodes in pre-order. A node and its chain of right children have the same number of
    ``pending`` branches, and the leaf that ends such a chain closes the subtree of every node in it.
    """
    n_opened = _is_split().cast("int")
    preceding_window = (
        Window.partitionBy("tree_id")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pending_window = Window.partitionBy("tree_id", "pending").orderBy("id")
    position = F.row_number().over(pending_window)
    previous_leaf = F.max(F.when(~_is_split(), F.col("place"))).over(
        pending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_closed = F.when(_is_split(), 0).otherwise(
        F.col("place") - F.coalesce(previous_leaf, F.lit(0)) - 1
    )
    return (
        nodes.withColumn(
            "pending",
            F.coalesce(F.sum(2 * n_opened - 1).over(preceding_window), F.lit(0)),
        )
        .withColumn("place", position)
        .withColumn("closes", n_closed)
        .withColumn(
            "node_depth",
            F.coalesce(
                F.sum(n_opened - F.col("closes")).over(preceding_window), F.lit(0)
            ).cast("int"),
        )
    )
