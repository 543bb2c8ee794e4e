"""Traverse the decision trees of a node table for each input row.

A traversal starts at a root, goes left if the feature value is at most the node's threshold and right
otherwise, and stops at a node with a ``leaf_class``. It reaches no leaf if it needs a null, NaN or unknown value, or
enters a cycle. The trees are broadcast to the executors and traversed without a shuffle: all at once if they
fit in ``BROADCAST_BYTES``, and otherwise sequentially in groups that do.

Each group costs one pass over the rows, and a fitted forest grows with its training data. Above ``MAX_PASSES`` groups,
voting therefore uses a single shuffle that co-locates rows close in feature space with the nodes they can reach.
Small batches of rows are sent to the trees instead.
"""

from __future__ import annotations

import itertools
import math
import operator
import pickle
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from sensorfuse.concurrency import usable_cores
from sensorfuse.functions.values import nested_literal
from sensorfuse.sources.scratch import materialize, scratch_folder, write_and_read

# The driver holds several copies of a broadcast variable while building it.
BROADCAST_BYTES = 64 * 2**20
_broadcast_lock = threading.Lock()

MAX_PASSES = 4

# Approximate limits on the rows and nodes per scoring task.
REGION_ROWS, REGION_NODES = 100_000, 500_000
_SAMPLE_PER_REGION = 100

# Up to this row count, sending the rows to every tree is cheaper than pruning or broadcasting the trees.
MAX_SMALL_BATCH_ROWS = 5_000

_BYTES_PER_NODE = 64
_BYTES_PER_CLASS = 8

# No valid tree is this deep, so cycle detection only starts after this many steps.
_FIRST_CIRCLE_CHECK = 32

# Serialize this module's helpers with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PackedTrees(NamedTuple):
    """Valid, disjoint trees with node counts ``sizes``, serialized as ``parts`` with ``tree_id`` and binary ``data``.

    ``unpack`` deserializes all parts of a tree into the ``_as_arrays`` format plus ``sole_class``: the class index of a
    pure leaf, or -1 otherwise. Pure leaves need no ``shares``.
    """

    parts: DataFrame
    sizes: Sequence[int]
    unpack: Callable[[Sequence[bytes]], dict[str, np.ndarray]]


def max_broadcast_nodes(n_classes: int, broadcast_bytes: int = BROADCAST_BYTES) -> int:
    return broadcast_bytes // (_BYTES_PER_NODE + _BYTES_PER_CLASS * n_classes)


def select_walker(
    nodes: DataFrame,
    features: Sequence[str],
    n_classes: int,
    broadcast_bytes: int = BROADCAST_BYTES,
    disjoint_trees: bool = False,
) -> BroadcastWalker | GroupWalker:
    """Choose a traversal strategy by the size of the node table, which must have ``is_root`` and ``class_shares``.

    Set ``disjoint_trees`` if no tree references another tree's nodes, to skip a self-join of the node table.
    """
    max_nodes = max_broadcast_nodes(n_classes, broadcast_bytes)
    groups = [[]]
    group_size = 0
    tree_sizes = dict(nodes.groupBy("tree_id").count().collect())
    for tree_id, n_nodes in sorted(tree_sizes.items()):
        if group_size and group_size + n_nodes > max_nodes:
            groups.append([])
            group_size = 0
        groups[-1].append(tree_id)
        group_size += n_nodes
    if len(groups) == 1:
        return BroadcastWalker(nodes, features, n_classes)
    if disjoint_trees:
        node_groups = [
            nodes.filter(F.col("tree_id").isin(tree_ids)) for tree_ids in groups
        ]
        if len(groups) > MAX_PASSES:
            packed = pack_trees(nodes, features, n_classes, list(tree_sizes.values()))
            return RegionWalker(node_groups, features, n_classes, packed)
        return GroupWalker(node_groups, features, n_classes)
    nodes = materialize(nodes.drop("node_depth"))
    children = nodes.select(
        F.col("tree_id").alias("parent"),
        F.explode(F.array("left_id", "right_id")).alias("node_id"),
    )
    edges = children.join(nodes, "node_id").select("parent", "tree_id")
    cross_edges = edges.filter("parent != tree_id").distinct().collect()
    return GroupWalker(
        [_with_linked_trees(nodes, tree_ids, cross_edges) for tree_ids in groups],
        features,
        n_classes,
    )


def _with_linked_trees(
    nodes: DataFrame, trees: Sequence[int], cross_edges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the nodes of ``trees`` and of all trees reachable from them. Trees in external tables may share nodes."""
    reachable = set(trees)
    while (
        frontier := {child for parent, child in cross_edges if parent in reachable}
        - reachable
    ):
        reachable |= frontier
    in_group = F.col("tree_id").isin(list(trees))
    return nodes.filter(F.col("tree_id").isin(list(reachable))).withColumn(
        "is_root", F.col("is_root") & in_group
    )


def _is_cycle_checkpoint(step: int) -> bool:
    """Return whether to save positions at this step. Checkpoints are at powers of two; revisiting one means a cycle."""
    return step >= _FIRST_CIRCLE_CHECK and step & (step - 1) == 0


def _select_traversal_columns(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_index = F.array_position(F.lit(list(features)), F.col("feature")) - 1
    return nodes.select(
        "node_id",
        "tree_id",
        "left_id",
        "right_id",
        F.when(F.col("leaf_class").isNotNull(), F.col("class_shares")).alias(
            "class_shares"
        ),
        "is_root",
        F.col("leaf_class").isNotNull().alias("is_leaf"),
        F.greatest(feature_index, F.lit(0)).cast("int").alias("column"),
        F.when(feature_index >= 0, F.col("threshold")).alias("threshold"),
    )


def _as_arrays(table: pa.Table, n_classes: int) -> dict[str, np.ndarray]:
    """Convert ``_select_traversal_columns`` output to arrays, with a trailing sentinel index for failed traversals.

    Only leaves vote, so ``shares`` is stored for leaves only and indexed by ``share_row``.
    """
    sentinel = table.num_rows
    node_ids = table["node_id"].to_numpy()
    is_leaf = table["is_leaf"].to_numpy()
    roots = np.flatnonzero(table["is_root"].to_numpy())
    has_shares = table["class_shares"].is_valid().to_numpy()
    n_leaves = int(has_shares.sum())

    def index_of(id_col: str) -> np.ndarray:
        return (
            pc.index_in(table[id_col], table["node_id"].combine_chunks())
            .fill_null(sentinel)
            .to_numpy()
        )

    shares = [
        chunk.to_numpy(zero_copy_only=False)
        for chunk in pc.list_flatten(table["class_shares"]).chunks
    ]
    return {
        "node_id": node_ids,
        "roots": roots[
            np.lexsort([node_ids[roots], table["tree_id"].to_numpy()[roots]])
        ],
        "is_end": np.append(is_leaf, True),
        "column": table["column"].to_numpy(),
        "threshold": table["threshold"].fill_null(np.nan).to_numpy(),
        "next": np.column_stack(
            [
                np.full(sentinel, sentinel, np.int32),
                index_of("left_id"),
                index_of("right_id"),
            ]
        ),
        "share_row": np.append(np.cumsum(has_shares) - 1, n_leaves).astype(np.int32),
        "shares": np.concatenate([*shares, np.zeros(n_classes)]).reshape(
            n_leaves + 1, n_classes
        ),
    }


def _traverse_tree(
    arrays: dict[str, np.ndarray], root: int, points: np.ndarray
) -> np.ndarray:
    """Return the terminal node index for each point. Each step is vectorized across all points."""
    sentinel = len(arrays["column"])
    transitions = arrays["next"].ravel()
    values = points.ravel()
    n_features = points.shape[1]
    terminals = np.full(len(points), root)
    active = np.arange(0 if arrays["is_end"][root] else len(points))
    current, checkpoint = terminals[active], None
    for step in itertools.count(1):
        if not len(active):
            return terminals
        value = values[active * n_features + arrays["column"][current]]
        threshold = arrays["threshold"][current]
        current = transitions[
            3 * current + (value <= threshold) + 2 * (value > threshold)
        ].astype(np.int64)
        if checkpoint is not None:
            current[current == checkpoint[active]] = sentinel
        terminals[active] = current
        if _is_cycle_checkpoint(step):
            checkpoint = terminals.copy()
        is_internal = ~arrays["is_end"][current]
        active = active[is_internal]
        current = current[is_internal]


def _as_points(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


def _as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values)
    )


class BroadcastWalker:
    """Traverses a broadcast copy of the forest for each Arrow batch of rows."""

    def __init__(
        self, nodes: DataFrame, features: Sequence[str], n_classes: int
    ) -> None:
        self._features = tuple(features)
        with _broadcast_lock:
            sc = nodes.sparkSession.sparkContext
            self._arrays = sc.broadcast(
                _as_arrays(
                    _select_traversal_columns(nodes, features).toArrow(), n_classes
                )
            )
            pa.default_memory_pool().release_unused()

    def with_votes(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of per-class shares, summed over the leaves that each row reaches."""
        broadcast_arrays = self._arrays

        @F.arrow_udf("array<double>")
        def sum_class_votes(*columns: pa.Array) -> pa.Array:
            arrays = broadcast_arrays.value
            points = _as_points(columns)
            votes = np.zeros((len(points), arrays["shares"].shape[1]))
            for root in arrays["roots"]:
                votes += arrays["shares"][
                    arrays["share_row"][_traverse_tree(arrays, root, points)]
                ]
            return _as_lists(votes.ravel(), np.full(len(points), votes.shape[1]))

        return rows.withColumn(output_col, sum_class_votes(*self._features))

    def at_leaves(self, rows: DataFrame) -> DataFrame:
        """Return one row per traversal that reaches a leaf, with that leaf's ``node_id`` added."""
        broadcast_arrays = self._arrays

        @F.arrow_udf("array<bigint>")
        def find_leaf_ids(*columns: pa.Array) -> pa.Array:
            arrays = broadcast_arrays.value
            points = _as_points(columns)
            terminals = np.empty((len(points), len(arrays["roots"])), np.int64)
            for tree_index, root in enumerate(arrays["roots"]):
                terminals[:, tree_index] = _traverse_tree(arrays, root, points)
            is_leaf = terminals < len(arrays["node_id"])
            return _as_lists(arrays["node_id"][terminals[is_leaf]], is_leaf.sum(axis=1))

        return rows.withColumn("node_id", F.explode(find_leaf_ids(*self._features)))

    def close(self) -> None:
        """Destroy the broadcast variable. Unevaluated DataFrames that depend on it can no longer be computed."""
        self._arrays.destroy()


class GroupWalker:
    """Produces the same results as ``BroadcastWalker`` for a forest of any size, with one pass per group of trees.

    Each pass is materialized, and its broadcast destroyed, before the next begins. A tree is never split across groups.
    """

    def __init__(
        self, groups: Sequence[DataFrame], features: Sequence[str], n_classes: int
    ) -> None:
        self._groups = groups
        self._features = features
        self._n_classes = n_classes

    def with_votes(self, rows: DataFrame, output_col: str) -> DataFrame:
        rows = rows.withColumn(output_col, F.array_repeat(F.lit(0.0), self._n_classes))
        previous_folder = None
        for walker in self._walkers():
            scored = walker.with_votes(rows, "_more").withColumn(
                output_col, F.zip_with(output_col, "_more", operator.add)
            )
            folder = scratch_folder(rows.sparkSession)
            rows = write_and_read(scored.drop("_more"), folder / "rows")
            if previous_folder is not None:
                previous_folder.remove()
            previous_folder = folder
        return rows

    def at_leaves(self, rows: DataFrame) -> DataFrame:
        rows = materialize(rows)
        return reduce(
            DataFrame.unionByName,
            [materialize(walker.at_leaves(rows)) for walker in self._walkers()],
        )

    def close(self) -> None:
        """Do nothing; each broadcast is destroyed at the end of its pass."""

    def _walkers(self) -> Iterator[BroadcastWalker]:
        for nodes in self._groups:
            with closing(
                BroadcastWalker(nodes, self._features, self._n_classes)
            ) as walker:
                yield walker


def _assign_regions(
    rows: DataFrame, n_rows: int, features: Sequence[str], levels: int
) -> DataFrame:
    """Add ``_region`` by k-d tree partitioning, splitting on each feature in turn at the median of a small sample."""
    fraction = min(1.0, _SAMPLE_PER_REGION * 2**levels / max(n_rows, 1))
    points = _as_points(
        rows.select(*features).sample(fraction, seed=0).toArrow().columns
    )
    regions, rows = [points], rows.withColumn("_region", F.lit(0))
    for feature_index in (level % len(features) for level in range(levels)):
        sorted_values = [
            np.sort(region[np.isfinite(region[:, feature_index]), feature_index])
            for region in regions
        ]
        medians = [
            float(values[(len(values) - 1) // 2]) if len(values) else 0.0
            for values in sorted_values
        ]
        upper_masks = [
            region[:, feature_index] > median
            for region, median in zip(regions, medians)
        ]
        regions = [
            half
            for region, mask in zip(regions, upper_masks)
            for half in (region[~mask], region[mask])
        ]
        is_upper = F.col(features[feature_index]) > F.get(
            nested_literal(medians, "array<double>"), "_region"
        )
        rows = rows.withColumn(
            "_region", 2 * F.col("_region") + F.when(is_upper, 1).otherwise(0)
        )
    return rows


def _find_reachable_nodes(
    arrays: dict[str, np.ndarray], mins: np.ndarray, maxs: np.ndarray
) -> list[np.ndarray]:
    """For each bounding box, return the node indices in one tree that a point inside it can reach, root first."""
    boxes = np.arange(len(mins))
    nodes = np.repeat(arrays["roots"], len(mins))
    visited = []
    while len(nodes):
        visited.append((boxes, nodes))
        is_internal = ~arrays["is_end"][nodes]
        boxes = boxes[is_internal]
        nodes = nodes[is_internal]
        feature_index = arrays["column"][nodes]
        threshold = arrays["threshold"][nodes]
        left = mins[boxes, feature_index] <= threshold
        right = maxs[boxes, feature_index] > threshold
        boxes = np.concatenate([boxes[left], boxes[right]])
        nodes = np.concatenate(
            [arrays["next"][nodes[left], 1], arrays["next"][nodes[right], 2]]
        )
    boxes, nodes = map(np.concatenate, zip(*visited))
    order = np.argsort(boxes.astype(np.min_scalar_type(len(mins))), kind="stable")
    return np.split(nodes[order], np.cumsum(np.bincount(boxes))[:-1])


def _prune_tree_to_boxes(
    arrays: dict[str, np.ndarray], n_classes: int, mins: np.ndarray, maxs: np.ndarray
) -> Iterator[bytes]:
    """Yield the pickled arrays of one tree pruned to each bounding box. Pure leaves reuse per-class ``shares``."""
    sole_class = arrays["sole_class"]
    index_map = np.full(len(arrays["is_end"]), -1, np.int32)
    for reachable in _find_reachable_nodes(arrays, mins, maxs):
        index_map[reachable] = np.arange(len(reachable))
        transitions = index_map[arrays["next"][reachable]]
        is_end = arrays["is_end"][reachable]
        index_map[reachable] = -1
        share_row = np.append(sole_class[reachable], -1)
        impure = np.flatnonzero(is_end & (sole_class[reachable] < 0))
        share_row[impure] = n_classes + np.arange(len(impure))
        yield pickle.dumps(
            {
                "is_end": np.append(is_end, True),
                "column": arrays["column"][reachable],
                "threshold": arrays["threshold"][reachable],
                "next": np.where(transitions < 0, len(reachable), transitions),
                "share_row": share_row,
                "shares": arrays["shares"][
                    np.append(arrays["share_row"][reachable[impure]], -1)
                ],
            }
        )


def _prune_trees_per_task(
    trees: PackedTrees,
    n_classes: int,
    region_tasks: Sequence[Sequence[int]],
    mins: np.ndarray,
    maxs: np.ndarray,
) -> DataFrame:
    """Prune every ``tree`` to each bounding box and replicate it for each ``_task`` with rows in that box."""
    unpack = trees.unpack

    def prune(parts: pa.Table) -> pa.Table:
        by_region = zip(
            region_tasks,
            _prune_tree_to_boxes(
                unpack(parts["data"].to_pylist()), n_classes, mins, maxs
            ),
            strict=True,
        )
        task_ids, pruned = zip(
            *((task, tree) for tasks, tree in by_region for task in tasks)
        )
        return pa.table(
            {
                "_task": task_ids,
                "tree_id": [parts["tree_id"][0].as_py()] * len(pruned),
                "tree": pruned,
            }
        )

    by_tree = trees.parts.repartition(len(trees.sizes), "tree_id").groupBy("tree_id")
    return by_tree.applyInArrow(prune, "_task bigint, tree_id bigint, tree binary")


def with_region_votes(
    rows: DataFrame,
    output_col: str,
    trees: PackedTrees,
    features: Sequence[str],
    n_classes: int,
) -> DataFrame:
    """Add the trees' votes in one pass, and without any tree passing through the submitting process.

    The rows are divided into regions of nearby points. A task prunes one tree to the bounding box of each region, so
    most nodes go to only a few regions. Equal points can't be divided; a crowded region is dealt over several tasks.
    """
    features, columns = tuple(features), rows.columns
    indexed = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    schema = StructType(
        [*indexed.drop("_row").schema, StructField(output_col, ArrayType(DoubleType()))]
    )
    if not (n_rows := indexed.count()):
        return indexed.drop("_row").withColumn(
            output_col, F.array_repeat(F.lit(0.0), n_classes)
        )
    min_regions = max(
        n_rows / REGION_ROWS,
        sum(trees.sizes) / REGION_NODES,
        usable_cores(rows.sparkSession),
    )
    levels = math.ceil(math.log2(min_regions))
    with_regions = _assign_regions(indexed, n_rows, features, levels)

    def agg_bounds(agg_func: Callable[[Column], Column]) -> Column:
        return F.array(
            *(
                agg_func(F.when(~F.isnan(feature), F.col(feature).cast("double")))
                for feature in features
            )
        )

    regions, row_counts, mins, maxs = zip(
        *with_regions.groupBy("_region")
        .agg(F.count("*"), agg_bounds(F.min), agg_bounds(F.max))
        .collect()
    )
    n_salts = np.zeros(2**levels, int)
    n_salts[list(regions)] = np.ceil(np.array(row_counts) / REGION_ROWS)
    region_tasks = [
        [region + (salt << levels) for salt in range(n_salts[region])]
        for region in regions
    ]
    salt = F.col("_row") % F.get(
        nested_literal(n_salts.tolist(), "array<int>"), "_region"
    )
    salted = with_regions.select(
        *columns, (F.col("_region") + F.shiftleft(salt, levels)).alias("_task")
    )

    def score_task(task_rows: pa.Table, task_trees: pa.Table) -> pa.Table:
        points = _as_points(
            [task_rows[feature].combine_chunks() for feature in features]
        )
        votes = np.zeros((len(points), n_classes))
        one_hot = np.eye(n_classes)
        for tree_index in np.argsort(task_trees["tree_id"].to_numpy()).tolist():
            arrays = pickle.loads(task_trees["tree"][tree_index].as_py())
            shares = np.concatenate([one_hot, arrays["shares"]])
            votes += shares[arrays["share_row"][_traverse_tree(arrays, 0, points)]]
        vote_lists = _as_lists(votes.ravel(), np.full(len(points), n_classes))
        return task_rows.drop_columns("_task").append_column(output_col, vote_lists)

    pruned = _prune_trees_per_task(
        trees, n_classes, region_tasks, np.array(mins, float), np.array(maxs, float)
    )
    grouped = (
        df.repartition(2 * int(n_salts.sum()), "_task").groupBy("_task")
        for df in (salted, pruned)
    )
    return next(grouped).cogroup(next(grouped)).applyInArrow(score_task, schema)


def with_small_batch_votes(
    rows: DataFrame,
    output_col: str,
    trees: PackedTrees,
    features: Sequence[str],
    n_classes: int,
) -> DataFrame:
    """Like ``with_region_votes``, for up to ``MAX_SMALL_BATCH_ROWS``. Each tree is read once and scores all rows."""
    table, unpack = rows.toArrow(), trees.unpack
    points = _as_points([table[feature].combine_chunks() for feature in features])
    row_ids = np.arange(len(points))
    zero_votes = F.array_repeat(F.lit(0.0), n_classes)
    if not len(points):
        return rows.withColumn(output_col, zero_votes)

    def compute_tree_votes(parts: pa.Table) -> pa.Table:
        arrays = unpack(parts["data"].to_pylist())
        terminals = _traverse_tree(arrays, arrays["roots"][0], points)
        sole_class = np.append(arrays["sole_class"], -1)[terminals, None]
        shares = arrays["shares"]
        votes = np.where(
            sole_class < 0,
            shares[arrays["share_row"][terminals]],
            sole_class == np.arange(n_classes),
        )
        vote_lists = _as_lists(votes.ravel(), np.full(len(points), n_classes))
        return pa.table(
            {
                "_row": row_ids,
                "tree_id": np.full(len(points), parts["tree_id"][0].as_py()),
                "votes": vote_lists,
            }
        )

    n_partitions = min(len(trees.sizes), 3 * usable_cores(rows.sparkSession))
    by_tree = trees.parts.repartition(n_partitions, "tree_id").groupBy("tree_id")
    votes = by_tree.applyInArrow(
        compute_tree_votes, "_row bigint, tree_id bigint, votes array<double>"
    )
    # Sum in tree order so floating-point rounding matches the other voting strategies.
    sorted_votes = F.array_sort(F.collect_list(F.struct("tree_id", "votes")))
    total = F.aggregate(
        sorted_votes,
        zero_votes,
        lambda acc, tree: F.zip_with(acc, tree["votes"], operator.add),
    )
    indexed = rows.sparkSession.createDataFrame(
        table.append_column("_row", pa.array(row_ids))
    )
    return (
        F.broadcast(indexed)
        .join(votes.groupBy("_row").agg(total.alias(output_col)), "_row")
        .drop("_row")
    )


def pack_trees(
    nodes: DataFrame, features: Sequence[str], n_classes: int, tree_sizes: Sequence[int]
) -> PackedTrees:
    """Serialize a node table into multi-node parts, which are far cheaper to shuffle and sort than one row per node."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id in pc.unique(batch["tree_id"]).to_pylist():
                part = batch.filter(pc.equal(batch["tree_id"], tree_id))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                yield pa.record_batch(
                    {"tree_id": [tree_id], "data": [sink.getvalue().to_pybytes()]}
                )

    def unpack(parts: Sequence[bytes]) -> dict[str, np.ndarray]:
        table = pa.concat_tables(pa.ipc.open_stream(part).read_all() for part in parts)
        return _as_arrays(table, n_classes) | {
            "sole_class": table["sole_class"].fill_null(-1).to_numpy()
        }

    sole_class_position = F.array_position("class_shares", 1.0)
    nodes = _select_traversal_columns(nodes, features).withColumn(
        "sole_class", sole_class_position.cast("int") - 1
    )
    nodes = nodes.withColumn(
        "class_shares", F.when(F.col("sole_class") < 0, F.col("class_shares"))
    )
    return PackedTrees(
        nodes.mapInArrow(pack, "tree_id bigint, data binary"), tree_sizes, unpack
    )


class RegionWalker(GroupWalker):
    """Computes votes using ``with_region_votes`` instead of one pass per group of trees."""

    def __init__(
        self,
        groups: Sequence[DataFrame],
        features: Sequence[str],
        n_classes: int,
        trees: PackedTrees,
    ) -> None:
        super().__init__(groups, features, n_classes)
        self._trees = trees

    def with_votes(self, rows: DataFrame, output_col: str) -> DataFrame:
        return with_region_votes(
            rows, output_col, self._trees, self._features, self._n_classes
        )
