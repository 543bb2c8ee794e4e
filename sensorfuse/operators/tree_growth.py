"""Grow random forests on the executors, for fits that are too large for MLlib to hold in the submitting process.

The method is MLlib's: every tree weighs the rows with Poisson(1) draws, and every node takes the best binned split among
some randomly chosen features, until it is pure, at the depth limit or without a split that gains anything.

Rows are binned, merged into ``cells`` of equal bins and class, and hashed into blocks. While a node has too many rows
for one task, the blocks' histograms are added up to split it, one job per level for all trees. Then the cells are
shuffled by tree and node, and each task finishes a subtree. Draws follow from the seed, the tree and the block or node,
so neither the cluster nor the depth at which tasks take over changes a tree, and a shallow tree is the top of a deep one.

A tree's nodes are numbered like a heap: the root is 1, and the children of n are 2n and 2n + 1.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.concurrency import usable_cores
from sensorfuse.sources.scratch import materialize, create_local_df

BLOCK_ROWS = 125_000

# Maximum number of cells in a subtree trained by one task, about 12 MB. A task stores a count per cell and class, so
# the limit is scaled down when there are more than ``_TYPICAL_NUM_CLASSES`` classes.
TASK_CELLS = 1_000_000
_TYPICAL_NUM_CLASSES = 8

_TASKS_PER_CORE = 8

# Chunk size in cells, small enough for the arrays to stay in the CPU cache between operations.
_CACHED_CELLS = 16_384

# Histogram cache budget, in total counts per cell. Only upper nodes are cached, as deeper histograms are mostly zeros.
_KEPT_COUNTS_PER_CELL = 6

# A cell's bins can be packed into one 64-bit word at one byte each, with each byte's high bit reserved for a carry.
_WORD_FEATURES = 8
_WORD_BINS = 127
_HIGH_BITS = np.uint64(0x8080808080808080)

# A per-row impurity decrease below this threshold is treated as rounding error.
_MIN_GAIN = 1e-12

# Columns of a packed-tree row, excluding the binary payload.
_TREE_KEYS = ("forest", "tree", "n_nodes")

# Serialize this module's helpers with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BinnedView(NamedTuple):
    """The ``n_rows`` rows outside a fold (or inside it, if ``held_out``), binned by each feature's ``cuts``."""

    cuts: list[list[float]]
    n_rows: int
    fold: int = -1
    held_out: bool = False

    @property
    def n_blocks(self) -> int:
        return max(1, math.ceil(self.n_rows / BLOCK_ROWS))

    @property
    def n_bins(self) -> int:
        return max(map(len, self.cuts)) + 1

    @property
    def thresholds(self) -> np.ndarray:
        """The inclusive upper bound of each bin, per feature."""
        return np.array(
            [
                [*points, *[math.inf] * (self.n_bins - len(points))]
                for points in self.cuts
            ]
        )

    @property
    def cell_type(self) -> np.dtype:
        bin_dtype = np.min_scalar_type(self.n_bins)
        return np.dtype(
            [
                ("bins", bin_dtype, (len(self.cuts),)),
                ("label", np.uint16),
                ("weight", np.uint32),
            ]
        )


class ForestSpec(NamedTuple):
    """Parameters for training a forest on the view at index ``view``, with ``n_tried`` candidate features per node."""

    view: int
    n_classes: int
    impurity: str
    max_depth: int
    num_trees: int
    n_tried: int
    seed: int

    @property
    def node_type(self) -> np.dtype:
        """The node dtype. ``feature`` is -1 for leaves, and bins up to and including ``bin`` go to the left child."""
        split_fields = [("feature", np.int32), ("bin", np.int32), ("decrease", float)]
        return np.dtype(
            [("id", np.uint32), *split_fields, ("counts", float, (self.n_classes,))]
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _concat_buffers(parts: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype)


def _partition_by_key(
    cells: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield each distinct key with its serialized cells."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for indices in (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(order) else ()
    ):
        yield int(keys[indices[0]]), cells.take(indices).tobytes()


def _merged(cells: np.ndarray) -> np.ndarray:
    """Sort and deduplicate cells by bins and label, summing the weights of duplicates."""
    cells = cells.take(np.lexsort([cells["label"], *cells["bins"].T]))
    is_first = np.ones(len(cells), bool)
    is_first[1:] = (cells["bins"][1:] != cells["bins"][:-1]).any(axis=1) | (
        cells["label"][1:] != cells["label"][:-1]
    )
    unique_cells = cells.take(np.flatnonzero(is_first))
    unique_cells["weight"] = np.bincount(np.cumsum(is_first) - 1, cells["weight"])
    return unique_cells


def _poisson_table() -> np.ndarray:
    """Build a lookup table of 2**16 equally likely Poisson(1) samples to avoid computing one per row."""
    scaled_cdf = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(10)])
    return np.repeat(
        np.arange(10, dtype=np.uint8),
        np.diff(np.rint(scaled_cdf).astype(int), prepend=0),
    )


def _bagged(cells: np.ndarray, recipe: ForestSpec, tree: int, block: int) -> np.ndarray:
    """Draw a tree's bootstrap sample from one block. A cell's n Poisson(1) row weights sum to one Poisson(n) weight."""
    rng = np.random.default_rng([recipe.seed % 2**64, tree, block])
    multi_row_idx = np.flatnonzero(cells["weight"] > 1)
    weights = (
        _poisson_table()
        .take(rng.integers(2**16, size=len(cells), dtype=np.uint16))
        .astype(np.uint32)
    )
    weights[multi_row_idx] = rng.poisson(cells["weight"][multi_row_idx])
    sampled_idx = np.flatnonzero(weights > 0)
    bootstrap = cells.take(sampled_idx)
    bootstrap["weight"] = weights[sampled_idx]
    return bootstrap


def _allocate_nodes(ids: Sequence[int], recipe: ForestSpec) -> np.ndarray:
    nodes = np.zeros(len(ids), recipe.node_type)
    nodes["id"], nodes["feature"] = ids, -1
    return nodes


def _pack_nodes(node_bytes: bytes, recipe: ForestSpec) -> tuple[int, bytes]:
    """Return the node count and compressed bytes. The uncompressed data is mostly zero counts."""
    packed = len(node_bytes).to_bytes(8, "little") + pa.compress(
        node_bytes, "zstd", asbytes=True
    )
    return len(node_bytes) // recipe.node_type.itemsize, packed


def _unpack_nodes(parts: Iterable[bytes], recipe: ForestSpec) -> np.ndarray:
    buffers = (
        pa.decompress(
            part[8:], int.from_bytes(part[:8], "little"), "zstd", asbytes=True
        )
        for part in parts
    )
    return _concat_buffers(buffers, recipe.node_type)


def _can_split(nodes: np.ndarray, recipe: ForestSpec) -> np.ndarray:
    return (nodes["id"] < 2**recipe.max_depth) & (
        np.count_nonzero(nodes["counts"], axis=1) > 1
    )


def _sample_candidate_features(
    nodes: np.ndarray, n_features: int, recipe: ForestSpec, tree: int
) -> np.ndarray:
    """Sample candidate feature indices deterministically, as an array of shape ``(n_tried, n_nodes)``."""
    node_seeds = _splitmix64(
        _splitmix64(np.array([recipe.seed % 2**64], np.uint64))
        + np.uint64(tree << 32)
        + nodes["id"]
    )
    sort_keys = _splitmix64(
        node_seeds + np.arange(n_features, dtype=np.uint64)[:, None]
    )
    return np.argsort(sort_keys, axis=0)[: recipe.n_tried].copy()


class _Sample:
    """Cells stored as flat arrays, where ``at`` holds the index of each cell's current node."""

    def __init__(self, cells: np.ndarray) -> None:
        self.bins = cells["bins"].ravel()
        self.start = np.arange(len(cells)) * cells["bins"].shape[1]
        self.label = cells["label"].astype(np.intp)
        self.weight = cells["weight"].astype(float)
        self.at = np.zeros(len(cells), np.intp)
        self._keys = None

    def parts(self) -> Iterator[slice]:
        return (
            slice(start, start + _CACHED_CELLS)
            for start in range(0, len(self.at), _CACHED_CELLS)
        )

    def bins_of(self, features: np.ndarray, chunk: slice = slice(None)) -> np.ndarray:
        """Return each cell's bin for the feature selected at its node."""
        offsets = features.take(self.at[chunk], mode="wrap")
        offsets += self.start[chunk]
        return self.bins.take(offsets, mode="wrap")

    def step(self, nodes: np.ndarray, transitions: np.ndarray) -> None:
        """Route cells at node index n to ``transitions[2 * n]`` (left) or ``transitions[2 * n + 1]`` (right)."""
        features = np.maximum(nodes["feature"], 0).astype(np.intp)
        split_bins = nodes["bin"].astype(self.bins.dtype)
        for chunk in self.parts():
            node_idx = self.at[chunk]
            branch_idx = node_idx + node_idx
            branch_idx += self.bins_of(features, chunk) > split_bins.take(
                node_idx, mode="wrap"
            )
            transitions.take(branch_idx, out=node_idx, mode="wrap")

    def drop_finished(self) -> None:
        """Drop cells with node index -1, filling the gaps from the tail to avoid shifting the other cells."""
        gaps = np.flatnonzero(self.at < 0)
        n_active = len(self.at) - len(gaps)
        tail_idx = n_active + np.flatnonzero(self.at[n_active:] >= 0)
        arrays = (self.at, self.start, self.label, self.weight)
        for values in arrays:
            values[gaps[: len(tail_idx)]] = values[tail_idx]
        self.at, self.start, self.label, self.weight = (
            values[:n_active] for values in arrays
        )

    def full_histograms(
        self, candidates: np.ndarray, n_bins: int, n_classes: int
    ) -> Iterator[np.ndarray]:
        """Yield a dense histogram per candidate feature, with weights by class and slot (``node_idx * n_bins + bin``)."""
        n_slots = candidates.shape[1] * n_bins
        keys = (
            np.empty((len(candidates), len(self.at)), np.intp)
            if self._keys is None
            else self._keys
        )
        self._keys, keys = keys, keys[:, : len(self.at)]
        for chunk in self.parts():
            base_offsets = self.label[chunk] * n_slots + self.at[chunk] * n_bins
            for candidate_keys, features in zip(keys, candidates):
                np.add(
                    base_offsets,
                    self.bins_of(features, chunk),
                    out=candidate_keys[chunk],
                )
        for candidate_keys in keys:
            yield np.bincount(candidate_keys, self.weight, n_classes * n_slots).reshape(
                n_classes, -1
            )

    def histograms(
        self, candidates: np.ndarray, n_bins: int, n_classes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the non-empty slots and their weights per candidate feature. Most slots are empty in a deep tree."""
        n_slots = candidates.shape[1] * n_bins
        if n_slots * n_classes <= 4 * len(self.at):
            yield from map(
                _nonempty_slots, self.full_histograms(candidates, n_bins, n_classes)
            )
            return
        for features in candidates:
            cell_slots = self.at * n_bins + self.bins_of(features)
            is_occupied = np.zeros(n_slots, bool)
            is_occupied[cell_slots] = True
            slots = np.flatnonzero(is_occupied)
            slot_to_idx = np.empty(n_slots, np.int32)
            slot_to_idx[slots] = np.arange(len(slots))
            counts = np.bincount(
                self.label * len(slots) + slot_to_idx.take(cell_slots),
                self.weight,
                n_classes * len(slots),
            )
            yield slots, counts.reshape(n_classes, -1)


def _nonempty_slots(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots = np.flatnonzero(histogram.any(axis=0))
    return slots, histogram.take(slots, axis=1)


class _HistogramCache:
    """Cache of all feature histograms for a sample's upper nodes, used for histogram subtraction.

    A split counts only its smaller child by weight. The larger child reuses the parent's cache entry, minus its
    sibling's counts. While the cache is in use, the sample's ``at`` holds cache indices instead of node indices.
    """

    def __init__(self, sample: _Sample, shape: tuple[int, int, int, int]) -> None:
        padded_bins = np.zeros((len(sample.at), _WORD_FEATURES), np.uint8)
        for feature in range(shape[1]):
            padded_bins[:, feature] = sample.bins[feature :: shape[1]]
        self._sample = sample
        self._words = padded_bins.view("<u8").ravel()
        self._counts = np.zeros(shape, np.min_scalar_type(int(sample.weight.sum())))
        self._weight = sample.weight.astype(self._counts.dtype)
        self._class_start = sample.label * shape[3]
        self._places = np.zeros(1, np.intp)
        self._n_used = 1
        for chunk in sample.parts():
            self._add(self._words[chunk], self._class_start[chunk], self._weight[chunk])

    @classmethod
    def of(
        cls, sample: _Sample, view: BinnedView, recipe: ForestSpec
    ) -> _HistogramCache | None:
        """Build the cache for a root node, or return None if its cells don't fit a word or are too few to benefit."""
        entry_shape = len(view.cuts), recipe.n_classes, view.n_bins
        capacity = min(
            _KEPT_COUNTS_PER_CELL * len(sample.at) // math.prod(entry_shape),
            2**recipe.max_depth // 2,
        )
        fits_in_word = len(view.cuts) <= _WORD_FEATURES and view.n_bins <= _WORD_BINS
        return (
            cls(sample, (capacity, *entry_shape))
            if fits_in_word and capacity > 2
            else None
        )

    def _add(self, words: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> None:
        counts = self._counts.ravel()
        bins = words.view(np.uint8)
        for feature in range(self._counts.shape[1]):
            np.add.at(
                counts[feature * self._counts[0, 0].size :],
                offsets + bins[feature::_WORD_FEATURES],
                weights,
            )

    def histograms(
        self, candidates: np.ndarray, n_bins: int, n_classes: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the same histograms as ``_Sample.histograms``, read from the cache."""
        for features in candidates:
            rows = (
                self._places * self._counts.shape[1] + features
            ) * n_classes + np.arange(n_classes)[:, None]
            slots, counts = _nonempty_slots(
                self._counts.reshape(-1, n_bins)
                .take(rows, axis=0)
                .reshape(n_classes, -1)
            )
            yield slots, counts.astype(float)

    def has_room(self, is_splittable: np.ndarray) -> bool:
        return self._n_used + np.count_nonzero(
            is_splittable[::2] | is_splittable[1::2]
        ) <= len(self._counts)

    def step(
        self, nodes: np.ndarray, children: np.ndarray, is_splittable: np.ndarray
    ) -> None:
        """Advance the cache one level, from the nodes to their splittable children."""
        is_active = is_splittable[::2] | is_splittable[1::2]
        splits = np.flatnonzero(nodes["feature"] >= 0)[is_active]
        weights = children["counts"].sum(axis=1)
        is_left_smaller = (weights[::2] < weights[1::2])[is_active]
        parent_idx = self._places[splits]
        new_idx = self._n_used + np.arange(len(splits))
        # Adding a node's bias to a cell's packed bins sets a high bit only if the cell goes to the smaller child.
        biases = np.zeros(self._n_used, np.uint64)
        transitions = np.zeros(self._n_used, np.intp)
        byte_biases = _WORD_BINS - nodes["bin"][splits] + 128 * is_left_smaller
        biases[parent_idx], transitions[parent_idx] = (
            byte_biases.astype(np.uint64)
            << (8 * nodes["feature"][splits]).astype(np.uint64),
            new_idx,
        )
        for chunk in self._sample.parts():
            cache_idx = self._sample.at[chunk]
            words = self._words[chunk]
            move_flags = biases.take(cache_idx, mode="wrap")
            move_flags += words
            move_flags &= _HIGH_BITS
            moved_idx = np.flatnonzero(move_flags != 0)
            cache_idx[moved_idx] = offsets = transitions.take(
                cache_idx.take(moved_idx, mode="wrap"), mode="wrap"
            )
            offsets *= self._counts[0].size
            offsets += self._class_start[chunk].take(moved_idx, mode="wrap")
            self._add(
                words.take(moved_idx, mode="wrap"),
                offsets,
                self._weight[chunk].take(moved_idx, mode="wrap"),
            )
        self._counts[parent_idx] -= self._counts[
            self._n_used : self._n_used + len(new_idx)
        ]
        child_idx = np.where(
            is_left_smaller, [new_idx, parent_idx], [parent_idx, new_idx]
        ).T.ravel()
        self._places, self._n_used = child_idx[
            is_splittable[np.repeat(is_active, 2)]
        ], self._n_used + len(new_idx)

    def hand_back(self) -> None:
        """Convert the sample's cache indices back to node indices and drop cells outside the current nodes."""
        cache_to_node = np.full(self._n_used, -1)
        cache_to_node[self._places] = np.arange(len(self._places))
        self._sample.at = cache_to_node.take(self._sample.at)
        self._sample.drop_finished()


def _purity(counts: np.ndarray, impurity: str) -> np.ndarray:
    """Return the negative weighted impurity, omitting a term that is unchanged by splitting."""
    weight = np.maximum(counts.sum(axis=0), 1)
    if impurity == "gini":
        return np.einsum("ij,ij->j", counts, counts) / weight
    return np.einsum(
        "ij,ij->j", counts, np.log2(np.maximum(counts, 1))
    ) - weight * np.log2(weight)


def _split_nodes(
    nodes: np.ndarray,
    candidates: np.ndarray,
    histograms: Iterable[tuple],
    n_bins: int,
    recipe: ForestSpec,
) -> np.ndarray:
    """Set each node's class counts and best split (if any has gain) in place, and return the children in order."""
    best_left = np.zeros((recipe.n_classes, len(nodes)))
    totals = None
    for features, (slots, counts) in zip(candidates, histograms):
        if not len(slots):
            break
        node_idx = slots // n_bins
        starts = np.searchsorted(node_idx, np.arange(len(nodes)))
        if totals is None:
            totals = np.add.reduceat(counts, starts, axis=1)
            nodes["counts"], parent_purity = totals.T, _purity(totals, recipe.impurity)
            best_gain = np.where(
                _can_split(nodes, recipe), _MIN_GAIN * totals.sum(axis=0), np.inf
            )
        counts[:, starts[1:]] -= totals[:, :-1]
        left_counts = np.cumsum(counts, axis=1)
        purity = _purity(left_counts, recipe.impurity) + _purity(
            totals.take(node_idx, axis=1) - left_counts, recipe.impurity
        )
        max_purity = np.maximum.reduceat(purity, starts)
        max_idx = np.flatnonzero(purity == max_purity[node_idx])
        improved_idx = np.flatnonzero(max_purity - parent_purity > best_gain)
        best_idx = max_idx[np.searchsorted(max_idx, starts[improved_idx])]
        best_gain[improved_idx] = nodes["decrease"][improved_idx] = (
            max_purity - parent_purity
        )[improved_idx]
        nodes["feature"][improved_idx], nodes["bin"][improved_idx] = (
            features[improved_idx],
            slots[best_idx] % n_bins,
        )
        best_left[:, improved_idx] = left_counts[:, best_idx]
    splits = np.flatnonzero(nodes["feature"] >= 0)
    children = _allocate_nodes(
        (2 * nodes["id"][splits, None] + np.arange(2)).ravel(), recipe
    )
    children["counts"][::2] = best_left.T[splits]
    children["counts"][1::2] = nodes["counts"][splits] - best_left.T[splits]
    return children


def _grow_subtree(
    cells: np.ndarray, root_id: int, view: BinnedView, recipe: ForestSpec, tree: int
) -> bytes:
    """Grow the subtree at ``root_id`` breadth-first from its bootstrapped cells, and return the serialized nodes."""
    sample = _Sample(cells)
    nodes = _allocate_nodes([root_id], recipe)
    node_buffers = []
    cache = _HistogramCache.of(sample, view, recipe)
    while len(nodes):
        candidates = _sample_candidate_features(nodes, len(view.cuts), recipe, tree)
        histograms = (cache or sample).histograms(
            candidates, view.n_bins, recipe.n_classes
        )
        children = _split_nodes(nodes, candidates, histograms, view.n_bins, recipe)
        is_splittable = _can_split(children, recipe)
        node_buffers += [nodes.tobytes(), children[~is_splittable].tobytes()]
        if cache and not cache.has_room(is_splittable):
            cache.hand_back()
            cache = None
        if cache and is_splittable.any():
            cache.step(nodes, children, is_splittable)
        elif is_splittable.any():
            transitions = np.full(2 * len(nodes), -1)
            transitions[np.repeat(nodes["feature"] >= 0, 2)] = np.where(
                is_splittable, np.cumsum(is_splittable) - 1, -1
            )
            sample.step(nodes, transitions)
            sample.drop_finished()
        nodes = children[is_splittable]
    return b"".join(node_buffers)


def _sort_by_id(nodes: np.ndarray) -> np.ndarray:
    return nodes.take(np.argsort(nodes["id"]))


def _descend(sample: _Sample, nodes: np.ndarray, n_levels: int) -> None:
    """Route cells ``n_levels`` down a tree, stopping at leaves. ``nodes`` must be sorted by ID."""
    children = np.searchsorted(nodes["id"], 2 * nodes["id"])[:, None] + np.arange(2)
    transitions = np.where(
        nodes["feature"][:, None] < 0, np.arange(len(nodes))[:, None], children
    ).ravel()
    for _ in range(n_levels):
        sample.step(nodes, transitions)


def _arrow_schema(keys: Sequence[str]) -> pa.Schema:
    return pa.schema([*((key, pa.int64()) for key in keys), ("data", pa.binary())])


def _spark_schema(keys: Sequence[str]) -> str:
    return ", ".join([*(f"{key} bigint" for key in keys), "data binary"])


def _to_arrow_table(records: Iterable[tuple], keys: Sequence[str]) -> pa.Table:
    """Build an Arrow table from tuples of integer ``keys`` followed by a binary payload."""
    schema = _arrow_schema(keys)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def _flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], keys: Sequence[str]
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's columns as keyword arguments."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                for record in func(**batch.slice(row_idx, 1).to_pylist()[0]):
                    yield from _to_arrow_table([record], keys).to_batches()

    return rows.mapInArrow(map_batches, _spark_schema(keys))


def _flat_map_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    n_groups: int,
    func: Callable[..., Iterable[tuple]],
    keys: Sequence[str],
) -> DataFrame:
    """Flat-map ``func`` over each group and its key. Groups are small but expensive, so each task gets only a few."""
    groups = rows.repartition(3 * max(n_groups, 1), *group_cols).groupBy(*group_cols)
    return groups.applyInArrow(
        lambda key, group: _to_arrow_table(
            func(group, *(value.as_py() for value in key)), keys
        ),
        _spark_schema(keys),
    )


def build_binned_blocks(
    rows: DataFrame, features: Sequence[str], views: Sequence[BinnedView]
) -> DataFrame:
    """Bin rows into cells and materialize one row per ``view`` and ``block``.

    The input must have a ``label`` column of class indices and a ``fold`` column.
    """
    n_blocks = [view.n_blocks for view in views]

    def bin_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, labels, folds = (column.to_numpy() for column in batch.columns)
            for view_idx, view in enumerate(views):
                row_idx = np.flatnonzero((folds == view.fold) == view.held_out)
                cells = np.ones(len(row_idx), view.cell_type)
                hashes = np.zeros(len(row_idx), np.uint64)
                cells["label"] = labels[row_idx]
                for feature, (cuts, values) in enumerate(zip(view.cuts, columns)):
                    cells["bins"][:, feature] = np.searchsorted(cuts, values[row_idx])
                    hashes = _splitmix64(hashes + cells["bins"][:, feature])
                cells["weight"] = 1
                parts = _partition_by_key(
                    cells, (hashes % np.uint64(n_blocks[view_idx])).astype(np.intp)
                )
                records = (
                    (
                        view_idx,
                        block,
                        _merged(_concat_buffers([part], view.cell_type)).tobytes(),
                    )
                    for block, part in parts
                )
                yield from _to_arrow_table(records, ("view", "block")).to_batches()

    def merge_block(parts: pa.Table, view: int, block: int) -> list[tuple]:
        cells = _merged(
            _concat_buffers(parts["data"].to_pylist(), views[view].cell_type)
        )
        return [(view, block, len(cells), cells.tobytes())]

    rows = rows.select(
        *(F.col(name).cast("double") for name in features), "label", "fold"
    )
    partial_blocks = rows.mapInArrow(
        bin_and_partition, _spark_schema(("view", "block"))
    )
    n_groups = math.ceil(sum(n_blocks) / 3)
    return materialize(
        _flat_map_groups(
            partial_blocks,
            ("view", "block"),
            n_groups,
            merge_block,
            ("view", "block", "n_cells"),
        )
    )


def grow_trees(
    blocks: DataFrame, views: Sequence[BinnedView], recipes: Sequence[ForestSpec]
) -> DataFrame:
    """Train the forests and return rows of ``n_nodes`` packed nodes by ``forest`` (index into ``recipes``) and ``tree``."""
    cells_per_view = dict(blocks.groupBy("view").sum("n_cells").collect())
    max_task_cells = (
        TASK_CELLS
        * _TYPICAL_NUM_CLASSES
        // max(_TYPICAL_NUM_CLASSES, *(recipe.n_classes for recipe in recipes))
    )
    blocks = blocks.drop("n_cells")
    if max(cells_per_view[recipe.view] for recipe in recipes) <= max_task_cells:
        return _grow_from_roots(blocks, views, recipes)
    return _grow_subtrees(
        blocks,
        views,
        recipes,
        *_grow_top_levels(blocks, views, recipes, max_task_cells),
    )


def _grow_from_roots(
    blocks: DataFrame, views: Sequence[BinnedView], recipes: Sequence[ForestSpec]
) -> DataFrame:
    """Train whole trees when the root nodes fit in a task, sharing one copy of the cells among several trees.

    Forests with the same view and seed have identical bootstrap samples, so each sample is drawn only once.
    """
    spark, forest_groups = blocks.sparkSession, {}
    for forest, recipe in enumerate(recipes):
        forest_groups.setdefault(
            (recipe.view, recipe.seed, recipe.num_trees), []
        ).append(forest)
    trees_per_task = math.ceil(
        sum(recipe.num_trees for recipe in recipes)
        / (_TASKS_PER_CORE * usable_cores(spark))
    )
    tree_batches = [
        (view, forests, int(trees[0]), int(trees[-1]))
        for (view, _, n_trees), forests in forest_groups.items()
        for trees in np.array_split(
            np.arange(n_trees),
            min(n_trees, math.ceil(len(forests) * n_trees / trees_per_task)),
        )
    ]

    def train_batch(group: pa.Table) -> Iterator[tuple]:
        _, forests, first_tree, last_tree = tree_batches[group["grove"][0].as_py()]
        sampling_recipe = recipes[forests[0]]
        view = views[recipes[forests[0]].view]
        cells_by_block = {
            row["block"]: _concat_buffers([row["data"]], view.cell_type)
            for row in group.to_pylist()
        }
        for tree in range(first_tree, last_tree + 1):
            bootstrap = _concat_buffers(
                (
                    _bagged(cells, sampling_recipe, tree, block).data
                    for block, cells in cells_by_block.items()
                ),
                view.cell_type,
            )
            for forest in forests:
                yield forest, tree, *_pack_nodes(
                    _grow_subtree(bootstrap, 1, view, recipes[forest], tree),
                    recipes[forest],
                )

    # Partition directly by batch ID, as hash partitioning would leave most tasks idle and give others several batches.
    batch_views = [(batch_id, view) for batch_id, (view, *_) in enumerate(tree_batches)]
    replicated_blocks = blocks.join(
        F.broadcast(create_local_df(spark, batch_views, "grove int, view long")), "view"
    )
    groups = replicated_blocks.repartitionById(len(tree_batches), "grove").groupBy(
        "grove"
    )
    return groups.applyInArrow(
        lambda group: _to_arrow_table(train_batch(group), _TREE_KEYS),
        _spark_schema(_TREE_KEYS),
    )


def _route_to_leaves(cells: np.ndarray, top: np.ndarray, leaves: np.ndarray) -> _Sample:
    """Route cells through the partial tree ``top`` and keep those reaching ``leaves``, with ``at`` indexing ``leaves``."""
    sample = _Sample(cells)
    node_to_leaf = np.full(len(top), -1)
    _descend(sample, top, int(top["id"][-1]).bit_length() - 1)
    node_to_leaf[np.searchsorted(top["id"], leaves["id"])] = np.arange(len(leaves))
    sample.at = node_to_leaf[sample.at]
    sample.drop_finished()
    return sample


def _split_large_nodes(
    blocks: DataFrame,
    views: Sequence[BinnedView],
    recipes: Sequence[ForestSpec],
    partial_trees: Mapping,
    large_nodes: Mapping,
) -> list:
    """Split ``large_nodes`` using histograms summed across blocks. Return the updated nodes and children per tree."""

    def compute_histograms(view: int, block: int, data: bytes) -> Iterator[tuple]:
        cells = _concat_buffers([data], views[view].cell_type)
        n_bins = views[view].n_bins
        for (forest, tree), nodes in large_nodes.items():
            if (recipe := recipes[forest]).view == view:
                sample = _route_to_leaves(
                    _bagged(cells, recipe, tree, block),
                    partial_trees[forest, tree],
                    nodes,
                )
                candidates = _sample_candidate_features(
                    nodes, len(views[view].cuts), recipe, tree
                )
                yield forest, tree, np.array(
                    [*sample.full_histograms(candidates, n_bins, recipe.n_classes)],
                    float,
                ).tobytes()

    def sum_histograms(parts: pa.Table) -> np.ndarray:
        return sum(_concat_buffers([part.as_py()], float) for part in parts["data"])

    def pre_aggregate(parts: pa.Table, forest: int, tree: int, _: int) -> list[tuple]:
        return [(forest, tree, sum_histograms(parts).tobytes())]

    def aggregate_and_split(parts: pa.Table, forest: int, tree: int) -> list[tuple]:
        recipe = recipes[forest]
        view = views[recipes[forest].view]
        nodes = large_nodes[forest, tree].copy()
        totals = sum_histograms(parts).reshape(recipe.n_tried, recipe.n_classes, -1)
        candidates = _sample_candidate_features(nodes, len(view.cuts), recipe, tree)
        children = _split_nodes(
            nodes, candidates, map(_nonempty_slots, totals), view.n_bins, recipe
        )
        return [(forest, tree, nodes.tobytes() + children.tobytes())]

    keys = ("forest", "tree")
    n_groups = usable_cores(blocks.sparkSession)
    histograms = _flat_map_rows(blocks, compute_histograms, keys)
    n_blocks = max(view.n_blocks for view in views)
    # With many blocks, use a salted two-stage aggregation so no single task receives all of a tree's histograms.
    if (n_salts := math.isqrt(n_blocks)) > 8:
        salted_histograms = histograms.withColumn(
            "share", F.spark_partition_id() % n_salts
        )
        histograms = _flat_map_groups(
            salted_histograms, (*keys, "share"), n_groups * n_salts, pre_aggregate, keys
        )
    return _flat_map_groups(
        histograms, keys, n_groups, aggregate_and_split, keys
    ).collect()


def _grow_top_levels(
    blocks: DataFrame,
    views: Sequence[BinnedView],
    recipes: Sequence[ForestSpec],
    max_task_cells: int,
) -> tuple[dict, dict]:
    """Split all nodes that are too large for one task. Return the partial trees and their splittable leaves."""
    partial_trees = {
        (forest, tree): _allocate_nodes([1], recipe)
        for forest, recipe in enumerate(recipes)
        for tree in range(recipe.num_trees)
    }
    large_nodes = dict(partial_trees)
    small_nodes = {key: top[:0] for key, top in partial_trees.items()}
    while large_nodes:
        for forest, tree, data in _split_large_nodes(
            blocks, views, recipes, partial_trees, large_nodes
        ):
            key, recipe = (forest, tree), recipes[forest]
            updates = _concat_buffers([data], recipe.node_type)
            children = updates[len(large_nodes.pop(key)) :]
            partial_trees[key] = _sort_by_id(
                np.concatenate(
                    [
                        partial_trees[key][
                            ~np.isin(partial_trees[key]["id"], updates["id"])
                        ],
                        updates,
                    ]
                )
            )
            children = children[_can_split(children, recipe)]
            is_large = children["counts"].sum(axis=1) > max_task_cells
            small_nodes[key] = np.concatenate([small_nodes[key], children[~is_large]])
            if is_large.any():
                large_nodes[key] = children[is_large]
    return partial_trees, small_nodes


def _grow_subtrees(
    blocks: DataFrame,
    views: Sequence[BinnedView],
    recipes: Sequence[ForestSpec],
    partial_trees: Mapping,
    small: Mapping,
) -> DataFrame:
    """Shuffle each tree's bootstrapped cells by the node in ``small`` they reach, and train a subtree from each node."""

    def partition_by_subtree(view: int, block: int, data: bytes) -> Iterator[tuple]:
        cells = _concat_buffers([data], views[view].cell_type)
        for (forest, tree), nodes in small.items():
            if recipes[forest].view == view and len(nodes):
                bootstrap = _bagged(cells, recipes[forest], tree, block)
                sample = _route_to_leaves(bootstrap, partial_trees[forest, tree], nodes)
                for node_idx, part in _partition_by_key(
                    bootstrap.take(sample.start // len(views[view].cuts)), sample.at
                ):
                    yield forest, tree, int(nodes["id"][node_idx]), part

    def train_subtree(
        parts: pa.Table, forest: int, tree: int, root_id: int
    ) -> list[tuple]:
        recipe = recipes[forest]
        view = views[recipes[forest].view]
        node_bytes = _grow_subtree(
            _concat_buffers(parts["data"].to_pylist(), view.cell_type),
            root_id,
            view,
            recipe,
            tree,
        )
        return [(forest, tree, *_pack_nodes(node_bytes, recipe))]

    keys = ("forest", "tree", "root")
    n_groups = sum(map(len, small.values())) // 3
    subtrees = _flat_map_groups(
        _flat_map_rows(blocks, partition_by_subtree, keys),
        keys,
        n_groups,
        train_subtree,
        _TREE_KEYS,
    )
    top_level_records = (
        (
            *key,
            *_pack_nodes(
                top[~np.isin(top["id"], small[key]["id"])].tobytes(), recipes[key[0]]
            ),
        )
        for key, top in partial_trees.items()
    )
    return subtrees.union(
        create_local_df(
            blocks.sparkSession, top_level_records, _spark_schema(_TREE_KEYS)
        )
    )


def impurity_decreases(
    trees: DataFrame, recipe: ForestSpec, features: Sequence[str]
) -> DataFrame:
    """Return partial sums of ``impurity_decrease`` by ``tree_id`` and ``feature`` for one forest's packed trees."""
    features = list(features)

    def sum_by_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, data in zip(batch["tree"].to_pylist(), batch["data"]):
                nodes = _unpack_nodes([data.as_py()], recipe)
                sums = np.bincount(
                    nodes["feature"] + 1, nodes["decrease"], len(features) + 1
                )[1:]
                yield pa.record_batch(
                    {
                        "tree_id": [tree] * len(sums),
                        "feature": features,
                        "impurity_decrease": sums,
                    }
                )

    return trees.mapInArrow(
        sum_by_feature, "tree_id bigint, feature string, impurity_decrease double"
    )


def walking_arrays(
    parts: Sequence[bytes], view: BinnedView, recipe: ForestSpec
) -> dict[str, np.ndarray]:
    """Unpack all parts of a tree into the traversal arrays expected by ``tree_walks.PackedTrees``."""
    nodes = _sort_by_id(_unpack_nodes(parts, recipe))
    is_leaf = nodes["feature"] < 0
    feature_idx = np.maximum(nodes["feature"], 0)
    counts = nodes["counts"]
    is_pure = is_leaf & (np.count_nonzero(counts, axis=1) == 1)
    is_impure = is_leaf & ~is_pure
    class_probs = counts[is_impure] / np.maximum(
        counts[is_impure].sum(axis=1, keepdims=True), 1
    )
    # Sorted by ID, the root comes first, followed by the pair of children of each internal node in order.
    transitions = np.full((len(nodes), 3), len(nodes), np.int32)
    transitions[~is_leaf, 1:] = np.arange(1, len(nodes)).reshape(-1, 2)
    return {
        "roots": np.zeros(1, np.intp),
        "is_end": np.append(is_leaf, True),
        "column": feature_idx,
        "threshold": np.where(
            is_leaf, np.nan, view.thresholds[feature_idx, nodes["bin"]]
        ),
        "next": transitions,
        "sole_class": np.where(is_pure, counts.argmax(axis=1), -1).astype(np.int32),
        "share_row": np.append(np.cumsum(is_impure) - 1, len(class_probs)),
        "shares": np.concatenate([class_probs, np.zeros((1, recipe.n_classes))]),
    }


def node_table(
    trees: DataFrame,
    view: BinnedView,
    recipe: ForestSpec,
    class_names: Sequence[str],
    features: Sequence[str],
    schema: str,
) -> DataFrame:
    """Unpack one forest's trees into one row per node, with thresholds in the original feature units."""
    thresholds, class_names, features = (
        view.thresholds,
        list(class_names),
        list(features),
    )

    def to_record_batch(tree: int, nodes: np.ndarray) -> pa.RecordBatch:
        ids = nodes["id"].astype(np.int64)
        id_offset = tree << 32
        is_leaf = nodes["feature"] < 0
        class_probs = nodes["counts"] / np.maximum(
            nodes["counts"].sum(axis=1, keepdims=True), 1
        )
        offsets = pa.array(np.arange(len(nodes) + 1) * recipe.n_classes, pa.int32())
        columns = {
            "node_id": id_offset + ids,
            "tree_id": np.full(len(nodes), tree),
            "node_depth": (np.frexp(ids)[1] - 1).astype(np.int32),
            "feature": pa.array(features).take(
                pa.array(nodes["feature"].copy(), mask=is_leaf)
            ),
            "threshold": pa.array(
                thresholds[nodes["feature"], nodes["bin"]], mask=is_leaf
            ),
            "left_id": pa.array(id_offset + 2 * ids, mask=is_leaf),
            "right_id": pa.array(id_offset + 2 * ids + 1, mask=is_leaf),
            "leaf_class": pa.array(class_names).take(
                pa.array(class_probs.argmax(axis=1), mask=~is_leaf)
            ),
            "is_root": ids == 1,
            "class_shares": pa.ListArray.from_arrays(
                offsets, pa.array(class_probs.ravel())
            ),
            "impurity_decrease": pa.array(nodes["decrease"].copy(), mask=is_leaf),
        }
        return pa.record_batch(columns)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, data in zip(batch["tree"].to_pylist(), batch["data"]):
                nodes = _unpack_nodes([data.as_py()], recipe)
                yield from (
                    to_record_batch(tree, nodes[start : start + 20_000])
                    for start in range(0, len(nodes), 20_000)
                )

    return trees.mapInArrow(unpack_batches, schema)


def preorder_table(trees: DataFrame, view: BinnedView, recipe: ForestSpec) -> DataFrame:
    """Unpack one forest's trees into one row per node, with ``id`` as the zero-based pre-order index within its tree.

    ``feature``, ``left`` and ``right`` are -1 for leaves. ``gain`` is the impurity decrease per row.
    """

    def unpack_tree(parts: pa.Table) -> pa.Table:
        nodes = _sort_by_id(_unpack_nodes(parts["data"].to_pylist(), recipe))
        ids = nodes["id"].astype(np.int64)
        # IDs shifted to the same bit length sort left to right. The stable sort keeps a parent before its tied left child.
        order = np.argsort(ids << (32 - np.frexp(ids)[1]), kind="stable")
        preorder_ids = np.empty(len(nodes), np.int32)
        children = np.full((len(nodes), 2), -1, np.int32)
        preorder_ids[order] = np.arange(len(nodes))
        children[nodes["feature"] >= 0] = preorder_ids[1:].reshape(-1, 2)
        nodes, (left, right) = nodes.take(order), children[order].T.copy()
        weight = nodes["counts"].sum(axis=1)
        class_probs = nodes["counts"] / np.maximum(weight, 1)[:, None]
        impurity_terms = (
            1 - class_probs
            if recipe.impurity == "gini"
            else -np.log2(np.where(class_probs > 0, class_probs, 1))
        )
        offsets = pa.array(np.arange(len(nodes) + 1) * recipe.n_classes, pa.int32())
        columns = {
            "tree_id": np.full(len(nodes), parts["tree_id"][0].as_py(), np.int32),
            "id": np.arange(len(nodes), dtype=np.int32),
            "feature": nodes["feature"].copy(),
            "threshold": view.thresholds[nodes["feature"], nodes["bin"]],
            "left": left,
            "right": right,
            "counts": pa.ListArray.from_arrays(
                offsets, pa.array(nodes["counts"].ravel())
            ),
            "n_rows": weight.astype(np.int64),
            "prediction": class_probs.argmax(axis=1).astype(float),
            "impurity": (class_probs * impurity_terms).sum(axis=1),
            "gain": nodes["decrease"] / np.maximum(weight, 1),
        }
        return pa.table(columns)

    tree_parts = trees.select(F.col("tree").cast("int").alias("tree_id"), "data")
    return (
        tree_parts.repartitionById(recipe.num_trees, "tree_id")
        .groupBy("tree_id")
        .applyInArrow(
            unpack_tree,
            "tree_id int, id int, feature int, threshold double, left int, right int, counts array<double>, "
            "n_rows bigint, prediction double, impurity double, gain double",
        )
    )


def count_predictions(
    trees: DataFrame,
    blocks: DataFrame,
    views: Sequence[BinnedView],
    recipes: Sequence[ForestSpec],
    trials: Sequence[tuple[int, int, int, int]],
) -> DataFrame:
    """Compute confusion matrix counts (``n_rows``) by ``trial``, ``label`` and ``prediction``.

    Each trial ``(forest, view, depth, n_trees)`` scores a view with the forest's first ``n_trees``, truncated at ``depth``.
    """
    spark = trees.sparkSession
    keys = ("forest", "view", "block")
    assignments = {
        (forest, view, block)
        for forest, view, *_ in trials
        for block in range(views[view].n_blocks)
    }
    assignments_df = F.broadcast(
        create_local_df(
            spark, sorted(assignments), "forest long, view long, block long"
        )
    )
    cells_df = blocks.join(assignments_df, ["view", "block"]).select(
        *keys, F.lit(-1).cast("long").alias("tree"), "data"
    )

    def score_block(group: pa.Table, forest: int, view: int, _: int) -> Iterator[tuple]:
        recipe = recipes[forest]
        tree_ids = group["tree"].to_numpy()

        def iter_buffers(tree: int) -> Iterator[bytes]:
            return (
                group["data"][int(row_idx)].as_py()
                for row_idx in np.flatnonzero(tree_ids == tree)
            )

        trial_params = {
            trial_id: trial[2:]
            for trial_id, trial in enumerate(trials)
            if trial[:2] == (forest, view)
        }
        sample = _Sample(_concat_buffers(iter_buffers(-1), views[view].cell_type))
        depths = sorted({depth for depth, _ in trial_params.values()})
        votes = {
            depth: np.zeros((len(sample.at), recipe.n_classes)) for depth in depths
        }
        for tree in range(recipe.num_trees):
            nodes, sample.at = _sort_by_id(
                _unpack_nodes(iter_buffers(tree), recipe)
            ), np.zeros_like(sample.at)
            class_probs = nodes["counts"] / np.maximum(
                nodes["counts"].sum(axis=1, keepdims=True), 1
            )
            for prev_depth, depth in zip([0, *depths], depths):
                _descend(sample, nodes, depth - prev_depth)
                votes[depth] += class_probs.take(sample.at, axis=0)
            for trial_id in (
                trial_id
                for trial_id, (_, n_trees) in trial_params.items()
                if n_trees == tree + 1
            ):
                confusion_keys = sample.label * recipe.n_classes + votes[
                    trial_params[trial_id][0]
                ].argmax(axis=1)
                counts = np.bincount(confusion_keys, sample.weight).astype(np.int64)
                for confusion_key in np.flatnonzero(counts).tolist():
                    yield trial_id, *divmod(confusion_key, recipe.n_classes), int(
                        counts[confusion_key]
                    ), b""

    scoring_df = (
        trees.drop("n_nodes").join(assignments_df, "forest").unionByName(cells_df)
    )
    counts_df = _flat_map_groups(
        scoring_df,
        keys,
        len(assignments),
        score_block,
        ("trial", "label", "prediction", "n_rows"),
    )
    return counts_df.groupBy("trial", "label", "prediction").agg(
        F.sum("n_rows").alias("n_rows")
    )
