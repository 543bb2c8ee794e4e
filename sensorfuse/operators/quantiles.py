"""Compute exact quantiles for many columns at once, without a global sort or collecting all rows.

A small sample provides bucket boundaries for each column. The first pass counts the rows per bucket to find the buckets
containing the quantiles, and the second collects only those. The sample affects how much data is collected, but never
the result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of rows a task aggregates at a time; much larger than the number of buckets.
_COUNTED_ROWS = 250_000

# Serialize this module's helpers with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def quantile_positions(n_rows: int, bins: int) -> np.ndarray:
    """Return the index in sorted order of each bin's upper boundary, excluding the last bin."""
    return np.ceil(np.arange(1, bins) / bins * n_rows).astype(int) - 1


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= _COUNTED_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _count_keys(
    batches: Iterator[pa.RecordBatch],
    marks: Sequence[np.ndarray],
    bucket_masks: Sequence[np.ndarray] | None,
) -> Iterator[pa.RecordBatch]:
    """Yield partial row counts ``n`` per ``feature``, ``fold`` and ``key``.

    ``marks`` holds each feature's bucket boundaries. If ``bucket_masks`` is None, the keys are bucket indices;
    otherwise they are the values in the selected buckets.
    """
    for table in _coalesce_batches(batches):
        folds = table["fold"].to_numpy().astype(np.int32)
        for fold in np.unique(folds):
            row_indices = np.flatnonzero(folds == fold)
            for feature_idx, edges in enumerate(marks):
                values = np.sort(table.column(feature_idx).to_numpy().take(row_indices))
                buckets = np.searchsorted(edges, values)
                keys = (
                    buckets.astype(float)
                    if bucket_masks is None
                    else values[bucket_masks[feature_idx][buckets]]
                )
                keys, counts = np.unique(keys, return_counts=True)
                columns = (
                    np.full(len(keys), feature_idx),
                    np.full(len(keys), fold),
                    keys,
                    counts,
                )
                yield pa.record_batch(list(columns), ["feature", "fold", "key", "n"])


def exact_quantiles(
    rows: DataFrame,
    features: Sequence[str],
    specs: Sequence[tuple[int, int]],
    n_rows: int,
) -> list[list[list[float]]]:
    """For each ``(fold, bins)`` in ``specs``, return every feature's quantiles over stored rows outside that fold."""
    rows = rows.select(*(F.col(name).cast("double") for name in features), "fold")
    sample_size = math.sqrt(n_rows * max(bins for _, bins in specs))
    sample = rows.sample(min(1.0, sample_size / max(n_rows, 1)), seed=0).toArrow()
    boundaries = [np.unique(sample[name].to_numpy()) for name in features]

    def collect_counts(
        bucket_masks: list[np.ndarray] | None,
    ) -> list[tuple[np.ndarray, ...]]:
        """Collect each feature's folds, ascending keys and row counts, by bucket or by value in selected buckets."""
        partial_counts = rows.mapInArrow(
            lambda batches: _count_keys(batches, boundaries, bucket_masks),
            "feature bigint, fold int, key double, n bigint",
        )
        counts = partial_counts.groupBy("feature", "fold", "key").agg(F.sum("n"))
        feature_ids, *columns = (
            column.to_numpy() for column in counts.toArrow().sort_by("key").columns
        )
        return [
            tuple(column[feature_ids == i] for column in columns)
            for i in range(len(boundaries))
        ]

    bucket_masks = [np.zeros(len(edges) + 1, bool) for edges in boundaries]
    locations = {}
    for feature_idx, (folds, buckets, counts) in enumerate(collect_counts(None)):
        for fold, bins in specs:
            sizes = np.bincount(
                buckets.astype(int),
                counts * (folds != fold),
                len(bucket_masks[feature_idx]),
            ).astype(int)
            ranks = quantile_positions(sizes.sum(), bins)[: bins if sizes.any() else 0]
            target_buckets = np.searchsorted(np.cumsum(sizes), ranks, "right")
            bucket_masks[feature_idx][target_buckets] = True
            locations[feature_idx, fold, bins] = sizes, ranks, target_buckets

    quantiles = {spec: [] for spec in specs}
    for feature_idx, (folds, values, counts) in enumerate(collect_counts(bucket_masks)):
        for fold, bins in quantiles:
            sizes, ranks, target_buckets = locations[feature_idx, fold, bins]
            adjusted_ranks = (
                ranks - np.cumsum(sizes * ~bucket_masks[feature_idx])[target_buckets]
            )
            value_indices = np.searchsorted(
                np.cumsum(counts * (folds != fold)), adjusted_ranks, "right"
            )
            quantiles[fold, bins].append(values[value_indices].tolist())
    return [quantiles[spec] for spec in specs]
