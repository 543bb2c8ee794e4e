"""Exact top-k inner product search using Fagin's no-random-access (NRA) algorithm.

Candidates are hash-partitioned into blocks once. Each block stores one list of candidates per dimension, sorted by
descending magnitude and only ever scanned sequentially. Scanned entries give a partial score, and unread entries are
bounded by the magnitude at each list's current depth, which gives lower and upper bounds on the score. A candidate is
pruned once its upper bound falls below the query's k-th best lower bound, including results from the task's earlier
blocks. A query terminates as soon as only k candidates remain, and exact scores are computed only for those.

Queries are broadcast in batches of bounded size, and each batch scans the materialized blocks without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_and_read,
)

# Bounds are checked after scanning these fractions of each list.
PRUNING_CHECKPOINTS = (0.5, 0.875, 0.94, 0.97, 1.0)
QUERY_BATCH_SIZE = 32
# Track bounds for all (query, candidate) pairs until less than this fraction remains, then only for the remainder.
SPARSE_FRACTION = 0.05
SENTINEL_SCORE = -(2**62)


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


@dataclass(frozen=True)
class SortedLists:
    """A block's per-dimension values (``entries``) and candidate indices (``owners``), by descending magnitude."""

    owners: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, candidates: np.ndarray) -> SortedLists:
        indices = np.argsort(-np.abs(candidates.T), axis=1, kind="stable").astype(
            np.int32
        )
        return cls(indices, np.take_along_axis(candidates.T, indices, axis=1))

    @cached_property
    def readings(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each checkpoint: the scan depth, each candidate's newly read entries, and bounds on its unread ones."""
        (n_dims, n), checkpoints, depth = self.entries.shape, [], 0
        unread = np.ones((n, n_dims), bool)
        for next_depth in sorted(
            {math.ceil(fraction * n) for fraction in PRUNING_CHECKPOINTS}
        ):
            new_entries = np.zeros((n, n_dims), np.int64)
            indices = self.owners[:, depth:next_depth], np.arange(n_dims)[:, None]
            new_entries[indices], unread[indices], depth = (
                self.entries[:, depth:next_depth],
                False,
                next_depth,
            )
            checkpoints.append(
                (depth, new_entries, unread * np.abs(self.entries[:, depth - 1]))
            )
        return checkpoints

    @cached_property
    def doubt_norms(self) -> list[np.ndarray]:
        """For each checkpoint, a slightly padded upper bound on the L2 norm of each candidate's unread entries."""
        return [
            np.linalg.norm(unread_bounds, axis=1) * (1 + 1e-9)
            for _, _, unread_bounds in self.readings
        ]

    @cached_property
    def vectors(self) -> np.ndarray:
        return sum(new_entries for _, new_entries, _ in self.readings)


def _rank_within_query(query_indices: np.ndarray) -> np.ndarray:
    """Return each pair's zero-based rank within its query. Pairs must be sorted by query."""
    return np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)


def _prune_candidates(
    queries: np.ndarray,
    lists: SortedLists,
    excluded: np.ndarray,
    best_scores: np.ndarray,
) -> tuple:
    """Scan until few pairs remain. Return the checkpoint index and each pair's query, candidate and partial score."""
    (n_dims, n), k = lists.entries.shape, best_scores.shape[1]
    score_bound = (
        n_dims
        * np.abs(queries, dtype=float).max()
        * np.abs(lists.entries[:, 0], dtype=float).max()
    )
    if score_bound >= 2**60:
        raise OverflowError(
            "the inner products of these vectors may not fit in 64 bits"
        )
    # Both dtypes are exact here, but float64 uses BLAS.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    partial = np.zeros((len(queries), n), dtype)
    norms = np.linalg.norm(queries, axis=1)
    partial[np.flatnonzero(excluded >= 0), excluded[excluded >= 0]] = SENTINEL_SCORE
    for checkpoint, (depth, new_entries, _) in enumerate(lists.readings):
        partial += queries.astype(dtype) @ new_entries.T.astype(dtype)
        margin = np.ceil(np.outer(norms, lists.doubt_norms[checkpoint])).astype(
            dtype, copy=False
        )
        lower = np.hstack([partial - margin, best_scores.astype(dtype)])
        lower.partition(n, axis=1)
        active = partial + margin >= np.maximum(lower[:, -k, None], SENTINEL_SCORE // 2)
        if np.count_nonzero(active) < SPARSE_FRACTION * active.size or depth == n:
            return checkpoint, *np.nonzero(active), partial[active].astype(np.int64)


def search_block(
    queries: np.ndarray,
    lists: SortedLists,
    excluded: np.ndarray,
    best_scores: np.ndarray,
) -> tuple:
    """Find the candidates that may be in each query's top k, given the k ``best_scores`` from other blocks.

    ``excluded`` holds the candidate index to skip for each query, or -1 for none. Returns the query index, candidate
    index and exact score of each remaining pair, and the scan depth reached for each query.
    """
    start, query, candidate, partial = _prune_candidates(
        queries, lists, excluded, best_scores
    )
    k = best_scores.shape[1]
    depths = np.zeros(len(queries), np.int64)
    results = []
    for checkpoint, (depth, new_entries, unread_bounds) in enumerate(
        lists.readings[start:], start
    ):
        if checkpoint > start:
            partial = partial + np.einsum(
                "ij,ij->i", queries[query], new_entries[candidate]
            )
        margin = np.einsum("ij,ij->i", np.abs(queries)[query], unread_bounds[candidate])
        groups = np.append(query, np.repeat(np.arange(len(queries)), k))
        lower = np.append(partial - margin, best_scores)
        order = np.lexsort((-lower, groups))
        threshold = lower[order][_rank_within_query(groups[order]) == k - 1]
        active = partial + margin >= threshold[query]
        resolved = (np.bincount(query[active], minlength=len(queries)) <= k) | (
            depth == len(new_entries)
        )
        depths[resolved & (depths == 0)] = depth
        results.append(
            (query[active & resolved[query]], candidate[active & resolved[query]])
        )
        query, candidate, partial = (
            values[active & ~resolved[query]] for values in (query, candidate, partial)
        )
        if not len(query):
            break
    query, candidate = map(np.concatenate, zip(*results))
    return (
        query,
        candidate,
        np.einsum("ij,ij->i", queries[query], lists.vectors[candidate]),
        depths,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a matrix with one zero-padded row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _deduplicate_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Drop rows containing nulls and keep the vector that sorts first for each id."""
    df = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _build_sorted_blocks(candidates: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per block, holding its ascending ``ids`` and its serialised ``SortedLists``."""

    def sort_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        arrays = {
            "ids": block["id"].to_numpy(),
            **vars(SortedLists.of(_to_padded_matrix(block["vector"]))),
        }
        return pa.table({name: [values.tobytes()] for name, values in arrays.items()})

    # Blocks are compute-heavy for their size in bytes, so the partitions must not be coalesced by size.
    n_partitions = min(
        n_blocks, int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = candidates.withColumn(
        "block", F.pmod(F.xxhash64("id"), n_blocks)
    ).repartition(n_partitions, "block")
    return partitioned.groupBy("block").applyInArrow(
        sort_block, "ids binary, owners binary, entries binary"
    )


def _top_k_per_partition(
    blocks: DataFrame, queries: pa.Table, k: int, exclude_own_id: bool
) -> DataFrame:
    """Compute and materialize each partition's top k candidates for every query in a batch."""
    broadcast = blocks.sparkSession.sparkContext.broadcast(
        (queries["id"].to_numpy(), _to_padded_matrix(queries["vector"]))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors = broadcast.value
        best_scores = np.full((len(query_ids), k), SENTINEL_SCORE)
        best_ids = np.zeros((len(query_ids), k), np.int64)
        for block in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        ):
            ids = np.frombuffer(block["ids"], np.int64)
            arrays = np.frombuffer(block["owners"], np.int32), np.frombuffer(
                block["entries"], np.int64
            )
            # Dimensions present on only one side do not contribute to the score.
            lists = SortedLists(
                *(values.reshape(-1, len(ids))[: vectors.shape[1]] for values in arrays)
            )
            self_indices = np.searchsorted(ids, query_ids).clip(max=len(ids) - 1)
            excluded = np.where(
                (ids[self_indices] == query_ids) & exclude_own_id, self_indices, -1
            )
            for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
                chunk = slice(start, start + QUERY_BATCH_SIZE)
                query_vectors = vectors[chunk, : len(lists.owners)]
                query, candidate, scores, _ = search_block(
                    query_vectors, lists, excluded[chunk], best_scores[chunk]
                )
                query = np.append(query, np.repeat(np.arange(len(excluded[chunk])), k))
                scores = np.append(scores, best_scores[chunk])
                merged_ids = np.append(ids[candidate], best_ids[chunk])
                order = np.lexsort((merged_ids, -scores, query))
                top_indices = order[_rank_within_query(query[order]) < k].reshape(-1, k)
                best_scores[chunk], best_ids[chunk] = (
                    scores[top_indices],
                    merged_ids[top_indices],
                )
        valid = best_scores > SENTINEL_SCORE
        yield pa.record_batch(
            {
                "query_id": query_ids[np.nonzero(valid)[0]],
                "candidate_id": best_ids[valid],
                "score": best_scores[valid],
            }
        )

    results = materialize(
        blocks.mapInArrow(
            search_partition, "query_id long, candidate_id long, score long"
        )
    )
    broadcast.destroy()
    return results


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 4096,
    exclude_own_id: bool = True,
    batch_bytes: int = 64 << 20,
) -> DataFrame:
    """Return (query_id, rank, candidate_id, score) for each query's ``k`` highest inner products.

    Ties are broken by the smaller id. Vectors must hold integers; see ``quantise``. Rows with a null id, vector or
    component are ignored, duplicate ids keep the vector that sorts first, and shorter vectors are zero-padded. The job
    fails with an ``OverflowError`` if a score could reach 2**60. Each block has about ``block_rows`` candidates and
    each batch about ``batch_bytes`` of queries. Both are hash-partitioned by id, so identical vectors cause no skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    output_path = scratch_folder(queries.sparkSession) / "best"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "candidate_id")
    )
    with scratch_scope():
        n_blocks = max(1, math.ceil(candidates.count() / block_rows))
        blocks = materialize(
            _build_sorted_blocks(
                _deduplicate_vectors(candidates, id_col, vector_col), n_blocks
            )
        )
        query_vectors = materialize(_deduplicate_vectors(queries, id_col, vector_col))
        n_queries, n_dims = query_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        n_batches = max(
            1, math.ceil(8 * n_queries * ((n_dims or 0) + 2 * k) / batch_bytes)
        )
        batches = (
            query_vectors.filter(F.pmod(F.xxhash64("id"), n_batches) == i).toArrow()
            for i in range(n_batches)
        )
        results = reduce(
            DataFrame.union,
            (
                _top_k_per_partition(blocks, batch, k, exclude_own_id)
                for batch in batches
            ),
        )
        ranked = results.select("query_id", rank.alias("rank"), "candidate_id", "score")
        return write_and_read(ranked.filter(F.col("rank") <= k), output_path)
