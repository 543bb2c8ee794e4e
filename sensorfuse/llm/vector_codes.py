"""Product quantisation: compress vectors to one codebook index per subvector, using k-means with norm-of-sum bounds.

Each subvector stores an upper bound on the distance to its assigned centroid and a lower bound on the distance to all
other centroids, each stamped with the round in which it was last exact. All previous codebooks are retained, so a bound
is loosened by the centroids' net displacement since that round. This is tighter than summing the per-round
displacements, which partly cancel (Newling and Fleuret, "Fast k-means with accurate bounds", 2016). Only subvectors
whose bounds overlap are rescanned against every centroid, and the result is identical to standard k-means.

Each round is a single pass that does not shuffle the vectors, and its output is written to scratch storage. Only the
per-centroid sums are aggregated and collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorfuse.sources.scratch import scratch_folder, write_and_read

BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper_stamp", "u1"),
        ("lower_stamp", "u1"),
        ("upper", "<f4"),
        ("lower", "<f4"),
    ]
)
# Bounds are widened by this relative margin, which exceeds the floating-point rounding error.
ROUNDING_MARGIN = 2.0**-20
ROW_BATCH_SIZE = 4096

_STATE_SCHEMA = "vector array<long>, bounds binary, totals array<decimal(38, 0)>"
_CODE_SCHEMA = "code binary, error long"


@dataclass(frozen=True)
class CompressedVectors:
    """The encoded ``rows``, the ``codebooks`` shaped (subvector, centroid, dimension), and the rescans per round."""

    rows: DataFrame
    codebooks: np.ndarray
    rescans: list[int]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis, falling back to Python integers if int64 could overflow."""
    max_diff = sum(
        float(np.abs(side, dtype=float).max(initial=0)) for side in (left, right)
    )
    if left.shape[-1] * max_diff**2 >= 2**62:
        return ((left.astype(object) - right.astype(object)) ** 2).sum(axis=-1)
    diffs = left - right
    return np.einsum("...i,...i->...", diffs, diffs)


def _distance_upper_bound(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float)) * (1 + ROUNDING_MARGIN)


def _distance_lower_bound(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float)) * (1 - ROUNDING_MARGIN)


def net_displacements(history: np.ndarray) -> np.ndarray:
    """Return each centroid's net displacement since each round of one codebook, indexed by (round, centroid)."""
    return _distance_upper_bound(_squared_distances(history, history[-1]))


def update_assignments(
    points: np.ndarray, bounds: np.ndarray, history: np.ndarray
) -> int:
    """Update the points' ``BOUNDS_DTYPE`` records in place for the latest codebook and return the rescan count."""
    current_round = len(history) - 1
    codebook = history[-1]
    displacements = net_displacements(history)
    ranked = np.sort(np.pad(displacements, ((0, 0), (1, 0))), axis=1)
    max_other_displacement = np.where(
        displacements == ranked[:, -1:], ranked[:, -2:-1], ranked[:, -1:]
    )
    lower = (
        bounds["lower"] - max_other_displacement[bounds["lower_stamp"], bounds["entry"]]
    )

    # Recheck equal bounds too: they may hide a tie, which goes to the lower centroid index.
    candidates = np.flatnonzero(
        bounds["upper"] + displacements[bounds["upper_stamp"], bounds["entry"]] >= lower
    )
    bounds["upper"][candidates] = _distance_upper_bound(
        _squared_distances(points[candidates], codebook[bounds["entry"][candidates]])
    )
    bounds["upper_stamp"][candidates] = current_round
    candidates = candidates[bounds["upper"][candidates] >= lower[candidates]]

    for rows in np.array_split(candidates, len(candidates) // ROW_BATCH_SIZE + 1):
        distances = _squared_distances(points[rows, None], codebook)
        two_nearest = np.sort(distances, axis=1)[:, :2]
        bounds["entry"][rows], bounds["lower_stamp"][rows] = (
            distances.argmin(axis=1),
            current_round,
        )
        bounds["upper"][rows] = _distance_upper_bound(two_nearest[:, 0])
        bounds["lower"][rows] = (
            _distance_lower_bound(two_nearest[:, 1]) if len(codebook) > 1 else math.inf
        )
    return len(candidates)


def _split_subvectors(vectors: pa.Array, n_parts: int, width: int) -> np.ndarray:
    """Zero-pad the vectors and reshape them to (row, subvector, dimension)."""
    matrix = np.zeros((len(vectors), n_parts * width), np.int64)
    matrix[np.arange(n_parts * width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix.reshape(len(vectors), n_parts, width)


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    ).cast(pa.binary())


def _assign_batch(
    batch: pa.RecordBatch, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a batch's subvectors, their bounds under the latest codebooks, and the rescan count."""
    _, n_parts, _, width = history.shape
    subvectors = _split_subvectors(batch["vector"], n_parts, width)
    bounds = np.frombuffer(
        bytearray().join(batch["bounds"].to_pylist()), BOUNDS_DTYPE
    ).reshape(-1, n_parts)
    return (
        subvectors,
        bounds,
        sum(
            update_assignments(subvectors[:, i], bounds[:, i], history[:, i])
            for i in range(n_parts)
        ),
    )


def _schema_with_row(state: DataFrame, ddl: str) -> StructType:
    return StructType([state.schema["row"], *StructType.fromDDL(ddl)])


def _update_state(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Update the bounds and add partial aggregates.

    Only the first row of each batch has ``totals``: each centroid's sums and count, followed by the rescan count.
    """
    _, n_parts, n_centroids, width = history.shape

    def assign_and_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subvectors, bounds, rescans = _assign_batch(batch, history)
            dtype = (
                np.int64
                if np.abs(subvectors, dtype=float).max() * len(subvectors) < 2**62
                else object
            )
            sums = np.zeros((n_parts, n_centroids, width + 1), dtype)
            with_counts = np.pad(
                subvectors, ((0, 0), (0, 0), (0, 1)), constant_values=1
            ).astype(dtype, copy=False)
            np.add.at(sums, (np.arange(n_parts), bounds["entry"]), with_counts)
            totals = [[*sums.ravel().tolist(), rescans]] + [None] * (
                len(subvectors) - 1
            )
            updated = batch.drop_columns("bounds").append_column(
                "bounds", _to_binary_array(bounds)
            )
            yield updated.append_column(
                "totals", pa.array(totals, pa.list_(pa.decimal128(38)))
            )

    return state.select("row", "vector", "bounds").mapInArrow(
        assign_and_aggregate, _schema_with_row(state, _STATE_SCHEMA)
    )


def _update_codebooks(
    state: DataFrame, codebooks: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the codebooks with each centroid set to the floored mean of its subvectors, and the rescan count."""
    total_rows = (
        state.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect()
    )
    *sums, rescans = (int(total) for _, total in sorted(total_rows))
    sums = np.array(sums, object).reshape(*codebooks.shape[:2], -1)
    counts = sums[..., -1:]
    return (
        np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks).astype(
            np.int64
        ),
        rescans,
    )


def _encode_vectors(state: DataFrame, history: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subvectors, bounds, _ = _assign_batch(batch, history)
            decoded = history[-1][np.arange(subvectors.shape[1]), bounds["entry"]]
            errors = _squared_distances(
                subvectors.reshape(len(subvectors), -1),
                decoded.reshape(len(subvectors), -1),
            )
            errors = pa.array(errors, pa.int64(), mask=errors >= 2**63)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "code": _to_binary_array(bounds["entry"]),
                    "error": errors,
                }
            )

    return state.select("row", "vector", "bounds").mapInArrow(
        encode, _schema_with_row(state, _CODE_SCHEMA)
    )


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> CompressedVectors:
    """Replace each vector with its ``code`` (one byte per subvector) and its squared reconstruction ``error``.

    Vectors must contain integers; see ``top_k.quantise``. Each codebook is initialised from the corresponding subvector
    of the first ``entries`` vectors ordered by id (nulls last, then by vector), or of all vectors if there are fewer.
    Each round assigns every subvector to its nearest centroid, breaking ties by lowest index, and moves each non-empty
    centroid to the floored mean of its subvectors.

    Rows whose vector is null or contains a null are dropped. Vectors are zero-padded to a common length divisible by
    ``parts``. Rows are not deduplicated. An error that overflows int64 is null. Empty input gives empty codebooks.
    """
    if parts < 1 or not 1 <= entries <= 256 or not 0 <= rounds <= 255:
        raise ValueError(
            "there must be at least 1 part, 1 to 256 entries and 0 to 255 rounds"
        )
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<long>")
    valid_rows = vectors.filter(
        F.forall(vector, lambda component: component.isNotNull())
    )
    width = max(
        1, math.ceil((valid_rows.agg(F.max(F.size(vector))).first()[0] or 0) / parts)
    )
    seeds = (
        valid_rows.orderBy(F.asc_nulls_last(id_col), vector)
        .limit(entries)
        .select(vector)
        .collect()
    )
    history = _split_subvectors(
        pa.array([row[0] for row in seeds], pa.list_(pa.int64())), parts, width
    ).swapaxes(0, 1)[None]

    # Zero bounds cannot prune anything, so the first round scans every subvector.
    state = valid_rows.select(
        F.struct("*").dropFields(vector_col, "code", "error").alias("row"),
        vector.alias("vector"),
        F.lit(bytes(parts * BOUNDS_DTYPE.itemsize)).alias("bounds"),
    )
    rescans, folders = [], []
    for _ in range(rounds if seeds else 0):
        folders.append(scratch_folder(spark))
        state = write_and_read(_update_state(state, history), folders[-1] / "state")
        codebooks, n_rescanned = _update_codebooks(state, history[-1])
        history = np.concatenate([history, codebooks[None]])
        rescans.append(n_rescanned)
        if len(folders) > 1:
            folders.pop(0).remove()
    encoded = _encode_vectors(state, history).select("row.*", "code", "error")
    encoded = write_and_read(encoded, scratch_folder(spark) / "codes")
    for folder in folders:
        folder.remove()
    return CompressedVectors(encoded, history[-1], rescans)
