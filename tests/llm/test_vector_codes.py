import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from sensorfuse.llm import vector_codes
from sensorfuse.llm.queries import embedding_codes
from sensorfuse.llm.vector_codes import (
    BOUNDS_DTYPE,
    compress_vectors,
    update_assignments,
)
from sensorfuse.sources.scratch import create_local_df
from sensorfuse.sources.tables import read_table
from tests.comparing import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def reference_codes(
    vectors: list[list[int]], n_subspaces: int, n_centroids: int, n_iterations: int
) -> tuple[list, list, list]:
    """Return codes, errors and codebooks from brute-force k-means per subspace, using arbitrary-precision integers."""
    points = np.array(vectors, object).reshape(len(vectors), n_subspaces, -1)
    codebooks = points[:n_centroids].swapaxes(0, 1).copy()
    for iteration in range(n_iterations + 1):
        distances = ((points[:, :, None] - codebooks) ** 2).sum(axis=-1)
        codes = distances.argmin(axis=-1)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]):
            if iteration < n_iterations and len(
                members := points[codes[:, subspace] == centroid, subspace]
            ):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    return (
        [bytes(code.tolist()) for code in codes],
        distances.min(axis=-1).sum(axis=-1).tolist(),
        codebooks.tolist(),
    )


@pytest.mark.parametrize("reach", [2, 5000, 2**61], ids=["ties", "ordinary", "huge"])
def test_codes_match_brute_force_k_means(spark, reach):
    vectors = np.random.default_rng(1).integers(-reach, reach, (300, 6)).tolist()
    rows = [*enumerate(vectors), *[(299, vectors[-1])] * 150]
    compressed = compress_vectors(
        create_local_df(spark, rows[::-1], VECTORS_SCHEMA).repartition(3),
        parts=3,
        entries=5,
        rounds=4,
    )
    codes, errors, codebooks = reference_codes([vector for _, vector in rows], 3, 5, 4)
    assert compressed.codebooks.tolist() == codebooks
    assert_same_rows(
        compressed.rows,
        zip(
            (row[0] for row in rows), codes, (e if e < 2**63 else None for e in errors)
        ),
    )
    # Distance bounds cannot resolve a tie between two centroids, so tied subvectors are always rescanned.
    assert (
        compressed.rescans[0]
        == 3 * len(rows)
        > (1 if reach == 2 else 2) * compressed.rescans[-1]
    )


def test_oscillating_centroid_does_not_trigger_rescan(monkeypatch):
    history = np.array([[[30 * (step % 2)], [100]] for step in range(8)])

    def count_rescans() -> list[int]:
        bounds = np.zeros(1, BOUNDS_DTYPE)
        return [
            update_assignments(np.array([[90]]), bounds, history[: step + 1])
            for step in range(8)
        ]

    def sum_displacements(history: np.ndarray) -> np.ndarray:
        displacements = np.abs(
            np.diff(history[..., 0], axis=0, append=history[-1:, :, 0])
        )
        return np.cumsum(displacements[::-1], axis=0)[::-1]

    assert count_rescans() == [1] + [0] * 7
    monkeypatch.setattr(vector_codes, "net_displacements", sum_displacements)
    assert sum(count_rescans()) > 1


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, [9, 9, 9]), (2, None), (3, [1, None]), (5, []), (4, [4])]
    vectors = create_local_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS bounds", "3 AS code", "4 AS `a.b`"
    )
    compressed = compress_vectors(vectors, parts=2, rounds=1)
    assert compressed.codebooks.tolist() == [
        [[4, 0], [0, 0], [9, 9]],
        [[0, 0], [0, 0], [9, 0]],
    ]
    assert compressed.rows.columns == [
        "vec_id",
        "row",
        "bounds",
        "a.b",
        "code",
        "error",
    ]
    codes = {4: b"\0\0", 5: b"\1\0", None: b"\2\2"}
    assert_same_rows(
        compressed.rows, [(vec_id, 1, 2, 4, code, 0) for vec_id, code in codes.items()]
    )
    assert compress_vectors(
        vectors.filter("vec_id = 4"), rounds=2
    ).rows.first().code == bytes(8)
    empty = compress_vectors(vectors.filter("vec_id = 2"))
    assert empty.rows.count() == empty.codebooks.size == 0


def test_embedding_codes_query_matches_reference(spark, small_study, tmp_path):
    embeddings_df = read_table(spark, small_study, "embeddings")
    rows = [
        (*row[:2], None if row.vec_id % 3 == 0 else row.label)
        for row in sorted(embeddings_df.collect())
    ]
    invalid_rows = [
        (-1, None, 1),
        (-2, [math.nan] * 64, 1),
        (-3, [0.0] * 63 + [math.inf], 1),
        (-4, [None] * 64, 1),
    ]
    create_local_df(spark, rows + invalid_rows, embeddings_df.schema).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    codes, errors, codebooks = reference_codes(
        [[math.floor(4096 * x) for x in row[1]] for row in rows], 8, 16, 6
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    expected = [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_same_rows(embedding_codes(spark, str(tmp_path)), expected)
