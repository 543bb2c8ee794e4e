"""Deterministic pseudorandom numbers derived from row keys.

``rand()``, ``sample()`` and ``randomSplit()`` depend on the order in which rows reach a task, and
after a shuffle that order changes when a task is retried. These values are hash-based, so executor
loss, repartitioning or rereading the data never changes a row's split assignment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STABLE_BUCKETS = 10_000

_MANTISSA_BITS = 53


def hash_uniform(*key_cols: Column | str, purpose: str, seed: int) -> Column:
    """Hash the key to a uniform value in [0, 1). Different ``purpose`` values give independent draws."""
    hashed = F.xxhash64(*key_cols, F.lit(seed).cast("long"), F.lit(purpose))
    return F.shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def stable_bucket(*key_cols: str, salt: str, seed: int) -> Column:
    """Hash the key's string form to a bucket in [0, ``STABLE_BUCKETS``), reproducible in any tool with MD5."""
    salted_key = F.concat_ws(
        "|",
        F.lit(salt),
        F.lit(str(seed)),
        *(F.col(name).cast("string") for name in key_cols),
    )
    return (
        F.conv(F.substring(F.md5(salted_key), 1, 8), 16, 10).cast("long")
        % STABLE_BUCKETS
    )
