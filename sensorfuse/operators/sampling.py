"""Hash-based sampling, train/test splits and validation folds.

``key_cols`` defines the sampling unit: a pair id samples every row independently, including
duplicates, while a reading key assigns all rows with that key to the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.draws import STABLE_BUCKETS, stable_bucket, hash_uniform
from sensorfuse.schema import READING_KEY
from sensorfuse.settings import FOLDS, SEED, TRAIN_FRACTION

TRAIN = "train"
TEST = "test"


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"a share of the rows must lie between 0 and 1, not {fraction}"
        )


def in_sample(
    *key_cols: Column | str, fraction: float, seed: int = SEED, purpose: str = "sample"
) -> Column:
    """Return a predicate that is true with probability ``fraction``.

    For the same seed and purpose, smaller samples are subsets of larger ones.
    """
    _validate_fraction(fraction)
    return (
        F.lit(True)
        if fraction == 1
        else hash_uniform(*key_cols, purpose=purpose, seed=seed) < fraction
    )


def nested_samples(
    df: DataFrame, *key_cols: Column | str, fractions: Sequence[float], seed: int = SEED
) -> DataFrame:
    """Draw one sample per fraction in a single pass, identifying each sample by a ``fraction`` column."""
    largest_sample = df.filter(in_sample(*key_cols, fraction=max(fractions), seed=seed))
    exploded = largest_sample.select(
        F.explode(F.lit([float(frac) for frac in fractions])).alias("fraction"), "*"
    )
    return exploded.filter(
        hash_uniform(*key_cols, purpose="sample", seed=seed) < F.col("fraction")
    )


def random_split_column(
    *key_cols: Column | str, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return a column that is 'train' with probability ``train_share`` and 'test' otherwise."""
    is_train = in_sample(*key_cols, fraction=train_share, seed=seed, purpose="split")
    return F.when(is_train, TRAIN).otherwise(TEST)


def random_fold(
    *key_cols: Column | str, folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Return a uniformly distributed, zero-based validation fold index."""
    return (hash_uniform(*key_cols, purpose="fold", seed=seed) * folds).cast("int")


def stable_split_column(
    train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign 'train' or 'test' by reading key alone, so the split is stable across appends and table rewrites."""
    _validate_fraction(train_share)
    bucket = stable_bucket(*READING_KEY, salt="split", seed=seed)
    return F.when(bucket < round(train_share * STABLE_BUCKETS), TRAIN).otherwise(TEST)


def assign_stable_folds(
    examples: DataFrame,
    train_share: float = TRAIN_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add the split column ``side`` and, for training rows, ``fold``. Both depend only on the reading key."""
    fold = (stable_bucket(*READING_KEY, salt="fold", seed=seed) % folds).cast("int")
    with_split = examples.withColumn("side", stable_split_column(train_share, seed))
    return with_split.withColumn("fold", F.when(F.col("side") == TRAIN, fold))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and test sets using its ``side`` column."""
    return df.filter(F.col("side") == TRAIN), df.filter(F.col("side") == TEST)
