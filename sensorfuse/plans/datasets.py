"""Build ML datasets from fused rows: samples, splits, the label vocabulary and the feature matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfuse.operators import fusion, labels, sampling
from sensorfuse.operators.pair_sampling import draw_fused
from sensorfuse.schema import EXAMPLE_COLUMNS, READING_KEY
from sensorfuse.settings import FOLDS, SEED, TRAIN_FRACTION, TRIAL_FRACTION
from sensorfuse.sources.tables import read_sensors

SAMPLE_FRACTIONS = (TRIAL_FRACTION, 0.1)


def bernoulli_sample(
    spark: SparkSession,
    data_dir: str,
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Take a Bernoulli sample of the fused rows at each fraction, to reduce training cost."""
    sampled = draw_fused(*read_sensors(spark, data_dir), max(fractions), seed)
    return sampling.nested_samples(
        sampled, "pair_id", fractions=fractions, seed=seed
    ).drop("pair_id")


def key_sample_fusion(
    spark: SparkSession,
    data_dir: str,
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Sample the reading keys at each fraction and return their fused rows.

    Both sensors are filtered to the same keys before the join, so only the sample is shuffled.
    """
    is_sampled = sampling.in_sample(*READING_KEY, fraction=max(fractions), seed=seed)
    accel, gyro = read_sensors(spark, data_dir)
    fused = fusion.fuse(accel.filter(is_sampled), gyro.filter(is_sampled)).select(
        *EXAMPLE_COLUMNS
    )
    return sampling.nested_samples(fused, *READING_KEY, fractions=fractions, seed=seed)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each example independently to a train or test ``side`` that is deterministic across reads."""
    split_col = sampling.random_split_column(
        "pair_id", train_share=train_share, seed=seed
    )
    examples = fusion.drop_incomplete(
        fusion.fuse_identified(*read_sensors(spark, data_dir))
    )
    return examples.select(*EXAMPLE_COLUMNS, split_col.alias("side"))


def stable_split_and_folds(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign splits and validation folds by reading key, so they are stable across clusters and as data is added."""
    examples = fusion.fuse_examples(*read_sensors(spark, data_dir)).select(
        *READING_KEY, "activity"
    )
    return sampling.assign_stable_folds(examples, train_share, folds, seed)


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes of the fused rows, indexed by descending frequency."""
    return labels.learn_vocabulary(
        fusion.count_fused_by_key(*read_sensors(spark, data_dir)), F.col("n_rows")
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each example as a class index and a feature array of its six axes."""
    vocabulary = label_vocabulary(spark, data_dir)
    return labels.assemble_matrix(
        fusion.fuse_examples(*read_sensors(spark, data_dir)), vocabulary
    )
