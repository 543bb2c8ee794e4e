"""Cluster bootstrap confidence intervals for accuracy, resampling by subject rather than by row.

Subjects with identical counts are interchangeable, so they are first aggregated into profiles, and each run's
profiles are hash-partitioned into blocks. Each resample is a two-stage multinomial draw, first across blocks and
then across the profiles in each block, which is exactly equivalent to sampling all subjects with replacement.
Every block recomputes the first stage from the run's seed, so blocks can be processed independently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.operators.run_reports import count_correct
from sensorfuse.settings import SEED
from sensorfuse.sources.scratch import materialize

RESAMPLES = 1_000
PROFILES_PER_BLOCK = 2_000


def bootstrap_accuracy_intervals(
    prediction_log: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = RESAMPLES,
    seed: int = SEED,
    profiles_per_block: int = PROFILES_PER_BLOCK,
) -> DataFrame:
    """Return each run's subject count, accuracy and percentile bootstrap confidence interval."""
    profiles = materialize(
        count_correct(prediction_log, "run_id", "subject")
        .groupBy("run_id", "n_rows", "correct_rows")
        .agg(F.count("*").alias("subjects"))
    )
    correct_rows, n_rows = (
        F.sum(F.col(name) * F.col("subjects")) for name in ("correct_rows", "n_rows")
    )
    run_stats = profiles.groupBy("run_id").agg(
        F.sum("subjects").alias("n_subjects"),
        (correct_rows / n_rows).alias("accuracy"),
        F.ceil(F.count("*") / profiles_per_block).alias("n_blocks"),
    )
    block_profiles = profiles.join(
        run_stats.select("run_id", "n_blocks"), "run_id"
    ).withColumn(
        "block", F.pmod(F.xxhash64("n_rows", "correct_rows"), F.col("n_blocks"))
    )
    run_window = Window.partitionBy("run_id").orderBy("block")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_metadata = (
        block_profiles.groupBy("run_id", "block")
        .agg(F.sum("subjects").alias("subjects"))
        .select(
            "run_id",
            "block",
            (F.row_number().over(run_window) - 1).alias("position"),
            F.collect_list("subjects").over(full_run_window).alias("block_sizes"),
        )
    )

    def resample_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        run_id, position, sizes = (
            block_pdf[name].iloc[0] for name in ("run_id", "position", "block_sizes")
        )
        run_seed = [seed % 2**64, int(run_id) % 2**64]
        block_draws = np.random.default_rng([0, *run_seed]).multinomial(
            sizes.sum(), sizes / sizes.sum(), n_resamples
        )
        sorted_profiles = block_pdf.sort_values(["n_rows", "correct_rows"])
        probs = sorted_profiles["subjects"].to_numpy() / sizes[position]
        profile_draws = np.random.default_rng([1 + position, *run_seed]).multinomial(
            block_draws[:, position], probs
        )
        totals = {
            name: profile_draws @ sorted_profiles[name].to_numpy()
            for name in ("n_rows", "correct_rows")
        }
        return pd.DataFrame(
            {"run_id": run_id, "resample": np.arange(n_resamples), **totals}
        )

    resampled_accuracies = (
        block_profiles.join(block_metadata, ["run_id", "block"])
        .groupBy("run_id", "block")
        .applyInPandas(
            resample_block,
            "run_id bigint, resample bigint, n_rows bigint, correct_rows bigint",
        )
        .groupBy("run_id", "resample")
        .agg((F.sum("correct_rows") / F.sum("n_rows")).alias("resampled"))
    )
    tail = (1 - confidence) / 2
    bounds = resampled_accuracies.groupBy("run_id").agg(
        F.percentile("resampled", [tail, 1 - tail]).alias("bounds")
    )
    return run_stats.join(bounds, "run_id").select(
        "run_id",
        "n_subjects",
        "accuracy",
        F.col("bounds")[0].alias("accuracy_low"),
        F.col("bounds")[1].alias("accuracy_high"),
    )
