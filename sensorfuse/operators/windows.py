"""Aggregate readings into time windows, which describe an activity better than individual readings do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_present
from sensorfuse.functions.values import round_down
from sensorfuse.schema import FEATURES, RECORDING_KEY

WINDOW_NS = 2_000_000_000
WINDOW_KEY = (*RECORDING_KEY, "window_start")
MEANS = tuple(f"{name}_mean" for name in FEATURES)
STDDEVS = tuple(f"{name}_stddev" for name in FEATURES)


def summarise_windows(examples: DataFrame, window_ns: int = WINDOW_NS) -> DataFrame:
    """Compute ``n_pairs``, ``activity``, ``MEANS`` and ``STDDEVS`` per recording and window of accelerometer time.

    The activity is the mode, with ties broken alphabetically. Pairs without an accelerometer timestamp are dropped.
    All aggregates support partial aggregation, so a stuck clock does not cause data skew.
    """
    if window_ns < 1:
        raise ValueError("a window must last at least a nanosecond")
    valid_df = examples.filter(all_present("creation_time_a"))
    return valid_df.groupBy(
        *RECORDING_KEY,
        round_down(F.col("creation_time_a"), window_ns).alias("window_start"),
    ).agg(
        F.count("*").alias("n_pairs"),
        F.mode("activity", deterministic=True).alias("activity"),
        *(F.avg(axis).alias(name) for axis, name in zip(FEATURES, MEANS, strict=True)),
        *(
            F.stddev_pop(axis).alias(name)
            for axis, name in zip(FEATURES, STDDEVS, strict=True)
        ),
    )
