"""Compute the power spectrum and dominant frequency of each window, such as step rate or pedalling cadence.

Readings are irregularly sampled, so the Fourier sums are evaluated at their actual timestamps. The Fourier sum of a
mean-centred axis, divided by the row count, equals the covariance of the axis with the sinusoid. Spark computes
covariance with partial aggregation, so this takes one pass, never collects a window's rows in a single task, and avoids
skew from repeated timestamps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.values import nested_literal, round_down
from sensorfuse.operators.cleaning import filter_signal_readings
from sensorfuse.operators.windows import WINDOW_KEY, WINDOW_NS
from sensorfuse.schema import AXES

FREQUENCIES_HZ = tuple(step / 4 for step in range(1, 21))

# Powers of at least this fraction of the peak count as ties. A peak below POWER_FLOOR indicates no motion.
TIE_THRESHOLD_RATIO = 0.999999
POWER_FLOOR = 1e-12


def power_spectra(
    readings: DataFrame,
    window_ns: int = WINDOW_NS,
    frequencies_hz: Sequence[float] = FREQUENCIES_HZ,
) -> DataFrame:
    """Compute ``n_rows``, ``powers`` and ``dominant_hz`` per ``sensor``, recording and window.

    Powers are summed over the three axes and follow the order of ``frequencies_hz``. The dominant frequency is the
    lowest one tied for peak power, or null if the window has no motion or only one row. Rows with a null recording
    key, a null timestamp or non-finite axes are dropped. Gaps are not interpolated.
    """
    if window_ns < 1 or not frequencies_hz:
        raise ValueError(
            "a spectrum needs a window of at least a nanosecond and at least one frequency"
        )
    group_cols = ("sensor", *WINDOW_KEY)
    time = F.col("creation_time")
    frequencies = nested_literal(frequencies_hz, "array<double>")
    windowed = filter_signal_readings(readings).withColumn(
        "window_start", round_down(time, window_ns)
    )
    exploded = windowed.select(
        *group_cols,
        *AXES,
        "creation_time",
        F.posexplode(frequencies).alias("place", "hz"),
    )
    angle = 2 * math.pi * F.col("hz") * ((time - F.col("window_start")) / 1e9)
    power = sum(
        F.covar_pop(axis, basis) ** 2 for axis in AXES for basis in ("cosine", "sine")
    )
    spectra = (
        exploded.withColumns({"cosine": F.cos(angle), "sine": F.sin(angle)})
        .groupBy(*group_cols, "place")
        .agg(F.count("*").alias("n_rows"), power.alias("power"))
        .groupBy(*group_cols)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.sort_array(F.collect_list(F.struct("place", "power"))).alias("lines"),
        )
        .select(
            *group_cols,
            "n_rows",
            F.col("lines.power").alias("powers"),
            F.array_max("lines.power").alias("greatest"),
        )
    )
    peak_power = F.col("greatest")
    peak_freqs = F.zip_with(
        "powers",
        frequencies,
        lambda p, hz: F.when(p >= TIE_THRESHOLD_RATIO * peak_power, hz),
    )
    return spectra.withColumn(
        "dominant_hz", F.when(peak_power >= POWER_FLOOR, F.array_min(peak_freqs))
    ).drop("greatest")
