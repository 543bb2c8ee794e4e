"""Signal processing jobs: resampling, calibration and spectral analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.operators import calibration, resampling, spectrum
from sensorfuse.operators.cleaning import union_sensors
from sensorfuse.operators.windows import WINDOW_NS
from sensorfuse.sources.reports import report_location
from sensorfuse.sources.scratch import output_folder, write_and_read
from sensorfuse.sources.tables import read_sensors


def uniform_rate_resampling(
    spark: SparkSession,
    data_dir: str,
    tick_ns: int = resampling.TICK_NS,
    max_gap_ns: int = resampling.MAX_GAP_NS,
) -> DataFrame:
    """Resample both sensors to a uniform rate (50 Hz by default) to align them in time and weight phones equally."""
    return resampling.resample(*read_sensors(spark, data_dir), tick_ns, max_gap_ns)


def handset_calibration(
    spark: SparkSession,
    data_dir: str,
    rest_labels: Sequence[str] = calibration.REST_LABELS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return all readings of both sensors, corrected for each handset's calibration errors measured at rest.

    The report's ``handsets`` table contains the error estimates and the number of rows used for each.
    """
    readings = union_sensors(*read_sensors(spark, data_dir))
    errors_location = report_location(
        output_folder(spark, "handset_calibration", output_dir), "handsets"
    )
    errors = write_and_read(
        calibration.estimate_errors(readings, rest_labels), errors_location
    )
    return calibration.correct_readings(readings, errors)


def motion_spectrum(
    spark: SparkSession,
    data_dir: str,
    window_ns: int = WINDOW_NS,
    frequencies_hz: Sequence[float] = spectrum.FREQUENCIES_HZ,
) -> DataFrame:
    """Compute the power spectrum and dominant frequency per sensor, recording and time window."""
    return spectrum.power_spectra(
        union_sensors(*read_sensors(spark, data_dir)), window_ns, frequencies_hz
    )
