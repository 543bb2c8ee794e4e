"""Validate a delivery of CSV files stored as a table of raw lines.

For files on disk, pass ``number_lines(read_lines(...))`` to the same functions in ``sources.validation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.sources import validation
from sensorfuse.sources.scratch import output_folder
from sensorfuse.sources.tables import read_table


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid readings per sensor, quarantine invalid lines with a reason, and return the quarantined lines."""
    destination = output_folder(spark, "csv_quarantine", output_dir)
    return validation.quarantine(
        read_table(spark, data_dir, "csv_lines"), destination.path
    ).bad_lines


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to show where malformed values have turned a numeric column into a string."""
    return validation.infer_column_types(read_table(spark, data_dir, "csv_lines"))
