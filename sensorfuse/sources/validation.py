"""Validate incoming CSV files. All functions expect lines with a ``line_no`` column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

from sensorfuse.functions.csv_fields import (
    NUMBER_TYPES,
    is_blank,
    split_fields,
    type_width,
)
from sensorfuse.functions.predicates import any_of
from sensorfuse.schema import READING_COLUMNS, READING_SCHEMA
from sensorfuse.sources.csv_files import FILE, holds_reading, typed_fields
from sensorfuse.sources.file_checks import LOADED, check_files
from sensorfuse.sources.folders import Location
from sensorfuse.sources.reports import write_report
from sensorfuse.sources.scratch import (
    cached,
    materialize,
    create_local_df,
    write_and_read,
)

ACCEPTED = "accepted"
IGNORED = "ignored"
BAD = "bad"


@dataclass(frozen=True)
class ValidationResult:
    """The quarantined lines and the line count per outcome."""

    bad_lines: DataFrame
    counts: dict[str, int]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``outcome``, typed fields and, for invalid lines, the first failure ``reason``."""
    fields = F.col("fields")
    parsed_lines = (
        lines.join(materialize(check_files(lines).select(*FILE, "status")), list(FILE))
        .withColumn("fields", split_fields(F.col("line_text")))
        .select("*", *typed_fields(fields))
    )

    def has_parse_error(data_type: DataType) -> Column:
        return any_of(
            (F.get(fields, index) != "") & F.col(column.name).isNull()
            for index, column in enumerate(READING_SCHEMA)
            if column.dataType == data_type
        )

    reason = (
        F.when(F.col("status") != LOADED, "bad_header")
        .when(~holds_reading(), None)
        .when(F.array_size(fields) != len(READING_COLUMNS), "field_count")
        .when(has_parse_error(LongType()), "bad_integer")
        .when(has_parse_error(DoubleType()), "bad_axis")
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), BAD)
        .when(holds_reading(), ACCEPTED)
        .otherwise(IGNORED)
    )
    return parsed_lines.withColumn("reason", reason).select(
        *FILE,
        "line_no",
        outcome.alias("outcome"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("line_text"),
        *READING_COLUMNS,
    )


def quarantine(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid readings to ``readings/sensor=...`` and invalid lines to ``quarantine`` under a new directory.

    The ``counts`` report contains the number of lines per outcome.
    """
    folder = Location(lines.sparkSession, output_dir)
    outcome = F.col("outcome")
    with cached(classify_lines(lines)) as classified_lines:
        valid_readings = classified_lines.filter(outcome == ACCEPTED).select(
            "sensor", *READING_COLUMNS
        )
        valid_readings.write.partitionBy("sensor").parquet((folder / "readings").path)
        invalid_lines = classified_lines.filter(outcome == BAD).select(
            *FILE, "line_no", "reason", "line_text"
        )
        quarantined_lines = write_and_read(invalid_lines, folder / "quarantine")
        counts = dict.fromkeys((ACCEPTED, IGNORED, BAD), 0) | dict(
            classified_lines.groupBy("outcome").count().collect()
        )
    write_report(
        folder,
        counts=create_local_df(
            lines.sparkSession, counts.items(), "outcome string, n_lines bigint"
        ),
    )
    return ValidationResult(quarantined_lines, counts)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column, using each file's first line as its header."""
    line, field = F.col("line_text"), F.col("field")
    headers = materialize(
        lines.groupBy(*FILE).agg(F.min_by(line, "line_no").alias("line_text"))
    )
    column_stats = (
        lines.filter(~is_blank(line))
        .join(headers, headers.columns, "left_anti")
        .select(*FILE, F.posexplode(split_fields(line)).alias("position", "field"))
        .filter(field != "")
        .groupBy(*FILE, "position")
        .agg(F.max(type_width(field)).alias("width"), F.count("*").alias("filled_rows"))
    )
    header_columns = headers.select(
        *FILE, F.posexplode(split_fields(line)).alias("position", "field")
    )
    type_names = F.lit([data_type.simpleString() for data_type in NUMBER_TYPES])
    return header_columns.join(column_stats, [*FILE, "position"], "left").select(
        *FILE,
        (F.col("position") + 1).alias("column_no"),
        F.nullif(field, F.lit("")).alias("column_name"),
        F.coalesce(F.get(type_names, F.col("width")), F.lit("string")).alias(
            "inferred_type"
        ),
        F.coalesce("filled_rows", F.lit(0)).alias("filled_rows"),
    )
