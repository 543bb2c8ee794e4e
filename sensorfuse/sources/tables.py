"""Read a study's Parquet tables, stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from sensorfuse.concurrency import run_concurrently
from sensorfuse.schema import (
    TIME_COLUMNS,
    CSV_HEADER,
    READING_COLUMNS,
    READING_SCHEMA,
    MissingColumnError,
)

ACCEL_TABLE = "phone_accel"
GYRO_TABLE = "phone_gyro"
LOG_TABLE = "prediction_log"
RUNS_TABLE = "model_runs"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored_row_id() -> Column:
    """Return a row ID for a Parquet scan, hashed from the file path and row index.

    It distinguishes duplicate rows and is stable across reads, so it can be used as a sort tiebreaker.
    """
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def read_sensor(spark: SparkSession, path: str, row_ids: bool = False) -> DataFrame:
    """Read a sensor table and conform it to ``READING_SCHEMA``, optionally adding a ``row_id``.

    Source columns may still use their CSV header names. Missing time columns are filled with nulls.
    """
    df = spark.read.parquet(path)
    if df.schema == READING_SCHEMA and not row_ids:
        return df
    id_columns = [stored_row_id().alias("row_id")] if row_ids else []
    stored_fields = {field.name: field for field in df.schema}
    header_names = dict(zip(READING_COLUMNS, CSV_HEADER.split(","), strict=True))
    resolved_fields = {
        name: stored_fields.get(name) or stored_fields.get(header_names[name])
        for name in READING_COLUMNS
    }
    missing_columns = [
        name
        for name, field in resolved_fields.items()
        if field is None and name not in TIME_COLUMNS
    ]
    if missing_columns:
        raise MissingColumnError(
            f"the sensor table at {path}", missing_columns, df.columns
        )

    def conform_column(field: StructField) -> Column | str:
        source = resolved_fields[field.name]
        if source and (source.name, source.dataType) == (field.name, field.dataType):
            return field.name
        return (
            (F.col(source.name) if source else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
        )

    return df.select(*map(conform_column, READING_SCHEMA), *id_columns)


def read_sensors(
    spark: SparkSession, data_dir: str, row_ids: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the study's accelerometer and gyroscope tables."""
    paths = [table_path(data_dir, name) for name in (ACCEL_TABLE, GYRO_TABLE)]
    return tuple(
        run_concurrently(spark, lambda path: read_sensor(spark, path, row_ids), paths)
    )
