"""Read and write job reports: small supplementary tables in the ``report`` directory of a job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.concurrency import run_concurrently
from sensorfuse.sources.folders import Location


def report_location(output_dir: Location, name: str) -> Location:
    return output_dir / "report" / name


def write_report(output_dir: Location, **tables: DataFrame) -> None:
    """Write each table as a single Parquet file under its name."""

    def write_table(name: str) -> None:
        tables[name].coalesce(1).write.parquet(report_location(output_dir, name).path)

    run_concurrently(output_dir.spark, write_table, list(tables))


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(report_location(Location(spark, output_dir), name).path)
