"""Clean the two sensor tables and fuse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorfuse.concurrency import usable_cores
from sensorfuse.operators import cleaning, fusion
from sensorfuse.schema import FUSED_COLUMNS, READING_KEY
from sensorfuse.settings import PREVIEW_ROWS
from sensorfuse.sources.reports import write_report
from sensorfuse.sources.scratch import (
    get_observed_metrics,
    output_folder,
    create_local_df,
    write_and_read,
)
from sensorfuse.sources.tables import read_sensors

# The fused view is the joined view filtered to matching labels, so one scan of the joined view counts both.
# The row of zeros ensures a grand total row even when the join is empty.
_COVERAGE_SQL = f"""
WITH per_subject AS (
    SELECT model, activity, subject, count(*) AS joined_rows, count_if(labels_agree) AS fused_rows
    FROM {fusion.JOINED_VIEW}
    GROUP BY model, activity, subject
), totals AS (
    SELECT model, activity, sum(joined_rows) AS joined_rows, sum(fused_rows) AS fused_rows,
           count(DISTINCT CASE WHEN fused_rows > 0 THEN subject END) AS n_subjects
    FROM per_subject
    GROUP BY CUBE (model, activity)
    UNION ALL
    SELECT NULL, NULL, 0, 0, 0
)
SELECT model, activity, sum(joined_rows) AS joined_rows, sum(fused_rows) AS fused_rows,
       sum(n_subjects) AS n_subjects
FROM totals
GROUP BY model, activity
"""


def sensor_fusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the sensors' clean readings by key, write the pairs with matching labels to ``fused``, and return them.

    The join runs once. The report contains the row count in ``summary`` and the first rows in ``preview``. The joined
    and fused rows are also registered as the temp views ``joined_readings`` and ``fused_readings``.
    """
    folder = output_folder(spark, "sensor_fusion", output_dir)
    observation = Observation()
    # A sort-merge join already produces this order, so no extra sort is needed.
    pairs = fusion.register_views(*read_sensors(spark, data_dir)).sortWithinPartitions(
        *fusion.RECORDING_SORT_KEY
    )
    fused = write_and_read(
        pairs.observe(observation, F.count("*").alias("fused_rows")), folder / "fused"
    )
    fused.createOrReplaceTempView(fusion.FUSED_VIEW)
    summary = create_local_df(
        spark,
        [(get_observed_metrics(observation).get("fused_rows", 0),)],
        "fused_rows bigint",
    )
    # Each task sends its top rows to a single final task, so coalesce to avoid one task per file.
    preview = fusion.preview(
        fusion.filter_leading_key_range(fused).coalesce(usable_cores(spark))
    )
    write_report(folder, summary=summary, preview=preview)
    return fused


def sensor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of clean readings, including label mismatches, to inspect what fusion drops."""
    return fusion.join_clean_readings(*read_sensors(spark, data_dir)).select(
        *FUSED_COLUMNS
    )


def fused_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fused rows without materializing the pairs."""
    return fusion.count_fused_rows(*read_sensors(spark, data_dir))


def fused_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of the first fused rows, ordered by recording and sample index."""
    return fusion.preview(fusion.fuse(*read_sensors(spark, data_dir)), rows)


def clean_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's readings that have all three axes and a label, for analyses that need no join."""
    readings = cleaning.union_sensors(*read_sensors(spark, data_dir))
    return cleaning.drop_time_columns(cleaning.clean_readings(readings)).select(
        "sensor", *READING_KEY, "x", "y", "z", "gt"
    )


def label_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label agreement flag and the reconciled label for each pair of raw readings."""
    pairs = fusion.reconcile_labels(fusion.join_sensors(*read_sensors(spark, data_dir)))
    return pairs.select(*READING_KEY, "gt_a", "gt_g", "labels_agree", "activity")


def fused_view_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the temp views for joined row, fused row and subject counts per phone model and activity, with totals."""
    fusion.register_views(*read_sensors(spark, data_dir))
    return spark.sql(_COVERAGE_SQL)
