"""Column names and schemas shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

ACCELEROMETER = "accelerometer"
GYROSCOPE = "gyroscope"
SENSORS = (ACCELEROMETER, GYROSCOPE)

# Suffix added to each sensor's columns when the two sensors are joined.
SUFFIXES = {ACCELEROMETER: "_a", GYROSCOPE: "_g"}

# A recording is one subject carrying one handset; a reading is one sample of a recording. Keys are not unique.
RECORDING_KEY = ("subject", "model", "device")
READING_KEY = ("sample_idx", *RECORDING_KEY)

TIME_COLUMNS = ("arrival_time", "creation_time")
AXES = ("x", "y", "z")
ACCEL_FEATURES = ("x_a", "y_a", "z_a")
GYRO_FEATURES = ("x_g", "y_g", "z_g")
FEATURES = (*ACCEL_FEATURES, *GYRO_FEATURES)

# Sentinel string that the loggers write to ``gt`` for unlabelled readings.
UNLABELLED = "null"

READING_SCHEMA = StructType(
    [
        *(StructField(name, LongType()) for name in ("sample_idx", *TIME_COLUMNS)),
        *(StructField(name, DoubleType()) for name in AXES),
        *(StructField(name, StringType()) for name in (*RECORDING_KEY, "gt")),
    ]
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

# Header of an input CSV file, with one name for each column of ``READING_SCHEMA``.
CSV_HEADER = "Index,Arrival_Time,Creation_Time,x,y,z,User,Model,Device,gt"

FUSED_COLUMNS = (
    *READING_KEY,
    *ACCEL_FEATURES,
    "gt_a",
    *GYRO_FEATURES,
    "gt_g",
    "labels_agree",
    "activity",
)
EXAMPLE_COLUMNS = (*READING_KEY, *FEATURES, "activity")


class MissingColumnError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(
        self, description: str, missing: Iterable[str], present: Iterable[str]
    ) -> None:
        super().__init__(
            f"{description} lacks the column(s) {', '.join(missing)}; it has {', '.join(present)}"
        )


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise ``MissingColumnError`` listing all required columns missing from ``df``, if there are any."""
    present = df.columns
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(description, missing, present)
