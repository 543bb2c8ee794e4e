"""Capture the Spark event log for a block of code and read its task metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Row
from pyspark.sql import functions as F

from sensorfuse.sources.folders import Location

_SETTINGS = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}

_EVENT_SCHEMA = """
    `Task Metrics` struct<
        `Input Metrics` struct<`Records Read` bigint>, `Shuffle Read Metrics` struct<`Total Records Read` bigint>>
"""


@contextmanager
def events_logged(folder: Location, name: str) -> Iterator[None]:
    """Write the block's Spark events to a file in ``folder``, regardless of the session's event log config."""
    sc = folder.spark.sparkContext
    jvm, scala_sc = sc._jvm, sc._jsc.sc()
    conf = scala_sc.getConf()
    for key, value in _SETTINGS.items():
        conf.set(key, value)
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        name,
        jvm.scala.Option.empty(),
        folder.uri(),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    scala_sc.listenerBus().waitUntilEmpty()
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        yield
        scala_sc.listenerBus().waitUntilEmpty()
    finally:
        scala_sc.removeSparkListener(listener)
        listener.stop()


def read_task_metrics(folder: Location) -> Row:
    """Return the total input rows of the logged tasks and the maximum shuffle rows read by a single task."""
    task_metrics = F.col("Task Metrics")
    return (
        folder.spark.read.schema(_EVENT_SCHEMA)
        .json(folder.path)
        .agg(
            F.sum(task_metrics["Input Metrics"]["Records Read"]).alias("rows_read"),
            F.max(task_metrics["Shuffle Read Metrics"]["Total Records Read"]).alias(
                "most_rows_shuffled_to_a_task"
            ),
        )
        .first()
    )
