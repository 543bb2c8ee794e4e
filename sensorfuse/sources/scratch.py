"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorfuse.sources.folders import Location, OwnFolder

log = logging.getLogger(__name__)

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorfuse-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create an empty scratch directory on shared storage.

    It is deleted when the current ``scratch_scope`` exits, or at application exit if no scope is active.
    """
    folder = OwnFolder.create(
        shared_folder(spark) / f"sensorfuse-scratch-{uuid.uuid4().hex}"
    )
    if (scope := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch directories created inside the block on exit.

    Data needed afterwards must be collected or written to a directory created before the block.
    """
    folders: list[OwnFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a new shared path that outlives the run."""
    folder = (
        Location(spark, output_dir)
        if output_dir
        else shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder.path)
    return folder


def write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    """Write the rows as Parquet and read them back. The directory must not already exist."""
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to a shared scratch table."""
    return write_and_read(rows, scratch_folder(rows.sparkSession) / "rows")


def get_observed_metrics(observation: Observation) -> dict:
    """Return the observation's metrics, or an empty dict if Spark skipped it because its input was empty."""
    return observation.get if observation._jo.getRow().length() else {}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples. Using Arrow produces a local relation, which needs no Spark tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
