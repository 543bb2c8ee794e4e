"""Shared fixtures for the Spark session and the study datasets used as job input."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensorfuse.operators import ordered, timing
from sensorfuse.sources.scratch import shared_folder
from tests.made_up import make_edge_case_tables, write_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sensorfuse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Tests are too short to benefit from the optimising (C2) JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset so that tests catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_study() -> str:
    """Return the path to the sf0.01 study, which has about 12,000 readings per sensor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the sf0.01 study")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory) -> str:
    """Write a study of a few hundred synthetic rows with many nulls, NaNs, infinities, ties and duplicates."""
    return write_study(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def mount(spark, tmp_path):
    """Yield a ViewFS URI for ``tmp_path`` that resolves only via the session config. Scratch tables use it too."""
    mount_table = f"m{uuid.uuid4().hex}"
    original_checkpoint_dir = shared_folder(spark).path
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./study", tmp_path.as_uri())
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    spark.conf.set("spark.checkpoint.dir", f"viewfs://{mount_table}/study/scratch")
    yield f"viewfs://{mount_table}/study"
    spark.conf.set("spark.checkpoint.dir", original_checkpoint_dir)
    spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")


@pytest.fixture
def tiny_slices(monkeypatch):
    """Shrink slices and blocks and widen value bands so that small groups exercise the large-group code paths."""
    monkeypatch.setattr(ordered, "SLICE_BITS", 2)
    monkeypatch.setattr(ordered, "BAND_DENSITY", 1)
    monkeypatch.setattr(timing, "COUNTER_BLOCK_BITS", 2)


@pytest.fixture(params=["small", "awkward"])
def study(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_study")
