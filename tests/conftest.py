"""Shared Spark session and input table fixtures."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session configured to expose hidden dependencies on the environment.

    Its time zone is far from UTC, and its workers start in a directory without this package.
    """
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Reduce buffer zeroing and repeated codegen, which dominate runtime on tiny inputs.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.broadcast.blockSize", "256k")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with chdir(tmp_path_factory.mktemp("workers")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Sample tables with 1,000 checklists."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Sample tables with 10,000 checklists, enough to evaluate model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    """The small tables plus edge-case rows for every parsing and validation rule."""
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("awkward"))
