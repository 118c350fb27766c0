"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from netweir.session import build_session, scoped_settings
from netweir.sources.datasets import SCHEMAS
from netweir.workspace import Workspace
from tests.builders import LARGE_SCALE_SETTINGS, IncrementalMessageLog, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        # Allow one retry per task, since a cluster would also retry failed tasks.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # The jobs are too short to benefit from the optimising JIT compiler, and Hadoop spawns a process per file.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=VFORK",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The DST gap on 2025-03-09 exposes any job that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def data_dir(request) -> str:
    """Resolve the data directory fixture named by an indirect test parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark, "test")


@pytest.fixture
def arrivals(tmp_path) -> IncrementalMessageLog:
    return IncrementalMessageLog(tmp_path / "topics")


@pytest.fixture
def as_at_scale(spark) -> Iterator[None]:
    with scoped_settings(spark, LARGE_SCALE_SETTINGS):
        yield
