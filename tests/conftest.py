"""Shared fixtures for the Spark session, input tables and empty data lakes."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rackgauge.catalog import build_sensor_catalog
from rackgauge.session import build_session
from rackgauge.sources.lake import Lake
from rackgauge.sources.topic import FolderTopic
from rackgauge.streaming.runner import Stream
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[8, 2]",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must be in UTC regardless of session time zone, so test with an unusual offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with build_session("tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the input tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root: Path) -> str:
    """Return the directory of a small but realistic fleet dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of tables with ties, duplicates, extreme values and path-unsafe names."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["fleet", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the fleet and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def rule_table(spark: SparkSession) -> DataFrame:
    return build_sensor_catalog(spark)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def stream(topic: FolderTopic, lake: Lake) -> Stream:
    return Stream(topic, lake)
