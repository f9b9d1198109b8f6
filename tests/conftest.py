"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from larkwood.session import session_settings, start_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "larkwood tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default limits, then with low limits that force large-data code paths."""
    with session_settings(
        spark, made_up.LOW_LIMIT_SETTINGS if request.param == "cramped" else {}
    ):
        yield


@pytest.fixture
def cramped(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, made_up.LOW_LIMIT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
