"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt.session import start_session
from forecourt.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Most code paths run only once in tests, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = start_session("local[*, 2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def extracts(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new extract directory."""
    return lambda **tables: write_extracts(
        tmp_path_factory.mktemp("extracts"), **tables
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
