"""Shared fixtures for the Spark session and test data directories."""

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_parquet
from tickbook import TickStore, start_session
from tickbook.sources.inputs import INPUT_SCHEMAS

# Without its native library, Hadoop starts a process for every local file that it creates.
VFORK_OPTION = (
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)
JAVA_OPTIONS = f"-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m {VFORK_OPTION}"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session_dir = tmp_path_factory.mktemp("session")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={session_dir}",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(session_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # A zone with DST and a half-hour offset exposes any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TickStore:
    return TickStore.create(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def _write_input_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_parquet(directory / f"{name}.parquet", rows, name)
    return str(directory)


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with ties, duplicates, and unusual or boundary values."""
    return _write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    return _write_input_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
