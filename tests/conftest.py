"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.helpers import INPUT_TABLES, write_tables
from tripflow import staging
from tripflow.session import build_session
from tripflow.sizing import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tripflow.sources.store import Store


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            # Allow two attempts per task so that tests can fail the first and trigger a retry.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # The suite runs many queries on tiny tables, so minimize fixed per-query overhead.
            "spark.buffer.pageSize": "1m",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # This zone has a DST gap (02:00 to 03:00 on 2023-03-26) that must not affect results.
            "spark.sql.session.timeZone": "Europe/Madrid",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_TABLES}
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit_tasks(configure: Callable[[str, object], None]) -> Callable[[int], None]:
    """Lower the task and broadcast size limits so small inputs exercise large-scale code paths."""

    def set_limits(rows_per_task: int) -> None:
        configure(ROWS_PER_TASK_SETTING, rows_per_task)
        configure(BROADCAST_BYTES_SETTING, 16 * rows_per_task)

    return set_limits


@pytest.fixture
def shared(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Redirect all staging data to a fresh per-test directory and return its path."""
    monkeypatch.setattr(staging, "shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
