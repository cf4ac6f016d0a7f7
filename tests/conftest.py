"""Shared pytest fixtures."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dayfold.database import Database
from dayfold.operators.skew import MIN_SPLIT_ROWS_SETTING
from dayfold.session import get_session, temporarily
from dayfold.sinks.quarantine import Quarantine
from tests.odd_data import write_empty_data_set, write_edge_case_data_set


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST and a large UTC offset, to expose time zone dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # Tiny inputs gain nothing from the optimizing JIT compiler, and Hadoop spawns a process for every file.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data_set(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_data_set(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths by disabling automatic broadcast joins and splitting hot keys."""
    with temporarily(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SPLIT_ROWS_SETTING: "5"},
    ):
        yield


@pytest.fixture(params=["small", "large"])
def small_and_large(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default settings and with the large-input code paths forced."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


@pytest.fixture
def quarantine(spark: SparkSession, tmp_path: Path) -> Quarantine:
    return Quarantine(spark, f"{tmp_path}/quarantine")
