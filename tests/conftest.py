"""Shared fixtures: a local Spark session, the sample tables, and a fresh warehouse per test."""

import os
from pathlib import Path

import pytest

from closeout import Run, Warehouse
from closeout.session import session_builder
from tests.dirty_tables import generate_dirty_tables
from tests.support import NOW, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        session_builder()
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def run(warehouse) -> Run:
    return Run(warehouse, 1, NOW, "tester", commit=True)
