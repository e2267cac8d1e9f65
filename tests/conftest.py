import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapeworks.session import BROADCAST_ROWS, SLICE_ROWS, TILE_SYMBOLS, build_session
from tests.support import odd_data
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session in a time zone far from UTC, to catch results that depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """A session with low thresholds, forcing key slicing, salted joins and tiling on small data."""
    session = spark.newSession()
    for setting, value in {SLICE_ROWS: 7, BROADCAST_ROWS: 0, TILE_SYMBOLS: 3}.items():
        session.conf.set(setting.key, str(value))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables with ties, nulls, duplicates, boundary values and malformed text."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.make_tables(seed=1))


@pytest.fixture(scope="session", params=["sample", "odd-strained"])
def inputs(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Job arguments: sample data with default settings, then edge cases with low thresholds."""
    fixture_names = (
        ("spark", "sample_dir")
        if request.param == "sample"
        else ("strained", "odd_dir")
    )
    return tuple(map(request.getfixturevalue, fixture_names))
