from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tickloom.session import session_builder

# The tests run many short queries, so the JVM's C1 JIT compiler pays off but the optimizing C2 compiler does not.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Yield a session whose time zone has a DST transition within the test data, which must not affect results."""
    session = (
        session_builder()
        .master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data set {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
