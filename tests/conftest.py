"""Shared test fixtures: one Spark session and three data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airsift.session import build_session
from tests import awkward
from tests.support import write_tables

pytest_plugins = ["tests.head_start"]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Spark session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # Disable the optimizing JIT compiler: its overhead does not pay off for hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with many ties, nulls, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def data_dirs(sample_dir: str, awkward_dir: str) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
