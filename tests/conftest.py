"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brokerlake.session import build_session
from brokerlake.sources.store import TableStore
from tests.odd_register import build_edge_case_register
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample register: about 50,000 deliveries by 600 agents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to a small edge-case register with ties, nulls and malformed values."""
    return write_source(tmp_path_factory.mktemp("odd"), **build_edge_case_register())


@pytest.fixture(params=["odd", "sample"])
def register(request) -> str:
    """Parametrize a test over the edge-case and sample registers."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given rows for each table to a new source directory."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    """An empty table store."""
    return TableStore(spark, str(tmp_path / "store"))
