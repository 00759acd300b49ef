"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from homesift.session import start_local_session
from tests.helpers import LARGE_SCALE_SETTINGS, override_spark_conf


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_local_session(4)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["small", "large"])
def at_any_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default config, then again forcing the large-table code paths."""
    with override_spark_conf(
        spark, LARGE_SCALE_SETTINGS if request.param == "large" else {}
    ):
        yield
