"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from peerworth.scratch import scratch_scope
from peerworth.session import build_session
from tests import odd_tables, small_market
from tests.plans import LARGE_SCALE_CONF, checked_plans, configured
from tests.tables import write_source_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _own_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark configuration for the rest of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(configured(spark, conf))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The provided sample dataset, at a scale factor with a few hundred companies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def supplied_odd_dir() -> str:
    """The provided dataset with nulls, duplicate rows and duplicate keys. Skips the test if it is missing."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not there")
    return path


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case tables with ties, missing data, non-finite numbers and unusual strings."""
    return write_source_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_source_tables(seed=1)
    )


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """A seven-company dataset whose results can be verified by hand."""
    return write_source_tables(tmp_path_factory.mktemp("small"), **small_market.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd_as_if_large"])
def data_dir(request) -> Iterator[str]:
    """The sample dataset with the default config, and the edge-case dataset with a config that splits every group."""
    if request.param == "odd_as_if_large":
        request.getfixturevalue("as_if_large")
    with checked_plans():
        yield request.getfixturevalue(
            "sample_dir" if request.param == "sample" else "odd_dir"
        )
