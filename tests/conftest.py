"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import os

import pytest

from pitlane.context import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("local[*]", shuffle_partitions=8, conf={"spark.sql.warehouse.dir": warehouse}, app="pitlane-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
