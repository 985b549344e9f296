"""Shared fixtures: one local Spark session and the folders of the catalog tables."""

from __future__ import annotations

import os
import tempfile

import pytest


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from gridfall.session import build_session, ship_package

    s = build_session("local[*]", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridfall-test-"))
    ship_package(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="gridfall-out-")
