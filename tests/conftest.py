"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and ``odd``,
a small copy with nulls, repeated rows and repeated keys) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tabgrade.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]", app_name="tabgrade-tests", shuffle_partitions=8,
        **{"spark.driver.memory": "8g",
           "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tabgrade-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")
