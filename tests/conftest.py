"""Shared fixtures: one local session and the folder holding the landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from punctual.session import build_session


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="punctual-shared-", dir="/tmp")
    session = build_session("local[4]", app="punctual-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": shared})
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="punctual-test-", dir="/tmp")
