"""Shared fixtures: one local Spark session, the data folders and small table builders."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from logtable.session import build_session

    session = build_session("local[4]", shuffle_partitions=8, app_name="logtable-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd data folder")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    """A UTC instant ``minutes`` after the start of the test month."""
    return T0 + dt.timedelta(minutes=minutes)
