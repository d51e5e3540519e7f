"""Shared fixtures: one local Spark session and the folders of stored tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.session import build_session
from tables import data_dir, data_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("strata-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
