"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from districtflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="districtflow-test-ckpt-")
    session = build_session("local[4]", app_name="districtflow-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
