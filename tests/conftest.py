"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from sheetlake.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sheetlake-tests-")
    session = build_session(
        "sheetlake-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("sheetlake.lake.dir", os.path.join(scratch, "lake"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
