"""Shared fixtures: a local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01, sf0.1 and odd data
sets; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from growthkit.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd data sets")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="growthkit-test-")
    session = build_session("growthkit-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_set(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"data set {name} is not under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def sf001() -> str:
    return _data_set("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return _data_set("odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="growthkit-run-")
