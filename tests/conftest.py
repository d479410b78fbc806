"""Shared fixtures: one local Spark session and the test data roots.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` data
roots comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return value


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wallpulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wallpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def roots():
    base = data_dir()
    return {name: os.path.join(base, name) for name in ("sf0.001", "sf0.01", "odd")}


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="wallpulse-run-")
