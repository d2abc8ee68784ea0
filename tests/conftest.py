"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shelfwise-tests-")
    session = (SparkSession.builder.master("local[*]").appName("shelfwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.maxMetadataStringLength", "10000")
               .config("spark.checkpoint.dir", checkpoints)
               .config("spark.sql.warehouse.dir", os.path.join(checkpoints, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
