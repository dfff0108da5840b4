"""Shared fixtures: a local Spark session and the sample data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="skytally-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("skytally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample folder next to the data folders")
    return path
