"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import posixpath
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="admitflow-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("admitflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", posixpath.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests own their scratch folder; on a cluster this setting is given.
        session.conf.set("spark.checkpoint.dir", posixpath.join(scratch, "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return posixpath.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return posixpath.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return posixpath.join(data_root(), "odd")
