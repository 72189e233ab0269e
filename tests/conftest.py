"""Shared Spark session and test-data location for the test suite.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets (and the
small ``odd`` set with nulls and repeated keys) comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tunelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(checkpoint))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs():
    root = data_root()
    return {name: os.path.join(root, name) for name in ["sf0.001", "sf0.01", "sf0.1", "odd"]}
