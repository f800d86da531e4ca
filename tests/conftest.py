"""Shared fixtures: one local Spark session, the table folders and a multiset comparison."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from intakeflow.session import apply_conf


@pytest.fixture(scope="session")
def spark():
    # a running session refuses this setting, so it is made here where the machine has no default
    default = SparkConf().get("spark.checkpoint.dir")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("intakeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", default or tempfile.mkdtemp(prefix="intakeflow-test-"))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    apply_conf(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


