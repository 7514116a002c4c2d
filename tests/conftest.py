"""Shared fixtures: one local Spark session and the landing data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 data
sets (and the small ``odd`` set with nulls and repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configured = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not configured:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    elif not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(configured)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
