"""Shared fixtures: one local Spark session and the folder of sample tables.

``TEST_DATA_DIR`` must name the folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1``
table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from scorelake.session import ship_package


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="scorelake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("scorelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="scorelake-scratch-")
