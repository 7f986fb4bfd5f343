"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from fxmart.plans.warehouse import shared_work_dir


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fxmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    shared_work_dir(session)
    yield session
