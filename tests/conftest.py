"""Shared fixtures: one local Spark session for the whole test run.

The table folders come from the environment variable TEST_DATA_DIR (the folder holding
sf0.001, sf0.01, sf0.1 and odd). Each test run writes under its own new checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sentiscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables: str, names) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each named table registered as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for n in names:
        con.sql(f"CREATE VIEW {n} AS SELECT * FROM '{tables}/{n}.parquet'")
    return con
