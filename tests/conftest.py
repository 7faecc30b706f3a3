"""Shared fixtures: one local Spark session per test run and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from cytocohort.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = (
    "count_sheet",
    "sheet_files",
    "cell_panel",
    "study_project",
    "study_subject",
    "study_sample",
    "cell_count",
)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="cytocohort-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(DATA_DIR, "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of the folder."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for what one test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
