"""Shared fixtures: one local Spark session, DuckDB views over the tables,
and the folder of test tables taken from ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import tempfile

import pytest

from voltsurvey.session import build_session, ensure_checkpoint_dir
from voltsurvey.sources.tables import SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    """The sf0.01 tables."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """The sf0.001 tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(tables):
    return duck_for(tables)


@pytest.fixture(scope="session")
def odd_duck(odd_tables):
    return duck_for(odd_tables)
