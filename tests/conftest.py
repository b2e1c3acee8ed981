"""Shared fixtures: one local Spark session, the test tables and DuckDB for independent SQL statements of the results."""

from __future__ import annotations

import os

import duckdb
import pytest

from eventide.session import local_session
from eventide.sources.tables import SCHEMAS

EVENT_TABLES = list(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("eventide-tests", cores=8, checkpoint_dir=str(tmp_path_factory.mktemp("ckpt")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with every event table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in EVENT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_views(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_folder):
    con = duck_views(odd_folder)
    yield con
    con.close()
