"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from saltveil.session import CHECKPOINT_DIR_KEY, build_session

SHOP_TABLE_NAMES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items",
                    "salt_keys", "signup_feed", "support_tickets", "ticket_changes", "column_policies")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("saltveil-tests", master="local[4]", shuffle_partitions=8)
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.conf.set(CHECKPOINT_DIR_KEY, tempfile.mkdtemp(prefix="saltveil-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_over(sf_dir)


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
