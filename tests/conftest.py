"""Shared fixtures: one local Spark session, the test tables, and DuckDB views of them."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["app_log", "click_lines", "ledger_cells", "telemetry", "scan_requests",
          "broker_messages", "member_lines", "class_scores", "customer", "orders", "events"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from lumberyard.session import build_session
    s = build_session("lumberyard-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lumberyard-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf_dir(request) -> str:
    """The regular small tables, and the copy with nulls, repeated rows and keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def duck(sf_dir):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf_dir_regular() -> str:
    return os.path.join(data_root(), "sf0.01")
