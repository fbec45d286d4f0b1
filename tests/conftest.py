"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import get_session

TABLES = ["queue_messages", "pos_sales", "device_sessions", "view_control", "view_periods",
          "split_requests", "handler_registry", "interval_probes"]


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-")
    s = get_session("local[8]", app="tessera-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


# The regular tables and a small copy with NULLs, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="session", params=SCALES)
def sf_dir(request):
    return data_dir(request.param)


@pytest.fixture(scope="session")
def duck(sf_dir):
    """DuckDB views over the tables of ``sf_dir``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
