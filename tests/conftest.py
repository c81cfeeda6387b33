"""Shared fixtures: one local Spark session, the landing folders and DuckDB views.

TEST_DATA_DIR names the folder that holds the landing folders sf0.001, sf0.01,
sf0.1 (and odd, a small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
DATA_DIR = os.environ["TEST_DATA_DIR"]

# Python workers (started when the session starts) import the package from this checkout.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p
)
os.environ["TZ"] = "UTC"
time.tzset()
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["locations", "payloads", "daily_raw", "station_reports", "archived_responses"]


def landing(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wxstar-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wxstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="wxstar-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
