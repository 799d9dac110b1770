"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from ridgeline.session import get_session

TABLES = ["trips", "stations", "programs", "access_rules", "trip_lines", "weather_docs",
          "log_lines", "statement_history", "rider_trips", "station_status", "weather_warnings"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = get_session("local[*]", "ridgeline-tests", conf)
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridgeline-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    return con


def normalise(rows, digits: int = 6):
    """Rows as sorted tuples, floats rounded, so result sets compare regardless of order."""
    def cell(x):
        if isinstance(x, dt.datetime) and x.tzinfo is not None:
            return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, digits)
        if isinstance(x, list):
            return tuple(x)
        return x
    return sorted((tuple(cell(x) for x in r) for r in rows), key=repr)


def assert_same(spark_rows, duck_rows, digits: int = 6):
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    assert len(a) == len(b)
    if a != b:
        only_a = [r for r in a if r not in set(b)][:3]
        only_b = [r for r in b if r not in set(a)][:3]
        raise AssertionError(f"results differ; only in Spark: {only_a}; only in DuckDB: {only_b}")
