"""Shared fixtures: a local Spark session, the test tables and a SQL checker."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("games_info", "players_activity", "landing_json")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="questlake-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("questlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables_dir("odd")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _equal(a, b) -> bool:
    """Equal but for the last digit of floats, which depends on the order of summation."""
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12, abs_tol=1.5e-6)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, tables: str, ordered: bool = False):
    """Spark rows equal the DuckDB rows of ``sql`` as a multiset (or in order)."""
    got = [tuple(r) for r in spark_df.collect()]
    want = duck(tables).execute(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
        return
    g, w = normalized(got), normalized(want)
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(map(_equal, a, b)), f"first differing row:\n spark  {a}\n duckdb {b}"
