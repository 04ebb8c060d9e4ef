"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("bank_transactions", "accounts", "budgets", "fx_rates")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("segmentary-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="segmentary-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    return v


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_match(spark_rows, sql_rows, columns=None):
    """Compare two row multisets, floats within a tight tolerance."""

    def key(r):
        return tuple((x is None, str(_norm(x)) if not isinstance(x, float) else "") for x in r)

    def sort_key(r):
        return tuple((x is None, "" if x is None else (f"{x:.5e}" if isinstance(x, float) else str(x)))
                     for x in r)

    left = sorted([tuple(r) for r in spark_rows], key=sort_key)
    right = sorted([tuple(r) for r in sql_rows], key=sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y), f"rows differ: {a} vs {b} (columns {columns})"


def compare_with_sql(spark_df, sql: str, source_dir: str):
    rows = duck(source_dir).execute(sql).fetchall()
    assert_rows_match(spark_df.collect(), rows, spark_df.columns)
