"""Shared fixtures: one local Spark session, the test data folder and a
DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["observations", "obs_csv_lines", "script_lines", "dialogs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nightlog-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("nightlog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sf_dir("odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, places: int = 6) -> list[tuple]:
    return sorted(
        (tuple(_norm(v, places) for v in r) for r in df.collect()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def sql_rows(data_dir: str, sql: str, places: int = 6) -> list[tuple]:
    con = duck(data_dir)
    got = con.execute(sql).fetchall()
    return sorted(
        (tuple(_norm(v, places) for v in r) for r in got), key=lambda r: tuple((x is None, str(x)) for x in r)
    )


def assert_same(df, data_dir: str, sql: str, places: int = 6):
    a = rows_of(df, places)
    b = sql_rows(data_dir, sql, places)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} in the expected-result SQL"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
