"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB cross-check."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from campuslens.session import build_session

TABLES = ("std_exam", "std_actv", "std_allinfo", "test_flink", "feed_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="campuslens-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"), "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="campuslens-case-")


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in row) for row in out), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual != expected:
        diff = [(a, e) for a, e in zip(actual, expected) if a != e][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
