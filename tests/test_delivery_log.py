"""Jobs over the delivery log: copies of a reading count once, and results equal plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from campuslens.plans import delivery_log
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir

START = dt.datetime(2024, 9, 2, 8)


def log_of(spark, readings):
    """One delivery per (id, name, age, seconds after the start)."""
    rows = [
        (seq, i, name, age, None if at is None else START + dt.timedelta(seconds=at))
        for seq, (i, name, age, at) in enumerate(readings)
    ]
    return spark.createDataFrame(rows, "seq long, id long, name string, age int, ts timestamp")


def test_repeated_deliveries_count_once(spark):
    readings = [(1, "a", 5, 0), (2, "a", 7, 2), (3, None, 1, 0), (4, "a", None, 9), (5, "a", 3, None)]
    log = log_of(spark, readings + [readings[0]] * 2000 + readings[2:3])
    for per_bucket in (1, 1000):
        found = {(r.id, r.name, r.age) for r in delivery_log.log_sessions(log, rows_per_bucket=per_bucket).collect()}
        assert found == {(1, "a", 12), (4, "a", None), (3, None, 1)}
    assert {tuple(r) for r in delivery_log.delivery_counts(log).collect()} == {("a", 2004, 4, 1, 2001), (None, 2, 1, 1, 2)}


def test_an_empty_log_gives_no_rows(spark):
    log = log_of(spark, [(1, "a", 5, 0)]).where("false")
    assert delivery_log.log_sessions(log).count() == delivery_log.delivery_counts(log).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (delivery_log.log_sessions_job, delivery_log.LOG_SESSIONS_SQL),
        (delivery_log.delivery_counts_job, delivery_log.DELIVERY_COUNTS_SQL),
    ],
)
def test_jobs_match_sql(spark, folder, job, sql):
    assert_same_rows(rows_of(job(spark, sf_dir(folder))), duckdb_rows(sql, sf_dir(folder)))
