"""Jobs over the delivery log of a feed that repeats its readings.

Each row of the log is one delivery; a repeated delivery has the reading's ``id``, ``name``, ``age``
and ``ts`` under a new ``seq``. One reading can make up a large share of the log, so copies are folded
in each task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.operators import running
from campuslens.plans import feed
from campuslens.sources.files import read_declared, table_path


def log_sessions(log: DataFrame, *, rows_per_bucket: int = running.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``feed.session_sum`` with every reading counted once, however often it was delivered.

    Time ranges are planned on the log as it is, so the readings are told apart only once.
    """
    times = log.where(F.col("ts").isNotNull()).select("ts")
    buckets = running.plan_buckets(times, F.unix_micros("ts"), rows_per_bucket=rows_per_bucket)
    return feed.session_sum(log.select("id", "name", "age", "ts").distinct(), buckets=buckets)


def delivery_counts(log: DataFrame) -> DataFrame:
    """Per name: deliveries, different readings, readings delivered again, and the most deliveries of one."""
    readings = log.groupBy("name", "id").agg(F.count("*").alias("n"))
    return readings.groupBy("name").agg(
        F.sum("n").alias("deliveries"),
        F.count("*").alias("readings"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.max("n").alias("most_deliveries"),
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, schemas.LOG_TABLE), schemas.LOG_SCHEMA)


def log_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and 2-second session of the delivery log: smallest id, summed readings and bounds."""
    return log_sessions(_log(spark, data_dir))


def delivery_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the readings of every name were delivered, to find senders that repeat themselves."""
    return delivery_counts(_log(spark, data_dir))


# The same results in plain SQL over ``feed_log``.

LOG_SESSIONS_SQL = feed.SESSION_SUM_SQL.replace("FROM test_flink", "FROM (SELECT DISTINCT id, name, age, ts FROM feed_log)")

DELIVERY_COUNTS_SQL = """
SELECT name, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS readings, count(*) FILTER (n > 1) AS repeated,
       max(n) AS most_deliveries
FROM (SELECT name, id, count(*) AS n FROM feed_log GROUP BY name, id) GROUP BY name
"""
