"""Loading the campus tables from Parquet, and printing feed rows as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campuslens import schemas
from campuslens.functions.lines import row_line
from campuslens.sources.files import read_activities, read_exams, read_feed, read_roster, table_path
from campuslens.sources.query import query_scan
from campuslens.sources.targets import write_lines

FEED_QUERY = "select id, name, age from {test_flink}"
FEED_QUERY_TYPES = T.StructType([schemas.FEED_SCHEMA[c] for c in ("id", "name", "age")])


def load_exam_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exam table under its declared schema; a missing or mistyped column, or a null id, fails."""
    return read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE))


def load_activity_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check-in table under its declared schema; a missing or mistyped column, or a null id, fails."""
    return read_activities(spark, table_path(data_dir, schemas.ACTIVITY_TABLE))


def load_roster_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster under its declared schema, text kept as stored; a null id fails."""
    return read_roster(spark, table_path(data_dir, schemas.ROSTER_TABLE))


def load_feed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed under its declared schema with event time as a UTC instant, copies kept."""
    return read_feed(spark, table_path(data_dir, schemas.FEED_TABLE))


def feed_query_lines(spark: SparkSession, feed: DataFrame, query: str = FEED_QUERY) -> DataFrame:
    """Run ``query`` over the feed under the declared types and print each row as a line."""
    rows = query_scan(spark, query, FEED_QUERY_TYPES, {schemas.FEED_TABLE: feed})
    return rows.select(row_line(*rows.columns).alias("line"))


def print_feed_lines(spark: SparkSession, feed: DataFrame, folder: str) -> None:
    """Write the feed as text, one ``id,name,age`` line per row."""
    write_lines(feed_query_lines(spark, feed), folder)


def rows_to_lines_print_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read through ``select id, name, age`` under declared types, one text line per row."""
    return feed_query_lines(spark, read_feed(spark, table_path(data_dir, schemas.FEED_TABLE)))


LOAD_EXAM_FILES_SQL = "SELECT id, stdid, name, examclass, score, academy FROM std_exam"
LOAD_ACTIVITY_FILES_SQL = "SELECT id, stdid, name, actvname, attempt FROM std_actv"
LOAD_ROSTER_FILES_SQL = "SELECT id, name, classname, inschool, academy FROM std_allinfo"
LOAD_FEED_FILES_SQL = "SELECT id, name, age, ts FROM test_flink"
