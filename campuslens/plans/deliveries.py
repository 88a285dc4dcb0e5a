"""Jobs that compute a result once, write it where it is needed, and return it.

Each run keeps its own result in a folder of its own, so a later run of the same job neither
changes nor removes the rows that this one returned. Reports replace their table; feed results
and validated rows are appended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campuslens import schemas
from campuslens.plans import feed, files, quality, refresh, reports
from campuslens.sources.files import read_activities, read_exams, table_path
from campuslens.sources.targets import materialize, write_lines
from campuslens.sources.workspace import run_folder, warehouse_root


def _kept(spark: SparkSession, job: str, result: DataFrame) -> DataFrame:
    return materialize(result, run_folder(spark, job))


def exam_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exam status per name, which also replaces the student status table."""
    exams = read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE))
    status = _kept(spark, "exam-status", reports.exam_status(exams))
    refresh.store_exam_status(status, warehouse_root(spark))
    return status


def activity_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity alarm per name, which also replaces the alarm table."""
    checkins = read_activities(spark, table_path(data_dir, schemas.ACTIVITY_TABLE))
    alarm = _kept(spark, "activity-alarm", reports.activity_alarm(checkins))
    refresh.store_activity_alarm(alarm, warehouse_root(spark))
    return alarm


def academy_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average per academy, which also replaces the score bar table."""
    exams = read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE))
    average = _kept(spark, "academy-average", reports.academy_average(exams))
    refresh.store_academy_average(average, warehouse_root(spark))
    return average


def _to_feed_sink(spark: SparkSession, data_dir: str, job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    rows = _kept(spark, job.__name__, job(spark, data_dir))
    feed.append_to_feed_sink(rows, refresh.target_path(warehouse_root(spark), schemas.FEED_SINK_TABLE))
    return rows


def leader_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running leaders above 8, appended to the feed sink."""
    return _to_feed_sink(spark, data_dir, feed.leader_feed_job)


def leader_feed_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader feed without repeated deliveries, appended to the feed sink."""
    return _to_feed_sink(spark, data_dir, feed.leader_feed_dedup_job)


def session_sum_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2-second sessions, appended to the feed sink."""
    return _to_feed_sink(spark, data_dir, feed.session_sum_feed_job)


def session_half_sum_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3-second half-sum sessions, appended to the feed sink."""
    return _to_feed_sink(spark, data_dir, feed.session_half_sum_feed_job)


def feed_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as text lines, also written as a text output. A name with a line break stays in its row."""
    lines = _kept(spark, "feed-lines", files.rows_to_lines_print_job(spark, data_dir))
    write_lines(lines, run_folder(spark, "feed-lines-text"))
    return lines


def _validated(spark: SparkSession, data_dir: str, table: str, job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    rows = _kept(spark, job.__name__, job(spark, data_dir))
    target = refresh.target_path(warehouse_root(spark), table)
    quality.write_validated(rows, f"{target}_clean", f"{target}_quarantine")
    return rows


def validate_exam_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows with the rules they break; clean and other rows go to a table each."""
    return _validated(spark, data_dir, schemas.EXAM_TABLE, quality.validate_exam_rows_job)


def validate_activity_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in rows with the rules they break; clean and other rows go to a table each."""
    return _validated(spark, data_dir, schemas.ACTIVITY_TABLE, quality.validate_activity_rows_job)


def validate_feed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with the fields they lack; clean and other rows go to a table each."""
    return _validated(spark, data_dir, schemas.FEED_TABLE, quality.validate_feed_rows_job)
