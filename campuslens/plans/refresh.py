"""Full refreshes of the three report tables, and the daily run.

Each refresh reads its input under the declared schema, computes the whole report into a
staging folder, and only then replaces its own target, never another report's:

* exam status → ``std_info`` (after reporting ids that would land on several rows);
* activity alarm → ``std_actvalarm``, rows numbered 1..n by the target;
* academy average → ``std_scorebar``, rows numbered 1..n by the target.

A failed computation keeps the previous target. Running again on the same input leaves the
same contents: targets are replaced, never appended to.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens import schemas
from campuslens.operators.quality import shared_first_ids
from campuslens.operators.surrogate import with_surrogate_ids
from campuslens.plans.reports import academy_average, activity_alarm, exam_status
from campuslens.sources.files import read_activities, read_exams, table_path
from campuslens.sources.targets import materialize, replace_table
from campuslens.sources.workspace import run_folder, warehouse_root

log = logging.getLogger(__name__)

# The daily schedule: faculty averages, then activity alarms, then exam status.
DAILY_ORDER = (schemas.SCORE_BAR_TABLE, schemas.ACTIVITY_ALARM_TABLE, schemas.STUDENT_STATUS_TABLE)


@dataclass
class RefreshOutcome:
    target: str
    rows: int
    shared_ids: int = 0


def target_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def store_exam_status(status: DataFrame, root: str) -> RefreshOutcome:
    """Replace ``std_info`` with a computed status.

    Every id on more than one of its rows, which breaks the table's primary key, is reported in
    ``std_info_shared_ids`` with the number of rows.
    """
    shared_path = target_path(root, f"{schemas.STUDENT_STATUS_TABLE}_shared_ids")
    shared = replace_table(shared_first_ids(status), shared_path).count()
    if shared:
        log.warning("%d student ids land on more than one status row; they are listed in %s", shared, shared_path)
    out = replace_table(status, target_path(root, schemas.STUDENT_STATUS_TABLE))
    return RefreshOutcome(schemas.STUDENT_STATUS_TABLE, out.count(), shared)


def store_activity_alarm(alarm: DataFrame, root: str) -> RefreshOutcome:
    """Replace ``std_actvalarm`` with a computed alarm, numbering rows 1..n."""
    path = target_path(root, schemas.ACTIVITY_ALARM_TABLE)
    return RefreshOutcome(schemas.ACTIVITY_ALARM_TABLE, replace_table(with_surrogate_ids(alarm, ["name"]), path).count())


def store_academy_average(average: DataFrame, root: str) -> RefreshOutcome:
    """Replace ``std_scorebar`` (and only it) with a computed average, numbering rows 1..n."""
    path = target_path(root, schemas.SCORE_BAR_TABLE)
    numbered = with_surrogate_ids(average, ["academy"]).select("id", "avgscore", "academy")
    return RefreshOutcome(schemas.SCORE_BAR_TABLE, replace_table(numbered, path).count())


def _computed(report: DataFrame, name: str) -> DataFrame:
    """The report written once, since checking and numbering its rows reads it again."""
    return materialize(report, run_folder(report.sparkSession, name))


def refresh_exam_status(exams: DataFrame, root: str) -> RefreshOutcome:
    return store_exam_status(_computed(exam_status(exams), "exam-status"), root)


def refresh_activity_alarm(checkins: DataFrame, root: str) -> RefreshOutcome:
    return store_activity_alarm(_computed(activity_alarm(checkins), "activity-alarm"), root)


def refresh_academy_average(exams: DataFrame, root: str) -> RefreshOutcome:
    return store_academy_average(_computed(academy_average(exams), "academy-average"), root)


def daily_refresh(spark: SparkSession, exams: DataFrame, checkins: DataFrame, root: str) -> DataFrame:
    """Run the three refreshes in schedule order; one row per target with its row count."""
    outcomes = [
        refresh_academy_average(exams, root),
        refresh_activity_alarm(checkins, root),
        refresh_exam_status(exams, root),
    ]
    schema = T.StructType([T.StructField("target", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame([(o.target, o.rows) for o in outcomes], schema)


def surrogate_ids(exams: DataFrame) -> DataFrame:
    """The academy average with ids 1..n, as a database-generated key would number it."""
    average = _computed(academy_average(exams), "academy-average")
    return with_surrogate_ids(average, ["academy"]).select("id", "academy", "avgscore")


def read_target(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(target_path(root, table))


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the score bar, alarm and status tables in schedule order; rows held per target."""
    exams = read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE))
    checkins = read_activities(spark, table_path(data_dir, schemas.ACTIVITY_TABLE))
    return daily_refresh(spark, exams, checkins, warehouse_root(spark))


def surrogate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The academy average with ids 1..n, as a database-generated key would number it."""
    return surrogate_ids(read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE)))


DAILY_REFRESH_SQL = """
SELECT 'std_scorebar' AS target, count(DISTINCT coalesce(academy, chr(0)) || CASE WHEN academy IS NULL THEN 'n' ELSE 'v' END) AS rows FROM std_exam
UNION ALL
SELECT 'std_actvalarm', count(DISTINCT coalesce(name, chr(0)) || CASE WHEN name IS NULL THEN 'n' ELSE 'v' END) FROM std_actv
UNION ALL
SELECT 'std_info', count(DISTINCT coalesce(name, chr(0)) || CASE WHEN name IS NULL THEN 'n' ELSE 'v' END) FROM std_exam
"""
