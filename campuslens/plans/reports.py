"""The student reports and their variants.

* exam status: per student, Pass or Fail from the truncated mean exam score;
* activity alarm: per student, whether check-ins exceed the quota of the first check-in;
* academy average: per faculty, the truncated mean over exam rows (not over student means).

Students are keyed by name by default, compared exactly, so namesakes share a row and a null
name is one group; the ``*_by_stdid`` variants key by student id instead. "First" always means
the row with the smallest entry id. Each report is one partial aggregate, one shuffle and one
final aggregate; the joined reports add one join of already-aggregated tables.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered under their
own names (``std_exam``, ``std_actv``, ``std_allinfo``), for cross-checking the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.functions.arithmetic import truncated_mean
from campuslens.functions.labels import pass_label, quota_flag
from campuslens.operators.keyed import checkin_groups, score_groups
from campuslens.sources.files import read_activities, read_exams, read_roster, table_path

def _null_text():
    return F.lit(None).cast("string")


# ---------------------------------------------------------------------------------------------
# Exam status


def _status_columns(id_col, name_col, passrate) -> list:
    return [
        id_col.cast("bigint").alias("id"),
        name_col.alias("name"),
        _null_text().alias("classname"),
        _null_text().alias("inschool"),
        passrate.alias("passrate"),
        _null_text().alias("actvrate"),
        F.lit(schemas.EXAM_REASON).alias("result"),
    ]


def exam_status(exams: DataFrame, *, pass_mark: int = schemas.PASS_MARK) -> DataFrame:
    """One row per exactly compared name: the first row's ``stdid`` as ``id`` and the verdict.

    Every row counts, including sittings typed in twice, retakes and out-of-range scores. The
    reason text is written on passing rows too; ``classname``, ``inschool`` and ``actvrate``
    stay null, as in the student status table.
    """
    g = score_groups(exams, "name", carry="stdid")
    return g.select(*_status_columns(F.col("stdid"), F.col("name"), pass_label(F.col("mean"), pass_mark)))


def exam_status_by_stdid(exams: DataFrame, *, pass_mark: int = schemas.PASS_MARK) -> DataFrame:
    """Exam status keyed by student id, so namesakes stay apart; ``name`` is the first row's."""
    g = score_groups(exams, "stdid", carry="name")
    return g.select(*_status_columns(F.col("stdid"), F.col("name"), pass_label(F.col("mean"), pass_mark)))


def exam_status_failing_only(exams: DataFrame, *, pass_mark: int = schemas.PASS_MARK) -> DataFrame:
    """Only the names whose verdict is Fail, so the reason appears only where it applies."""
    return exam_status(exams, pass_mark=pass_mark).where(F.col("passrate") == schemas.FAIL_LABEL)


def student_score_totals(exams: DataFrame) -> DataFrame:
    """Per name, the sum, count, row count and truncated mean behind the exam verdict."""
    g = score_groups(exams, "name", carry="stdid")
    return g.select(
        F.col("stdid").alias("id"),
        "name",
        "score_sum",
        "score_count",
        "rows",
        "mean",
    )


EXAM_STATUS_SQL = """
SELECT arg_min_null(stdid, id) AS id, name,
       CAST(NULL AS VARCHAR) AS classname, CAST(NULL AS VARCHAR) AS inschool,
       CASE WHEN count(score) = 0 THEN NULL
            WHEN CAST(sum(score) AS BIGINT) // count(score) >= 60 THEN 'Pass' ELSE 'Fail' END AS passrate,
       CAST(NULL AS VARCHAR) AS actvrate, '考试平均分不达标' AS result
FROM std_exam GROUP BY name
"""

EXAM_STATUS_BY_STDID_SQL = """
SELECT stdid AS id, arg_min_null(name, id) AS name,
       CAST(NULL AS VARCHAR) AS classname, CAST(NULL AS VARCHAR) AS inschool,
       CASE WHEN count(score) = 0 THEN NULL
            WHEN CAST(sum(score) AS BIGINT) // count(score) >= 60 THEN 'Pass' ELSE 'Fail' END AS passrate,
       CAST(NULL AS VARCHAR) AS actvrate, '考试平均分不达标' AS result
FROM std_exam GROUP BY stdid
"""

EXAM_STATUS_FAILING_ONLY_SQL = f"SELECT * FROM ({EXAM_STATUS_SQL}) WHERE passrate = 'Fail'"

STUDENT_SCORE_TOTALS_SQL = """
SELECT arg_min_null(stdid, id) AS id, name,
       CAST(sum(score) AS BIGINT) AS score_sum, count(score) AS score_count, count(*) AS rows,
       CASE WHEN count(score) > 0 THEN CAST(CAST(sum(score) AS BIGINT) // count(score) AS INTEGER) END AS mean
FROM std_exam GROUP BY name
"""


# ---------------------------------------------------------------------------------------------
# Activity alarm


def _alarm_columns(stdid_col, name_col, flag) -> list:
    return [
        stdid_col.cast("bigint").alias("stdid"),
        name_col.alias("name"),
        flag.alias("ifattempt"),
        F.lit(schemas.ACTIVITY_REASON).alias("result"),
    ]


def activity_alarm(checkins: DataFrame, *, inclusive: bool = False) -> DataFrame:
    """One row per exactly compared name: first row's ``stdid`` and the quota flag.

    ``n`` counts every check-in, scans made twice included; ``q`` is the first check-in's
    quota. ``ifattempt`` is 1 when ``n > q`` (``n >= q`` with ``inclusive``), 0 otherwise,
    which is the alarm, and null when ``q`` is null.
    """
    g = checkin_groups(checkins, "name", carry="stdid")
    return g.select(*_alarm_columns(F.col("stdid"), F.col("name"), quota_flag(F.col("n"), F.col("q"), inclusive)))


def activity_alarm_by_stdid(checkins: DataFrame, *, inclusive: bool = False) -> DataFrame:
    """Activity alarm keyed by student id; ``name`` is the first check-in's, as stored."""
    g = checkin_groups(checkins, "stdid", carry="name")
    return g.select(*_alarm_columns(F.col("stdid"), F.col("name"), quota_flag(F.col("n"), F.col("q"), inclusive)))


def activity_alarm_failing_only(checkins: DataFrame) -> DataFrame:
    """Only the actual alarms: names whose check-ins did not exceed their quota."""
    return activity_alarm(checkins).where(F.col("ifattempt") == 0)


def activity_alarm_inclusive(checkins: DataFrame) -> DataFrame:
    """Activity alarm where meeting the quota exactly counts as enough."""
    return activity_alarm(checkins, inclusive=True)


def activity_attendance_counts(checkins: DataFrame) -> DataFrame:
    """Per name: check-ins, distinct non-null activities and the first check-in's quota."""
    return checkins.groupBy("name").agg(
        F.min_by("stdid", "id").alias("stdid"),
        F.count(F.lit(1)).alias("checkins"),
        F.countDistinct("actvname").alias("activities"),
        F.min_by("attempt", "id").alias("quota"),
    ).select("stdid", "name", "checkins", "activities", "quota")


_ALARM_SQL_TEMPLATE = """
SELECT {first_key} AS stdid, {name} AS name,
       CASE WHEN arg_min_null(attempt, id) IS NULL THEN NULL
            WHEN count(*) {op} arg_min_null(attempt, id) THEN 1 ELSE 0 END AS ifattempt,
       '活动参加次数不足' AS result
FROM std_actv GROUP BY {key}
"""

ACTIVITY_ALARM_SQL = _ALARM_SQL_TEMPLATE.format(
    first_key="arg_min_null(stdid, id)", name="name", op=">", key="name"
)
ACTIVITY_ALARM_INCLUSIVE_SQL = _ALARM_SQL_TEMPLATE.format(
    first_key="arg_min_null(stdid, id)", name="name", op=">=", key="name"
)
ACTIVITY_ALARM_BY_STDID_SQL = _ALARM_SQL_TEMPLATE.format(
    first_key="stdid", name="arg_min_null(name, id)", op=">", key="stdid"
)
ACTIVITY_ALARM_FAILING_ONLY_SQL = f"SELECT * FROM ({ACTIVITY_ALARM_SQL}) WHERE ifattempt = 0"

ACTIVITY_ATTENDANCE_COUNTS_SQL = """
SELECT arg_min_null(stdid, id) AS stdid, name, count(*) AS checkins,
       count(DISTINCT actvname) AS activities, arg_min_null(attempt, id) AS quota
FROM std_actv GROUP BY name
"""


# ---------------------------------------------------------------------------------------------
# Averages


def academy_average(exams: DataFrame) -> DataFrame:
    """Per exactly compared academy value, the truncated mean over its exam rows.

    A student with more rows weighs more; a trailing space or a missing suffix makes a
    separate academy; a null academy is one group.
    """
    g = score_groups(exams, "academy")
    return g.select("academy", F.col("mean").alias("avgscore"))


def subject_average(exams: DataFrame) -> DataFrame:
    """Per exactly compared subject, the truncated mean score and the number of scored rows."""
    g = score_groups(exams, "examclass")
    return g.select("examclass", F.col("mean").alias("avgscore"), F.col("score_count").alias("scored"))


def overall_average(exams: DataFrame) -> DataFrame:
    """Exactly one row, even for an empty table: the truncated mean over every exam row."""
    g = exams.agg(F.sum("score").cast("bigint").alias("score_sum"), F.count("score").alias("scored"))
    return g.select(
        truncated_mean(F.col("score_sum"), F.col("scored")).alias("avgscore"),
        "score_sum",
        "scored",
    )


ACADEMY_AVERAGE_SQL = """
SELECT academy,
       CASE WHEN count(score) > 0 THEN CAST(CAST(sum(score) AS BIGINT) // count(score) AS INTEGER) END AS avgscore
FROM std_exam GROUP BY academy
"""

SUBJECT_AVERAGE_SQL = """
SELECT examclass,
       CASE WHEN count(score) > 0 THEN CAST(CAST(sum(score) AS BIGINT) // count(score) AS INTEGER) END AS avgscore,
       count(score) AS scored
FROM std_exam GROUP BY examclass
"""

OVERALL_AVERAGE_SQL = """
SELECT CASE WHEN count(score) > 0 THEN CAST(CAST(sum(score) AS BIGINT) // count(score) AS INTEGER) END AS avgscore,
       CAST(sum(score) AS BIGINT) AS score_sum, count(score) AS scored
FROM std_exam
"""


# ---------------------------------------------------------------------------------------------
# Reports that combine tables


def student_overview(exams: DataFrame, checkins: DataFrame) -> DataFrame:
    """One row per name on either side: the exam verdict next to the activity flag.

    Both sides are aggregated before the join, so only one row per name is shuffled; null
    names of the two sides match each other.
    """
    e = exam_status(exams).select(F.col("name").alias("_ename"), F.col("id").alias("exam_id"), "passrate")
    a = activity_alarm(checkins).select(F.col("name").alias("_aname"), F.col("stdid").alias("actv_stdid"), "ifattempt")
    joined = e.join(a, e["_ename"].eqNullSafe(a["_aname"]), "full_outer")
    return joined.select(
        F.coalesce(F.col("_ename"), F.col("_aname")).alias("name"),
        "exam_id",
        "passrate",
        "actv_stdid",
        "ifattempt",
    )


def student_alerts(exams: DataFrame, checkins: DataFrame) -> DataFrame:
    """Names that failed the exam average or did not exceed their quota, with which alarm applies."""
    o = student_overview(exams, checkins)
    flagged = o.select(
        "name",
        F.coalesce(F.col("passrate") == schemas.FAIL_LABEL, F.lit(False)).alias("exam_fail"),
        F.coalesce(F.col("ifattempt") == 0, F.lit(False)).alias("activity_short"),
    )
    return flagged.where(F.col("exam_fail") | F.col("activity_short"))


def exam_status_enriched(exams: DataFrame, roster: DataFrame) -> DataFrame:
    """Exam status with ``classname`` and ``inschool`` copied unchanged from the roster row of ``id``."""
    s = exam_status(exams).drop("classname", "inschool")
    r = roster.select(F.col("id").alias("_rid"), "classname", "inschool")
    joined = s.join(r, s["id"] == r["_rid"], "left")
    return joined.select("id", "name", "classname", "inschool", "passrate", "actvrate", "result")


def roster_activity_coverage(roster: DataFrame, exams: DataFrame, checkins: DataFrame) -> DataFrame:
    """For every roster student, the exam rows and check-ins carrying the student's id.

    Rows are counted per student id before the joins (partial aggregates), so a student with
    very many rows crosses the shuffle as one count per task.
    """
    e = exams.where(F.col("stdid").isNotNull()).groupBy(F.col("stdid").alias("_eid")).agg(F.count(F.lit(1)).alias("exam_rows"))
    c = checkins.where(F.col("stdid").isNotNull()).groupBy(F.col("stdid").alias("_cid")).agg(F.count(F.lit(1)).alias("checkins"))
    r = roster.select("id", "name", "academy")
    out = r.join(e, r["id"] == e["_eid"], "left").join(c, r["id"] == c["_cid"], "left")
    return out.select(
        "id",
        "name",
        "academy",
        F.coalesce(F.col("exam_rows"), F.lit(0)).cast("bigint").alias("exam_rows"),
        F.coalesce(F.col("checkins"), F.lit(0)).cast("bigint").alias("checkins"),
    )


STUDENT_OVERVIEW_SQL = f"""
WITH e AS ({EXAM_STATUS_SQL}), a AS ({ACTIVITY_ALARM_SQL})
SELECT coalesce(e.name, a.name) AS name, e.id AS exam_id, e.passrate, a.stdid AS actv_stdid, a.ifattempt
FROM e FULL OUTER JOIN a ON e.name IS NOT DISTINCT FROM a.name
"""

STUDENT_ALERTS_SQL = f"""
SELECT name, coalesce(passrate = 'Fail', false) AS exam_fail, coalesce(ifattempt = 0, false) AS activity_short
FROM ({STUDENT_OVERVIEW_SQL})
WHERE coalesce(passrate = 'Fail', false) OR coalesce(ifattempt = 0, false)
"""

EXAM_STATUS_ENRICHED_SQL = f"""
SELECT s.id, s.name, r.classname, r.inschool, s.passrate, s.actvrate, s.result
FROM ({EXAM_STATUS_SQL}) s LEFT JOIN std_allinfo r ON s.id = r.id
"""

ROSTER_ACTIVITY_COVERAGE_SQL = """
SELECT r.id, r.name, r.academy,
       (SELECT count(*) FROM std_exam e WHERE e.stdid = r.id) AS exam_rows,
       (SELECT count(*) FROM std_actv c WHERE c.stdid = r.id) AS checkins
FROM std_allinfo r
"""


# ---------------------------------------------------------------------------------------------
# Faculty and activity summaries built on the reports


def academy_pass_counts(exams: DataFrame, *, pass_mark: int = schemas.PASS_MARK) -> DataFrame:
    """Per academy, how many students pass, fail or have no score.

    Students are the exam status groups (exactly compared names, null one group); a student
    belongs to the academy of their first exam row. Two aggregates: per student (partial
    before the shuffle), then per academy over one row per student.
    """
    per_student = score_groups(exams, "name", carry="academy")
    verdict = pass_label(F.col("mean"), pass_mark)
    return per_student.groupBy("academy").agg(
        F.count(F.lit(1)).alias("students"),
        F.count(F.when(verdict == schemas.PASS_LABEL, 1)).alias("passed"),
        F.count(F.when(verdict == schemas.FAIL_LABEL, 1)).alias("failed"),
        F.count(F.when(verdict.isNull(), 1)).alias("unscored"),
    )


def activity_popularity(checkins: DataFrame) -> DataFrame:
    """Per exactly compared activity name: check-ins, distinct students (non-null ids) and the
    distinct quotas carried on its rows, sorted; a null name is one group."""
    # Counts and quotas are aggregated apart: the counts stay hash-based, and the quota sets
    # are built from distinct (activity, quota) pairs, so no set is kept per student.
    counts = checkins.groupBy("actvname").agg(
        F.count(F.lit(1)).alias("checkins"),
        F.countDistinct("stdid").alias("students"),
    )
    quotas = (
        checkins.where(F.col("attempt").isNotNull())
        .select(F.col("actvname").alias("_qname"), "attempt")
        .distinct()
        .groupBy("_qname")
        .agg(F.sort_array(F.collect_list("attempt")).alias("quotas"))
    )
    joined = counts.join(quotas, counts["actvname"].eqNullSafe(quotas["_qname"]), "left")
    return joined.select(
        "actvname", "checkins", "students", F.coalesce(F.col("quotas"), F.array().cast("array<int>")).alias("quotas")
    )


def subject_fail_rates(exams: DataFrame, *, pass_mark: int = schemas.PASS_MARK) -> DataFrame:
    """Per exactly compared subject: scored sittings, sittings below the pass mark, and their
    share (null when nothing is scored). Out-of-range scores count as entered."""
    return exams.groupBy("examclass").agg(
        F.count("score").alias("scored"),
        F.count(F.when(F.col("score") < pass_mark, 1)).alias("below_mark"),
    ).withColumn(
        "fail_share", F.when(F.col("scored") > 0, F.col("below_mark") / F.col("scored"))
    )


ACADEMY_PASS_COUNTS_SQL = """
WITH s AS (
  SELECT arg_min_null(academy, id) AS academy,
         CASE WHEN count(score) = 0 THEN NULL
              WHEN CAST(sum(score) AS BIGINT) // count(score) >= 60 THEN 'Pass' ELSE 'Fail' END AS passrate
  FROM std_exam GROUP BY name)
SELECT academy, count(*) AS students, count(*) FILTER (WHERE passrate = 'Pass') AS passed,
       count(*) FILTER (WHERE passrate = 'Fail') AS failed, count(*) FILTER (WHERE passrate IS NULL) AS unscored
FROM s GROUP BY academy
"""

ACTIVITY_POPULARITY_SQL = """
SELECT actvname, count(*) AS checkins, count(DISTINCT stdid) AS students,
       list_sort(list_distinct(list(attempt))) AS quotas
FROM std_actv GROUP BY actvname
"""

SUBJECT_FAIL_RATES_SQL = """
SELECT examclass, count(score) AS scored, count(*) FILTER (WHERE score < 60) AS below_mark,
       CASE WHEN count(score) > 0 THEN (count(*) FILTER (WHERE score < 60)) / count(score) END AS fail_share
FROM std_exam GROUP BY examclass
"""


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE))


def _checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_activities(spark, table_path(data_dir, schemas.ACTIVITY_TABLE))


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_roster(spark, table_path(data_dir, schemas.ROSTER_TABLE))


def exam_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student name, Pass or Fail from the truncated mean exam score."""
    return exam_status(_exams(spark, data_dir))


def exam_status_by_stdid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam status keyed by student id, so namesakes stay apart."""
    return exam_status_by_stdid(_exams(spark, data_dir))


def exam_status_failing_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam status of the names whose verdict is Fail."""
    return exam_status_failing_only(_exams(spark, data_dir))


def student_score_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student name, the score sum, count, row count and truncated mean behind the verdict."""
    return student_score_totals(_exams(spark, data_dir))


def activity_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student name, whether check-ins exceed the quota of the first check-in."""
    return activity_alarm(_checkins(spark, data_dir))


def activity_alarm_by_stdid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity alarm keyed by student id, so namesakes stay apart."""
    return activity_alarm_by_stdid(_checkins(spark, data_dir))


def activity_alarm_failing_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actual alarms: names whose check-ins did not exceed their quota."""
    return activity_alarm_failing_only(_checkins(spark, data_dir))


def activity_alarm_inclusive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity alarm where meeting the quota exactly counts as enough."""
    return activity_alarm_inclusive(_checkins(spark, data_dir))


def activity_attendance_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student name, check-ins, distinct activities and the first check-in's quota."""
    return activity_attendance_counts(_checkins(spark, data_dir))


def academy_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per academy, the truncated mean score over its exam rows."""
    return academy_average(_exams(spark, data_dir))


def subject_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject, the truncated mean score and the number of scored rows."""
    return subject_average(_exams(spark, data_dir))


def overall_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truncated mean score over every exam row, as one row."""
    return overall_average(_exams(spark, data_dir))


def student_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student name, the exam verdict next to the activity flag."""
    return student_overview(_exams(spark, data_dir), _checkins(spark, data_dir))


def student_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that failed the exam average or did not exceed their activity quota."""
    return student_alerts(_exams(spark, data_dir), _checkins(spark, data_dir))


def exam_status_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam status with class and enrolment copied from the roster."""
    return exam_status_enriched(_exams(spark, data_dir), _roster(spark, data_dir))


def roster_activity_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every roster student, the exam rows and check-ins carrying the student's id."""
    return roster_activity_coverage(_roster(spark, data_dir), _exams(spark, data_dir), _checkins(spark, data_dir))


def academy_pass_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per academy, how many students pass, fail or have no score."""
    return academy_pass_counts(_exams(spark, data_dir))


def activity_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity, check-ins, distinct students and the quotas carried on its rows."""
    return activity_popularity(_checkins(spark, data_dir))


def subject_fail_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject, scored sittings, sittings below 60 and their share."""
    return subject_fail_rates(_exams(spark, data_dir))
