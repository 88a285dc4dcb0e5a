"""Reports by student id, over the whole roster.

* class report: failing students and students short of check-ins per class, academy and overall;
* transcripts: one final mark per student and subject, over all sittings and retakes;
* scholarship ranking: students ranked by the mean of their final marks;
* id repair: exam rows whose student id is missing or unknown, matched by name and academy.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from campuslens import schemas
from campuslens._shipping import ship_by_value
from campuslens.functions.labels import quota_flag
from campuslens.operators.keyed import checkin_groups, score_groups
from campuslens.operators.validate import WHITE_SPACE_CLASS
from campuslens.sources.files import read_activities, read_exams, read_roster, table_path
from campuslens.sources.targets import materialize, replace_table
from campuslens.sources.workspace import run_folder, warehouse_root

ship_by_value(__name__)

MARKS = "array<struct<subject:string,mark:int,passed:boolean>>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RETAKE = r"\(重修\)\z"  # "(retake)" at the end of a subject
ACADEMY_SUFFIX = r"学院\z"  # "academy" at the end of an academy's name


def class_report(roster: DataFrame, exams: DataFrame, checkins: DataFrame) -> DataFrame:
    """Counts of failing and of short students per class, per academy and overall.

    A student without scores does not fail; one without check-ins or quota is not short.
    """
    marks = score_groups(exams, "stdid").select("stdid", (F.col("mean") < schemas.PASS_MARK).alias("fail"))
    visits = checkin_groups(checkins, "stdid", carry="id").select(
        "stdid", (quota_flag(F.col("n"), F.col("q")) == 0).alias("short"), F.lit(True).alias("seen")
    )
    students = (
        roster.select(F.col("id").alias("stdid"), "academy", "classname")
        .join(marks, "stdid", "left")
        .join(visits, "stdid", "left")
    )
    level = F.when(F.grouping_id() == 0, "class").when(F.grouping_id() == 1, "academy").otherwise("all")
    counted = students.rollup("academy", "classname").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("fail")).alias("exam_fail"),
        F.count_if(F.col("short")).alias("activity_short"),
        F.count_if(F.col("fail") & F.col("short")).alias("both_alarms"),
        F.count_if(F.col("seen").isNull()).alias("no_checkin"),
    )
    # An empty roster has no rows to roll up, but the university still has its row.
    counts = ("students", "exam_fail", "activity_short", "both_alarms", "no_checkin")
    nobody = roster.sparkSession.range(1).select(F.lit("all").alias("level"), *[F.lit(0).cast("bigint").alias(c) for c in counts])
    groups = counted.unionByName(nobody, allowMissingColumns=True).groupBy("level", "academy", "classname")
    return groups.agg(*[F.sum(c).alias(c) for c in counts])


def plain_subject(examclass: Column) -> Column:
    """A subject in one bracket width and case, without outer spaces."""
    return F.trim(F.translate(examclass, "（）" + CAPITALS, "()" + CAPITALS.lower()))


def subject_name(examclass: Column) -> Column:
    """A subject without its spelling variants, the retake mark included."""
    return F.trim(F.regexp_replace(plain_subject(examclass), RETAKE, ""))


def final_marks(exams: DataFrame) -> DataFrame:
    """Per student id and subject, the best valid score (null without one)."""
    valid = F.when(F.col("score").between(schemas.SCORE_MIN, schemas.SCORE_MAX), F.col("score"))
    rows = exams.where(F.col("stdid").isNotNull())
    return rows.groupBy("stdid", subject_name(F.col("examclass")).alias("subject")).agg(F.max(valid).alias("mark"))


def student_transcripts(roster: DataFrame, exams: DataFrame) -> DataFrame:
    """One row per roster student with all final marks, subjects in code point order, null first."""
    entry = F.struct("subject", "mark", (F.col("mark") >= schemas.PASS_MARK).alias("passed"))
    listed = final_marks(exams).groupBy("stdid").agg(F.sort_array(F.collect_list(entry)).alias("marks"))
    found = roster.join(listed, roster["id"] == listed["stdid"], "left")
    marks = F.coalesce("marks", F.array().cast(MARKS))
    return found.select("id", "name", "academy", marks.alias("marks")).select(
        "*",
        F.size(F.filter("marks", lambda m: m["passed"])).cast("bigint").alias("passed"),
        F.size(F.filter("marks", lambda m: ~m["passed"])).cast("bigint").alias("failed"),
    )


def unmatched_exams(roster: DataFrame, exams: DataFrame) -> DataFrame:
    """Exam rows whose student id is null or not in the roster."""
    return exams.join(roster.select(F.col("id").alias("stdid")), "stdid", "left_anti").select(*exams.columns)


def scholarship_ranking(roster: DataFrame, exams: DataFrame) -> DataFrame:
    """Students with a mark, ranked by mean within their academy and within their class.

    Ranks come from the number of students per distinct mean, so no academy is sorted in one task.
    Equal means are equal doubles: they are quotients of small integers.
    """
    means = final_marks(exams).groupBy("stdid").agg(
        F.count("mark").alias("subjects"), (F.sum("mark") / F.count("mark")).alias("mean")
    )
    listed = roster.join(means.where("subjects > 0"), roster["id"] == means["stdid"])
    listed = listed.select("id", "name", "academy", "classname", "subjects", "mean")
    for group, rank in (("classname", "class_rank"), (None, "academy_rank")):
        # A struct compares null fields as equal.
        place = F.struct("academy", *([group] if group else []))
        per_mean = listed.groupBy(place.alias("_place"), F.col("mean").alias("_mean")).agg(F.count(F.lit(1)).alias("_n"))
        higher = Window.partitionBy("_place").orderBy(F.desc("_mean")).rowsBetween(Window.unboundedPreceding, -1)
        ranks = per_mean.select("_place", "_mean", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).alias(rank))
        listed = listed.join(ranks, (place == F.col("_place")) & (F.col("mean") == F.col("_mean"))).drop("_place", "_mean")
    return listed


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """A name without differences of case, width, spacing or accent composition."""

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        folded = unicodedata.normalize("NFKC", name).casefold()
        return "".join(unicodedata.normalize("NFKC", folded).split())

    return names.map(plain)


def plain_academy(academy: Column) -> Column:
    outer = rf"\A[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+\z"
    return F.regexp_replace(F.regexp_replace(academy, outer, ""), ACADEMY_SUFFIX, "")


def repair_student_ids(exams: DataFrame, roster: DataFrame, *, carry: tuple[str, ...] = ()) -> DataFrame:
    """Exam rows with ``outcome``: 'kept', 'repaired' or 'unresolved'.

    A row whose student id is not in the roster gets the id of the one student with its name and
    academy, spelling variants aside. Rows that fit no student or several stay as they are.
    ``carry`` names roster columns that each row takes over from its student; they are null without one.
    """
    students = roster.select(F.col("id").alias("_known"), *carry)
    # Both joins read one shuffle of the exam rows by student id. Rows without an id need neither.
    numbered = exams.where(F.col("stdid").isNotNull())
    is_known = F.col("stdid") == F.col("_known")
    kept = numbered.join(students, is_known).select(*exams.columns, *carry, F.lit("kept").alias("outcome"))
    strange = numbered.join(students.select("_known"), is_known, "left_anti").union(exams.where(F.col("stdid").isNull()))
    fits = (
        roster.groupBy(plain_name("name").alias("_name"), plain_academy(F.col("academy")).alias("_academy"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_fit"), *[F.any_value(c).alias(c) for c in carry])
        .where("_n = 1 and _name != ''")
    )
    # Rows without a name get a key of their own, which spreads them over the join's tasks. A
    # plain name holds no line break, so such a key matches nothing.
    own = F.concat(F.lit("\n"), F.col("id").cast("string"))
    keyed = strange.withColumn("_key", F.coalesce(plain_name("name"), own)).withColumn("_place", plain_academy(F.col("academy")))
    found = keyed.join(fits, (F.col("_key") == F.col("_name")) & (F.col("_place") == F.col("_academy")), "left")
    columns = [F.coalesce("_fit", "stdid").alias(c) if c == "stdid" else F.col(c) for c in exams.columns]
    outcome = F.when(F.col("_fit").isNotNull(), "repaired").otherwise("unresolved")
    return kept.union(found.select(*columns, *carry, outcome.alias("outcome")))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE))


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_roster(spark, table_path(data_dir, schemas.ROSTER_TABLE))


def class_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing and short students per class, per academy and overall."""
    checkins = read_activities(spark, table_path(data_dir, schemas.ACTIVITY_TABLE))
    return class_report(_roster(spark, data_dir), _exams(spark, data_dir), checkins)


def student_transcripts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final marks per student; exam rows of unknown students go to ``std_exam_unmatched``."""
    roster, exams = _roster(spark, data_dir), _exams(spark, data_dir)
    replace_table(unmatched_exams(roster, exams), f"{warehouse_root(spark)}/{schemas.EXAM_TABLE}_unmatched")
    return student_transcripts(roster, exams)


def scholarship_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students ranked by the mean of their final marks, per academy and per class."""
    return scholarship_ranking(_roster(spark, data_dir), _exams(spark, data_dir))


def repair_student_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows with repaired student ids; unresolved rows go to ``std_exam_unresolved``."""
    repaired = repair_student_ids(_exams(spark, data_dir), _roster(spark, data_dir))
    kept = materialize(repaired, run_folder(spark, "repair-student-ids"))
    unresolved = kept.where("outcome = 'unresolved'")
    replace_table(unresolved, f"{warehouse_root(spark)}/{schemas.EXAM_TABLE}_unresolved")
    return kept


CLASS_REPORT_SQL = """
WITH marks AS (
  SELECT stdid, trunc(sum(score) / count(score)) < 60 AS fail
  FROM std_exam GROUP BY stdid HAVING count(score) > 0
), visits AS (
  SELECT stdid, count(*) <= arg_min_null(attempt, id) AS short FROM std_actv GROUP BY stdid
), students AS (
  SELECT r.academy, r.classname, coalesce(fail, false) AS fail, coalesce(short, false) AS short, v.stdid IS NULL AS unseen
  FROM std_allinfo r LEFT JOIN marks m ON m.stdid = r.id LEFT JOIN visits v ON v.stdid = r.id
)
SELECT CASE grouping(academy, classname) WHEN 0 THEN 'class' WHEN 1 THEN 'academy' ELSE 'all' END AS level,
  academy, classname, count(*) AS students, count(*) FILTER (fail) AS exam_fail,
  count(*) FILTER (short) AS activity_short, count(*) FILTER (fail AND short) AS both_alarms,
  count(*) FILTER (unseen) AS no_checkin
FROM students GROUP BY ROLLUP (academy, classname)
"""

SCHOLARSHIP_RANKING_SQL = r"""
WITH finals AS (
  SELECT stdid, max(score) FILTER (score BETWEEN 0 AND 100) AS mark,
    trim(regexp_replace(trim(translate(examclass, '（）ABCDEFGHIJKLMNOPQRSTUVWXYZ', '()abcdefghijklmnopqrstuvwxyz')),
      '\(重修\)$', '')) AS subject
  FROM std_exam GROUP BY stdid, subject
), means AS (
  SELECT stdid, count(mark) AS subjects, sum(mark) / count(mark) AS mean
  FROM finals GROUP BY stdid HAVING count(mark) > 0
)
SELECT r.id, r.name, r.academy, r.classname, subjects, mean,
  rank() OVER (PARTITION BY r.academy, r.classname ORDER BY mean DESC) AS class_rank,
  rank() OVER (PARTITION BY r.academy ORDER BY mean DESC) AS academy_rank
FROM std_allinfo r JOIN means m ON m.stdid = r.id
"""
