"""Reports that help advisers act early, and the clean exam table that further reports can start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.functions.labels import quota_flag
from campuslens.operators.keyed import checkin_groups
from campuslens.plans.students import ACADEMY_SUFFIX, RETAKE, plain_subject, repair_student_ids, subject_name
from campuslens.sources.files import read_activities, read_exams, read_roster, table_path
from campuslens.sources.targets import replace_table
from campuslens.sources.workspace import warehouse_root

CLEAN_EXAM_TABLE = "std_exam_sittings"
LATE_SIGN_IN = r"（补签）\z"  # "(late sign-in)" at the end of an activity
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def failure_links(exams: DataFrame) -> DataFrame:
    """For two subjects, how the first marks of the students who sat both go together.

    Each student becomes one list of first marks, and its pairs are counted in every task before they move.
    """
    valid = exams.where(F.col("stdid").isNotNull() & F.col("score").between(schemas.SCORE_MIN, schemas.SCORE_MAX))
    firsts = valid.groupBy("stdid", subject_name(F.col("examclass")).alias("subject")).agg(
        F.min(F.struct("id", (F.col("score") < schemas.PASS_MARK).alias("fail"))).alias("m")
    )
    marks = firsts.groupBy("stdid").agg(F.sort_array(F.collect_list(F.struct("m.id", "m.fail", "subject"))).alias("marks"))
    earlier = marks.select("marks", F.posexplode("marks").alias("place", "a"))
    pairs = earlier.select("a", F.explode(F.slice("marks", F.col("place") + 2, F.size("marks"))).alias("b"))
    a, b = F.col("a.fail"), F.col("b.fail")
    counted = pairs.groupBy(F.col("a.subject").alias("earlier"), F.col("b.subject").alias("later")).agg(
        F.count(F.lit(1)).alias("students"), F.count_if(a).alias("earlier_failed"),
        F.count_if(b).alias("later_failed"), F.count_if(a & b).alias("both_failed"),
    )
    return counted.select(
        "*",
        F.try_divide("both_failed", "earlier_failed").alias("fail_after_fail"),
        F.try_divide(F.col("later_failed") - F.col("both_failed"), F.col("students") - F.col("earlier_failed")).alias("fail_after_pass"),
    )


def activity_suggestions(roster: DataFrame, checkins: DataFrame, n: int = 3) -> DataFrame:
    """For students short of their quota, the ``n`` activities that most classmates attend and they do not.

    A class is one ranked list of its activities, so students are never paired with classmates.
    """
    name = F.trim(F.regexp_replace(F.trim("actvname"), LATE_SIGN_IN, ""))
    attended = checkins.select(F.col("stdid").alias("id"), F.nullif(name, F.lit("")).alias("activity")).where("activity is not null").distinct()
    short = checkin_groups(checkins, "stdid", carry="id").where(quota_flag(F.col("n"), F.col("q")) == 0).select(F.col("stdid").alias("id"))
    # A struct compares null fields as equal.
    students = roster.select("id", F.struct("academy", "classname").alias("class"))
    popular = students.join(attended, "id").groupBy("class", "activity").agg(F.count(F.lit(1)).alias("n"))
    ranked = popular.groupBy("class").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "activity"))).alias("ranked"))
    own = attended.groupBy("id").agg(F.collect_set("activity").alias("own"))
    listed = students.join(short, "id").join(own, "id", "left").join(ranked, "class")
    new = F.filter("ranked", lambda a: ~F.array_contains(F.coalesce("own", F.array().cast("array<string>")), a["activity"]))
    return listed.select("id", F.posexplode(F.slice(new, 1, n)).alias("place", "a")).select(
        "id", (F.col("place") + 1).alias("rank"), "a.activity", (-F.col("a.n")).alias("classmates")
    )


def clean_exams(exams: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per sitting, with the roster's spelling of names and academies and one spelling per subject.

    Equal rows of one student are one sitting typed in repeatedly; rows without a student are sittings of their own.
    """
    # The roster's spellings come along with the student id, and only where they differ from what was typed.
    # Listed by a struct, they are shuffled once more for the join by id: adaptive execution splits a student
    # with very many exam rows only when both sides come straight from a shuffle.
    spelling = F.struct("name", "academy")
    same_id = Window.partitionBy(F.struct("id"))
    listed = roster.withColumn("spellings", F.sort_array(F.collect_list(spelling).over(same_id)))
    rows = repair_student_ids(exams, listed, carry=("spellings",)).withColumns({
        "spellings": F.nullif("spellings", F.array(spelling)), "alone": F.when(F.col("stdid").isNull(), F.col("id")),
    })
    sittings = rows.groupBy("stdid", "name", "examclass", "score", "academy", "alone", "spellings").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("entries")
    )
    known = sittings.select("*", F.inline_outer("spellings").alias("known_name", "known_academy"))
    academy = F.nullif(F.regexp_replace(F.coalesce("known_academy", "academy"), OUTER_SPACE, ""), F.lit(""))
    return known.select(
        "id", "stdid", F.coalesce("known_name", "name").alias("name"), subject_name(F.col("examclass")).alias("subject"),
        F.coalesce(plain_subject(F.col("examclass")).rlike(RETAKE), F.lit(False)).alias("retake"),
        F.when(F.col("score").between(schemas.SCORE_MIN, schemas.SCORE_MAX), F.col("score")).alias("score"),
        F.when(academy.rlike(ACADEMY_SUFFIX), academy).otherwise(F.concat(academy, F.lit("学院"))).alias("academy"), "entries",
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def failure_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two subjects, how often students fail the later one after failing or passing the earlier one."""
    return failure_links(read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE)))


def activity_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities for every student who is short of the quota, going by what classmates attend."""
    checkins = read_activities(spark, table_path(data_dir, schemas.ACTIVITY_TABLE))
    return activity_suggestions(read_roster(spark, table_path(data_dir, schemas.ROSTER_TABLE)), checkins)


def clean_exam_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean exam table, replaced as a whole; if the run fails, the previous one stays."""
    exams, roster = read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE)), read_roster(spark, table_path(data_dir, schemas.ROSTER_TABLE))
    return replace_table(clean_exams(exams, roster), f"{warehouse_root(spark)}/{CLEAN_EXAM_TABLE}")


FAILURE_LINKS_SQL = r"""
WITH rows AS (
  SELECT id, stdid, score, trim(regexp_replace(trim(translate(examclass, '（）ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    '()abcdefghijklmnopqrstuvwxyz')), '\(重修\)$', '')) AS subject
  FROM std_exam WHERE stdid IS NOT NULL AND score BETWEEN 0 AND 100
), firsts AS (
  SELECT stdid, subject, min(id) AS id, arg_min(score, id) < 60 AS fail FROM rows GROUP BY stdid, subject
), counted AS (
  SELECT a.subject AS earlier, b.subject AS later, count(*) AS students, count(*) FILTER (a.fail) AS earlier_failed,
    count(*) FILTER (b.fail) AS later_failed, count(*) FILTER (a.fail AND b.fail) AS both_failed
  FROM firsts a JOIN firsts b ON a.stdid = b.stdid AND a.id < b.id GROUP BY a.subject, b.subject
)
SELECT *, both_failed / nullif(earlier_failed, 0) AS fail_after_fail,
  (later_failed - both_failed) / nullif(students - earlier_failed, 0) AS fail_after_pass
FROM counted
"""

ACTIVITY_SUGGESTIONS_SQL = r"""
WITH attended AS (
  SELECT DISTINCT r.id, r.academy, r.classname, trim(regexp_replace(trim(actvname), '（补签）$', '')) AS activity
  FROM std_actv a JOIN std_allinfo r ON r.id = a.stdid WHERE activity <> ''
), short AS (
  SELECT stdid AS id FROM std_actv GROUP BY stdid HAVING count(*) <= arg_min_null(attempt, id)
), candidates AS (
  SELECT s.id, a.activity, count(*) AS classmates
  FROM short s JOIN std_allinfo r USING (id)
  JOIN attended a ON a.academy IS NOT DISTINCT FROM r.academy AND a.classname IS NOT DISTINCT FROM r.classname AND a.id <> r.id
  WHERE NOT EXISTS (SELECT 1 FROM attended own WHERE own.id = s.id AND own.activity = a.activity)
  GROUP BY s.id, a.activity
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY classmates DESC, activity)::INT AS rank, activity, classmates
FROM candidates QUALIFY rank <= 3
"""
