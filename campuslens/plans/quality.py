"""Validation and data-quality jobs.

* validate: every row with the list of rules it breaks; clean rows go on, the rest are
  quarantined with their reasons;
* key check: student ids that the exam status report would put on more than one row;
* spelling conflicts: student ids entered under several spellings of a name;
* namesakes: names shared by several student ids, which the name-keyed reports merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens import schemas
from campuslens.operators import quality, validate
from campuslens.operators.validate import WHITE_SPACE_CLASS
from campuslens.plans.reports import exam_status
from campuslens.sources.files import read_activities, read_exams, read_feed, table_path
from campuslens.sources.targets import append_table


def validate_exam_rows(exams: DataFrame) -> DataFrame:
    return validate.annotate(exams, validate.exam_rules(schemas.SCORE_MIN, schemas.SCORE_MAX))


def validate_activity_rows(checkins: DataFrame) -> DataFrame:
    return validate.annotate(checkins, validate.activity_rules())


def validate_feed_rows(feed: DataFrame) -> DataFrame:
    return validate.annotate(feed, validate.feed_rules())


def write_validated(annotated: DataFrame, clean_target: str, quarantine_target: str) -> None:
    """Append clean rows (without ``problems``) and quarantined rows (with them) to two tables.

    The annotation is computed once per output; both outputs read the same input, so
    together they hold exactly the input rows.
    """
    clean, quarantine = validate.split_clean(annotated)
    append_table(clean, clean_target)
    append_table(quarantine, quarantine_target)


def exam_key_check(exams: DataFrame) -> DataFrame:
    """Ids shared by two or more exam status rows; empty when ``id`` can be a primary key."""
    return quality.shared_first_ids(exam_status(exams))


def stdid_name_conflicts(exams: DataFrame) -> DataFrame:
    return quality.spellings_per_id(exams)


def namesake_report(exams: DataFrame) -> DataFrame:
    return quality.ids_per_name(exams)


VALIDATE_EXAM_ROWS_SQL = r"""
SELECT id, stdid, name, examclass, score, academy,
  list_filter([
    CASE WHEN stdid IS NULL THEN 'stdid_missing' END,
    CASE WHEN name IS NULL OR regexp_matches(name, '^[{ws}]*$') THEN 'name_missing' END,
    CASE WHEN examclass IS NULL THEN 'examclass_missing' END,
    CASE WHEN score IS NULL THEN 'score_missing' END,
    CASE WHEN score < 0 OR score > 100 THEN 'score_out_of_range' END,
    CASE WHEN academy IS NULL THEN 'academy_missing' END], lambda x: x IS NOT NULL) AS problems
FROM std_exam
""".replace("{ws}", WHITE_SPACE_CLASS)

VALIDATE_ACTIVITY_ROWS_SQL = r"""
SELECT id, stdid, name, actvname, attempt,
  list_filter([
    CASE WHEN stdid IS NULL THEN 'stdid_missing' END,
    CASE WHEN name IS NULL OR regexp_matches(name, '^[{ws}]*$') THEN 'name_missing' END,
    CASE WHEN actvname IS NULL THEN 'actvname_missing' END,
    CASE WHEN attempt IS NULL THEN 'attempt_missing' END,
    CASE WHEN attempt < 0 THEN 'attempt_negative' END], lambda x: x IS NOT NULL) AS problems
FROM std_actv
""".replace("{ws}", WHITE_SPACE_CLASS)

VALIDATE_FEED_ROWS_SQL = """
SELECT id, name, age, ts,
  list_filter([
    CASE WHEN name IS NULL THEN 'name_missing' END,
    CASE WHEN age IS NULL THEN 'age_missing' END,
    CASE WHEN ts IS NULL THEN 'ts_missing' END], lambda x: x IS NOT NULL) AS problems
FROM test_flink
"""

EXAM_KEY_CHECK_SQL = """
SELECT id, count(*) AS groups FROM (
  SELECT arg_min_null(stdid, id) AS id FROM std_exam GROUP BY name)
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

STDID_NAME_CONFLICTS_SQL = """
SELECT stdid, list_sort(list_distinct(list(name))) AS names, count(*) AS rows
FROM std_exam WHERE stdid IS NOT NULL
GROUP BY stdid HAVING count(DISTINCT name) >= 2
"""

NAMESAKE_REPORT_SQL = """
SELECT name, count(DISTINCT stdid) AS students, count(*) AS rows
FROM std_exam WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT stdid) >= 2
"""


def _exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exams(spark, table_path(data_dir, schemas.EXAM_TABLE))


def validate_exam_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam row with the list of rules it breaks (empty when clean)."""
    return validate_exam_rows(_exams(spark, data_dir))


def validate_activity_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check-in row with the list of rules it breaks (empty when clean)."""
    return validate_activity_rows(read_activities(spark, table_path(data_dir, schemas.ACTIVITY_TABLE)))


def validate_feed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with the list of fields it lacks (empty when clean)."""
    return validate_feed_rows(read_feed(spark, table_path(data_dir, schemas.FEED_TABLE)))


def exam_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student ids the exam status would put on more than one row, with how many."""
    return exam_key_check(_exams(spark, data_dir))


def stdid_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student ids entered under two or more spellings of a name, with the spellings."""
    return stdid_name_conflicts(_exams(spark, data_dir))


def namesake_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by two or more student ids, which the name-keyed reports merge."""
    return namesake_report(_exams(spark, data_dir))
