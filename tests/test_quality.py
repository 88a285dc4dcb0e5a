"""Row validation and key-quality checks."""

from __future__ import annotations

import pytest

from campuslens.plans import quality
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir
from tests.fixtures import exams_df, feed_df


def test_exam_rules_in_order(spark):
    rows = [
        (1, None, "　 ", "c", 120, None),  # ideographic and ASCII spaces only
        (2, 5, " ann ", "c", 0, "a"),
        (3, 5, None, None, None, "a"),
        (4, 5, "b", "c", -1, "a"),
    ]
    got = {r.id: list(r.problems) for r in quality.validate_exam_rows(exams_df(spark, rows)).collect()}
    assert got == {
        1: ["stdid_missing", "name_missing", "score_out_of_range", "academy_missing"],
        2: [],
        3: ["name_missing", "examclass_missing", "score_missing"],
        4: ["score_out_of_range"],
    }


def test_feed_rules_and_clean_split(spark):
    from campuslens.operators.validate import split_clean

    annotated = quality.validate_feed_rows(feed_df(spark, [(1, None, 3, 0), (2, "a", None, None), (3, "b", 1, 1)]))
    clean, quarantine = split_clean(annotated)
    assert [r.id for r in clean.collect()] == [3]
    assert {r.id: list(r.problems) for r in quarantine.collect()} == {1: ["name_missing"], 2: ["age_missing", "ts_missing"]}
    assert clean.count() + quarantine.count() == annotated.count()


def test_key_checks_on_hand_made_rows(spark):
    rows = [
        (1, 7, "x", "c", 1, "a"),
        (2, 7, "ｘ", "c", 1, "a"),  # full-width spelling of the same student
        (3, 8, "x", "c", 1, "a"),
        (4, None, "x", "c", 1, "a"),
        (5, 9, None, "c", 1, "a"),
    ]
    df = exams_df(spark, rows)
    assert {tuple(r) for r in quality.exam_key_check(df).collect()} == {(7, 2)}
    assert [(r.stdid, list(r.names), r.rows) for r in quality.stdid_name_conflicts(df).collect()] == [(7, ["x", "ｘ"], 2)]
    assert {tuple(r) for r in quality.namesake_report(df).collect()} == {("x", 2, 3)}


SQL_CASES = [
    ("validate_exam_rows", quality.validate_exam_rows_job, quality.VALIDATE_EXAM_ROWS_SQL),
    ("validate_activity_rows", quality.validate_activity_rows_job, quality.VALIDATE_ACTIVITY_ROWS_SQL),
    ("validate_feed_rows", quality.validate_feed_rows_job, quality.VALIDATE_FEED_ROWS_SQL),
    ("exam_key_check", quality.exam_key_check_job, quality.EXAM_KEY_CHECK_SQL),
    ("stdid_name_conflicts", quality.stdid_name_conflicts_job, quality.STDID_NAME_CONFLICTS_SQL),
    ("namesake_report", quality.namesake_report_job, quality.NAMESAKE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_quality_jobs_match_sql(spark, folder, name, job, sql):
    d = sf_dir(folder)
    assert_same_rows(rows_of(job(spark, d)), duckdb_rows(sql, d))


def test_validated_rows_go_to_clean_and_quarantine_tables(spark, scratch_dir):
    annotated = quality.validate_feed_rows(feed_df(spark, [(1, None, 3, 0), (2, "a", None, None), (3, "b", 1, 1)]))
    quality.write_validated(annotated, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    clean = spark.read.parquet(f"{scratch_dir}/clean")
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert clean.columns == ["id", "name", "age", "ts"]
    assert [r.id for r in clean.collect()] == [3]
    assert sorted(r.id for r in quarantine.collect()) == [1, 2]


def test_every_python_white_space_makes_a_blank_name(spark):
    import sys

    from tests.fixtures import exams_df as make

    blanks = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
    rows = [(i, 1, ch * 2, "c", 1, "a") for i, ch in enumerate(blanks, start=1)]
    rows.append((999, 1, "\u200b", "c", 1, "a"))  # a zero-width space is not white space
    got = {r.id: "name_missing" in r.problems for r in quality.validate_exam_rows(make(spark, rows)).collect()}
    assert all(got[i] for i in range(1, len(blanks) + 1)) and not got[999]
    d = {r.id: list(r.problems) for r in quality.validate_exam_rows(make(spark, rows)).collect()}
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE std_exam (id BIGINT, stdid BIGINT, name VARCHAR, examclass VARCHAR, score INT, academy VARCHAR)")
    con.executemany("INSERT INTO std_exam VALUES (?, ?, ?, ?, ?, ?)", rows)
    sql = {r[0]: list(r[6]) for r in con.execute(quality.VALIDATE_EXAM_ROWS_SQL).fetchall()}
    assert sql == d
