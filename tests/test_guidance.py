"""Guidance reports against SQL, and the clean exam table on hand-made rows. All rows here are made up."""

from __future__ import annotations

import pytest

from campuslens.plans import guidance
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir
from tests.fixtures import exams_df
from tests.test_students import roster_df


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (guidance.failure_links_job, guidance.FAILURE_LINKS_SQL),
        (guidance.activity_suggestions_job, guidance.ACTIVITY_SUGGESTIONS_SQL),
    ],
)
def test_reports_match_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    rows = rows_of(job(spark, d))
    assert rows
    assert_same_rows(rows, duckdb_rows(sql, d))


def test_clean_rows_are_sittings(spark):
    roster = roster_df(spark, [(1, "ann", "文"), (2, None, None), (3, "cy", "　 ")])
    rows = [
        (1, 1, "Ann ", "Art（重修）", 70, "x"), (2, 1, "Ann ", "Art（重修）", 70, "x"), (3, 1, "Ann ", "Art（重修）", 71, "x"),
        (4, None, None, None, 999, None), (5, None, None, None, 999, None), (6, 2, "bo", " b ", -1, "　理学院 "), (7, 3, "c", "b", None, "y"),
    ]
    assert rows_of(guidance.clean_exams(exams_df(spark, rows), roster)) == [
        (1, 1, "ann", "art", True, 70, "文学院", 2), (3, 1, "ann", "art", True, 71, "文学院", 1),
        (4, None, None, None, False, None, None, 1), (5, None, None, None, False, None, None, 1),
        (6, 2, "bo", "b", False, None, "理学院", 1), (7, 3, "cy", "b", False, None, None, 1),
    ]


def test_a_repeated_roster_id_repeats_its_sittings(spark):
    roster = roster_df(spark, [(1, "ann", "文"), (1, "ann", "文"), (2, "bo", "理"), (2, "Bob", None), (3, "cy", "理")])
    rows = [
        (1, 1, "ann", "art", 70, "文"), (2, 2, "bo", "art", 70, "理"), (3, None, "bo", "art", 70, "理"), (4, 3, None, "art", 70, None),
        (5, 9, "cy", "art", 70, "理"), (6, 9, "dan", "art", 70, None), (7, 9, "dan", "art", 70, None),
    ]
    assert rows_of(guidance.clean_exams(exams_df(spark, rows), roster)) == [
        (1, 1, "ann", "art", False, 70, "文学院", 2), (1, 1, "ann", "art", False, 70, "文学院", 2),
        (2, 2, "Bob", "art", False, 70, "理学院", 3), (2, 2, "bo", "art", False, 70, "理学院", 3),
        (4, 3, "cy", "art", False, 70, "理学院", 1), (5, 3, "cy", "art", False, 70, "理学院", 1), (6, 9, "dan", "art", False, 70, None, 2),
    ]


def test_the_clean_table_counts_every_exam_row(spark):
    for folder in ("odd", "sf0.001"):
        table = guidance.clean_exam_table_job(spark, sf_dir(folder))
        exams = spark.read.parquet(f"{sf_dir(folder)}/std_exam.parquet")
        assert table.selectExpr("sum(entries)").first()[0] == exams.count() and table.select("id").distinct().count() == table.count()
