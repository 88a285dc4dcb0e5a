"""Reports by student id: SQL comparisons and hand-made edge cases. All rows here are made up."""

from __future__ import annotations

import pytest

from campuslens import schemas
from campuslens.plans import students
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir
from tests.fixtures import exams_df


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (students.class_report_job, students.CLASS_REPORT_SQL),
        (students.scholarship_ranking_job, students.SCHOLARSHIP_RANKING_SQL),
    ],
)
def test_reports_match_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same_rows(rows_of(job(spark, d)), duckdb_rows(sql, d))


def roster_df(spark, rows):
    return spark.createDataFrame([(i, name, "c", "1", academy) for i, name, academy in rows], schemas.ROSTER_SCHEMA)


def test_an_empty_roster_still_has_its_overall_row(spark):
    checkins = spark.createDataFrame([], schemas.ACTIVITY_SCHEMA)
    assert rows_of(students.class_report(roster_df(spark, []), exams_df(spark, []), checkins)) == [("all", None, None, 0, 0, 0, 0, 0)]


def test_transcripts_merge_retakes_and_spellings(spark):
    roster = roster_df(spark, [(1, "ann", "north"), (2, "bo", None)])
    rows = [
        (1, 1, "x", "Math（A）", 40, "n"), (2, 1, "x", " math(a) (重修) ", 75, "n"), (3, 1, "x", "math(a)", 101, "n"),
        (4, 1, "x", None, 10, "n"), (5, 1, "x", "art", None, "n"), (6, 9, "x", "art", 1, "n"), (7, None, "x", "art", 1, "n"),
    ]
    exams = exams_df(spark, rows)
    got = rows_of(students.student_transcripts(roster, exams))
    assert got == [
        (1, "ann", "north", ((None, 10, False), ("art", None, None), ("math(a)", 75, True)), 1, 1),
        (2, "bo", None, (), 0, 0),
    ]
    assert [r[0] for r in rows_of(students.unmatched_exams(roster, exams))] == [6, 7]


def test_student_ids_are_repaired_only_for_a_single_fit(spark):
    roster = roster_df(
        spark,
        [(1, "Ａnn Lee", " 文学院"), (2, "bo", "理学院"), (3, "BO", "理"), (4, " ", "理"), (5, "Zoé", "理"), (6, "cy", None)],
    )
    rows = [
        (1, None, "ann lee", "m", 1, "文"), (2, 77, "bo", "m", 1, "理"), (3, 2, "other", "m", 1, None),
        (4, None, "", "m", 1, "理"), (5, None, "ZOÉ", "m", 1, "理学院　"), (6, 78, "cy", "m", 1, None), (7, None, None, "m", 1, "理"),
    ]
    repaired = students.repair_student_ids(exams_df(spark, rows), roster)
    assert [(r[0], r[1], r[6]) for r in rows_of(repaired)] == [
        (1, 1, "repaired"), (2, 77, "unresolved"), (3, 2, "kept"), (4, None, "unresolved"),
        (5, 5, "repaired"), (6, 78, "unresolved"), (7, None, "unresolved"),
    ]
    again = students.repair_student_ids(repaired.drop("outcome"), roster)
    assert [r[:2] for r in rows_of(again)] == [r[:2] for r in rows_of(repaired)]
