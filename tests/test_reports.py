"""The student reports on hand-made edge cases and against SQL over the sample tables."""

from __future__ import annotations

import pytest

from campuslens import schemas
from campuslens.plans import reports
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir
from tests.fixtures import checkins_df, exams_df, roster_df

EXAM_REASON = schemas.EXAM_REASON
ACTIVITY_REASON = schemas.ACTIVITY_REASON


def test_exam_status_edge_cases(spark):
    out = reports.exam_status(exams_df(spark))
    assert out.columns == ["id", "name", "classname", "inschool", "passrate", "actvrate", "result"]
    got = {(r.id, r.name, r.passrate) for r in out.collect()}
    assert got == {(10, "ann", "Pass"), (11, "bo", "Fail"), (13, "cy", "Pass"), (14, "Ann", "Pass"), (15, "di", None)}
    for r in out.collect():
        assert r.result == EXAM_REASON
        assert r.classname is None and r.inschool is None and r.actvrate is None


def test_academy_average_is_over_rows_not_students(spark):
    got = {(r.academy, r.avgscore) for r in reports.academy_average(exams_df(spark)).collect()}
    assert got == {("north", 59), ("南院", 76)}


def test_activity_alarm_edge_cases(spark):
    out = reports.activity_alarm(checkins_df(spark))
    assert out.columns == ["stdid", "name", "ifattempt", "result"]
    got = {(r.stdid, r.name, r.ifattempt) for r in out.collect()}
    assert got == {(10, "ann", 1), (11, "bo", 0), (12, "cy", 0), (15, "di", None)}
    assert {r.result for r in out.collect()} == {ACTIVITY_REASON}


def test_inclusive_alarm_counts_meeting_the_quota(spark):
    got = {(r.name, r.ifattempt) for r in reports.activity_alarm_inclusive(checkins_df(spark)).collect()}
    assert got == {("ann", 1), ("bo", 1), ("cy", 0), ("di", None)}


def test_failing_only_variants(spark):
    assert {r.name for r in reports.exam_status_failing_only(exams_df(spark)).collect()} == {"bo"}
    assert {r.name for r in reports.activity_alarm_failing_only(checkins_df(spark)).collect()} == {"bo", "cy"}


def test_by_stdid_keeps_namesakes_apart(spark):
    got = {(r.id, r.name, r.passrate) for r in reports.exam_status_by_stdid(exams_df(spark)).collect()}
    assert (13, "cy", "Pass") in got and (12, "cy", "Fail") in got


def test_null_names_form_one_group(spark):
    rows = [(1, 1, None, "x", 70, "a"), (2, 2, None, "x", 40, "a"), (3, 3, "e", "x", 10, None)]
    out = {(r.id, r.name, r.passrate) for r in reports.exam_status(exams_df(spark, rows)).collect()}
    assert out == {(1, None, "Fail"), (3, "e", "Fail")}
    avg = {(r.academy, r.avgscore) for r in reports.academy_average(exams_df(spark, rows)).collect()}
    assert avg == {("a", 55), (None, 10)}


def test_negative_mean_truncates_toward_zero(spark):
    rows = [(1, 1, "n", "x", -3, "a"), (2, 1, "n", "x", 0, "a")]
    totals = reports.student_score_totals(exams_df(spark, rows)).collect()
    assert [(r.score_sum, r.score_count, r.rows, r.mean) for r in totals] == [(-3, 2, 2, -1)]


def test_overall_average_has_one_row_even_when_empty(spark):
    empty = exams_df(spark, [])
    rows = reports.overall_average(empty).collect()
    assert len(rows) == 1 and rows[0].avgscore is None and rows[0].scored == 0


def test_overview_and_alerts(spark):
    overview = {tuple(r) for r in reports.student_overview(exams_df(spark), checkins_df(spark)).collect()}
    assert ("Ann", 14, "Pass", None, None) in overview
    assert ("bo", 11, "Fail", 11, 0) in overview
    alerts = {tuple(r) for r in reports.student_alerts(exams_df(spark), checkins_df(spark)).collect()}
    assert alerts == {("bo", True, True), ("cy", False, True)}


def test_enriched_copies_roster_text_unchanged(spark):
    out = {r.name: (r.classname, r.inschool) for r in reports.exam_status_enriched(exams_df(spark), roster_df(spark)).collect()}
    assert out["ann"] == ("cs-2024-1班", "1")
    assert out["bo"] == ("cs-2024-1班", " 1")
    assert out["cy"] == (None, "是")
    assert out["Ann"] == (None, None)


def test_roster_coverage_counts_zero_when_nothing_matches(spark):
    out = {r.id: (r.exam_rows, r.checkins) for r in reports.roster_activity_coverage(
        roster_df(spark), exams_df(spark), checkins_df(spark)).collect()}
    assert out == {10: (2, 2), 11: (2, 1), 13: (1, 0), 99: (0, 0)}


def test_faculty_and_activity_summaries(spark):
    counts = {tuple(r) for r in reports.academy_pass_counts(exams_df(spark)).collect()}
    assert counts == {("north", 3, 1, 1, 1), ("南院", 2, 2, 0, 0)}
    popular = {(r.actvname, r.checkins, r.students, tuple(r.quotas)) for r in reports.activity_popularity(checkins_df(spark)).collect()}
    assert popular == {("choir", 4, 3, (1, 5)), ("chess", 2, 2, (1,))}
    rates = {r.examclass: (r.scored, r.below_mark) for r in reports.subject_fail_rates(exams_df(spark)).collect()}
    assert rates == {"math": (4, 2), "art": (3, 1)}


def test_results_do_not_depend_on_partitioning(spark):
    exams = reports._exams(spark, sf_dir("odd"))
    a = rows_of(reports.exam_status(exams))
    b = rows_of(reports.exam_status(exams.repartition(7, "score").sortWithinPartitions("stdid")))
    assert a == b


SQL_CASES = [
    ("exam_status", reports.exam_status_job, reports.EXAM_STATUS_SQL),
    ("activity_alarm", reports.activity_alarm_job, reports.ACTIVITY_ALARM_SQL),
    ("academy_average", reports.academy_average_job, reports.ACADEMY_AVERAGE_SQL),
    ("student_score_totals", reports.student_score_totals_job, reports.STUDENT_SCORE_TOTALS_SQL),
    ("activity_attendance_counts", reports.activity_attendance_counts_job, reports.ACTIVITY_ATTENDANCE_COUNTS_SQL),
    ("subject_average", reports.subject_average_job, reports.SUBJECT_AVERAGE_SQL),
    ("overall_average", reports.overall_average_job, reports.OVERALL_AVERAGE_SQL),
    ("exam_status_by_stdid", reports.exam_status_by_stdid_job, reports.EXAM_STATUS_BY_STDID_SQL),
    ("activity_alarm_by_stdid", reports.activity_alarm_by_stdid_job, reports.ACTIVITY_ALARM_BY_STDID_SQL),
    ("exam_status_failing_only", reports.exam_status_failing_only_job, reports.EXAM_STATUS_FAILING_ONLY_SQL),
    ("activity_alarm_failing_only", reports.activity_alarm_failing_only_job, reports.ACTIVITY_ALARM_FAILING_ONLY_SQL),
    ("activity_alarm_inclusive", reports.activity_alarm_inclusive_job, reports.ACTIVITY_ALARM_INCLUSIVE_SQL),
    ("student_overview", reports.student_overview_job, reports.STUDENT_OVERVIEW_SQL),
    ("student_alerts", reports.student_alerts_job, reports.STUDENT_ALERTS_SQL),
    ("exam_status_enriched", reports.exam_status_enriched_job, reports.EXAM_STATUS_ENRICHED_SQL),
    ("roster_activity_coverage", reports.roster_activity_coverage_job, reports.ROSTER_ACTIVITY_COVERAGE_SQL),
    ("academy_pass_counts", reports.academy_pass_counts_job, reports.ACADEMY_PASS_COUNTS_SQL),
    ("activity_popularity", reports.activity_popularity_job, reports.ACTIVITY_POPULARITY_SQL),
    ("subject_fail_rates", reports.subject_fail_rates_job, reports.SUBJECT_FAIL_RATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_reports_match_sql(spark, folder, name, job, sql):
    d = sf_dir(folder)
    assert_same_rows(rows_of(job(spark, d)), duckdb_rows(sql, d))
