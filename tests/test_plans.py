"""Shapes of the physical plans: shuffles, Python, windows and broadcasts."""

from __future__ import annotations

import re

from campuslens.plans import feed, guidance, reports
from campuslens.sources.files import read_exams, read_roster
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_shuffle_once_and_run_no_python(spark):
    d = sf_dir("sf0.001")
    for job in (reports.exam_status_job, reports.activity_alarm_job, reports.academy_average_job):
        plan = plan_of(job(spark, d))
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_report_scans_read_only_needed_columns(spark):
    plan = plan_of(reports.academy_average_job(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<score:int,academy:string>" in plan


def unpartitioned_windows(plan: str) -> int:
    """Window operators whose specification starts with a sort order, i.e. has no partition."""
    first_spec = re.compile(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC) NULLS|specifiedwindowframe)")
    return sum(1 for line in plan.splitlines() if "Window [" in line and first_spec.search(line))


def test_windows_over_rows_are_always_partitioned(spark):
    # Only the per-bucket summary, whose size is fixed before the job runs, is ordered as a
    # whole; windows over input rows are always partitioned by bucket.
    d = sf_dir("sf0.001")
    expected = {
        feed.running_sum_job: 0,
        feed.session_sum_job: 0,
        feed.running_sum_event_time_job: 0,
        feed.running_leader_job: 1,
        feed.late_feed_rows_job: 1,
    }
    for job, count in expected.items():
        assert unpartitioned_windows(plan_of(job(spark, d))) == count, job.__name__


def test_leader_shuffles_rows_once_and_broadcasts_only_the_summary(spark):
    df = feed.running_leader_job(spark, sf_dir("sf0.001"))
    df.collect()
    final = plan_of(df)
    assert "isFinalPlan=true" in final
    assert final.count("BroadcastQueryStage") == 1
    # The rows are shuffled by bucket once; the second branch reads the same shuffle output.
    assert "ReusedExchange" in final and "hashpartitioning(_bucket" in final


def test_the_leader_feed_removes_copies_and_shuffles_by_range_once(spark):
    df = feed.leader_feed_dedup_job(spark, sf_dir("sf0.001"))
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    # Every further use of the rows reads a shuffle that is already there, so one scan is left.
    assert final.count("FileScan parquet") == 1, final


def test_clean_exams_shuffle_rows_by_student_and_by_sitting_only(spark):
    d = sf_dir("sf0.001")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = guidance.clean_exams(read_exams(spark, f"{d}/std_exam.parquet"), read_roster(spark, f"{d}/std_allinfo.parquet"))
        df.collect()
        final = plan_of(df).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # A reused shuffle is listed after a comma.
    assert len(re.findall(r"(?<!, )Exchange hashpartitioning\(stdid", final)) == 2, final
    assert "ReusedExchange" in final


def test_sessions_shuffle_rows_once(spark):
    df = feed.session_sum_job(spark, sf_dir("sf0.001"))
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1
