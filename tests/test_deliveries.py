"""Registered jobs write their results where they are needed, and return them."""

from __future__ import annotations

import os

import pytest

from campuslens.plans import deliveries, guidance, refresh, reports, students
from campuslens.sources.workspace import warehouse_root
from tests.conftest import rows_of, sf_dir
from tests.fixtures import feed_df

REPORTS = [
    (deliveries.exam_status_job, "std_info"),
    (deliveries.activity_alarm_job, "std_actvalarm"),
    (deliveries.academy_average_job, "std_scorebar"),
]


@pytest.mark.parametrize("job,table", REPORTS)
def test_reports_replace_their_table(spark, job, table):
    for _ in range(2):
        out = job(spark, sf_dir("sf0.001"))
        stored = refresh.read_target(spark, warehouse_root(spark), table)
        shared = [c for c in out.columns if c in stored.columns and c != "id"]
        assert rows_of(stored.select(shared)) == rows_of(out.select(shared))


def test_feed_results_are_appended(spark):
    def stored():
        try:
            return refresh.read_target(spark, warehouse_root(spark), "test_flinksink").count()
        except Exception:
            return 0

    before = stored()
    n = deliveries.session_sum_feed_job(spark, sf_dir("sf0.001")).count()
    assert stored() == before + n
    deliveries.leader_feed_job(spark, sf_dir("sf0.001"))
    assert stored() > before + n


def test_validated_rows_are_split_and_lines_written(spark):
    rows = deliveries.validate_feed_rows_job(spark, sf_dir("sf0.001"))
    root = warehouse_root(spark)
    clean, rest = (spark.read.parquet(f"{root}/test_flink_{k}").count() for k in ("clean", "quarantine"))
    assert clean == rows.where("size(problems) = 0").count() and clean + rest == rows.count()


def test_a_name_with_a_line_break_stays_on_its_line(spark, scratch_dir):
    feed_df(spark, [(1, "a\nb", 5, 0), (2, None, None, 1)]).write.parquet(f"{scratch_dir}/test_flink.parquet")
    assert rows_of(deliveries.feed_lines_job(spark, scratch_dir)) == [("1,a\nb,5",), ("2,null,null",)]


def test_every_shared_status_id_is_listed(spark, scratch_dir):
    # Made-up rows: 30 students, each entered under two names.
    rows = [(2 * i + k, i, f"n{i}-{k}", "s", 70, "a") for i in range(30) for k in range(2)]
    exams = spark.createDataFrame(rows, "id long, stdid long, name string, examclass string, score int, academy string")
    outcome = refresh.store_exam_status(reports.exam_status(exams), scratch_dir)
    assert outcome.shared_ids == 30
    assert spark.read.parquet(f"{scratch_dir}/std_info_shared_ids").count() == 30


# Jobs and a table that each of them stores.
STORED = [
    (deliveries.academy_average_job, "std_scorebar"),
    (guidance.clean_exam_table_job, "std_exam_sittings"),
    (deliveries.activity_alarm_job, "std_actvalarm"),
    (deliveries.exam_status_job, "std_info"),
    (refresh.daily_refresh_job, "std_info_shared_ids"),
    (deliveries.leader_feed_job, "test_flinksink"),
    (deliveries.leader_feed_dedup_job, "test_flinksink"),
    (students.repair_student_ids_job, "std_exam_unresolved"),
    (deliveries.session_sum_feed_job, "test_flinksink"),
    (deliveries.session_half_sum_feed_job, "test_flinksink"),
    (students.student_transcripts_job, "std_exam_unmatched"),
    (deliveries.validate_activity_rows_job, "std_actv_clean"),
    (deliveries.validate_exam_rows_job, "std_exam_clean"),
    (deliveries.validate_feed_rows_job, "test_flink_clean"),
]


@pytest.mark.parametrize("job,table", STORED)
def test_a_cluster_without_a_warehouse_stores_tables_by_its_checkpoints(spark, scratch_dir, monkeypatch, job, table):
    conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": scratch_dir}
    get = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, *default: conf.get(key) or get(self, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    job(spark, sf_dir("sf0.001"))
    assert spark.read.parquet(f"{scratch_dir}/campuslens/{table}").columns
