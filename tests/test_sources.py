"""Declared-schema loading, query scans, text output, refresh targets and surrogate ids."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.operators.surrogate import with_surrogate_ids
from campuslens.plans import feed, files, refresh, reports
from campuslens.sources import files as sources
from campuslens.sources.jdbc import JdbcConnection, custom_schema
from campuslens.sources.query import query_scan
from campuslens.sources.targets import append_table, replace_table
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir
from tests.fixtures import checkins_df, exams_df, feed_df

LOAD_CASES = [
    ("load_exam_files", files.load_exam_files_job, files.LOAD_EXAM_FILES_SQL),
    ("load_activity_files", files.load_activity_files_job, files.LOAD_ACTIVITY_FILES_SQL),
    ("load_roster_files", files.load_roster_files_job, files.LOAD_ROSTER_FILES_SQL),
    ("load_feed_files", files.load_feed_files_job, files.LOAD_FEED_FILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", LOAD_CASES, ids=[c[0] for c in LOAD_CASES])
def test_loads_return_every_row_unchanged(spark, name, job, sql):
    d = sf_dir("odd")
    assert_same_rows(rows_of(job(spark, d)), duckdb_rows(sql, d))


def test_columns_bind_by_name_and_extras_are_dropped(spark, scratch_dir):
    path = os.path.join(scratch_dir, "exams")
    df = exams_df(spark).select("academy", "score", F.lit("x").alias("extra"), "examclass", "name", "stdid", "id")
    df.write.parquet(path)
    loaded = sources.read_exams(spark, path)
    assert loaded.columns == ["id", "stdid", "name", "examclass", "score", "academy"]
    assert rows_of(loaded) == rows_of(exams_df(spark))


def test_missing_or_mistyped_columns_fail(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "missing")
    exams_df(spark).drop("academy").write.parquet(missing)
    with pytest.raises(sources.SchemaMismatch, match="missing column academy"):
        sources.read_exams(spark, missing)
    mistyped = os.path.join(scratch_dir, "mistyped")
    exams_df(spark).withColumn("stdid", F.col("stdid").cast("int")).write.parquet(mistyped)
    with pytest.raises(sources.SchemaMismatch, match="stdid is int"):
        sources.read_exams(spark, mistyped)


def test_null_id_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "nullid")
    nullable = "id bigint, stdid bigint, name string, examclass string, score int, academy string"
    spark.createDataFrame([(None, 1, "n", "c", 1, "a")], nullable).write.parquet(path)
    with pytest.raises(Exception, match="null in column id"):
        sources.read_exams(spark, path).collect()


def test_feed_time_must_be_an_instant(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ntz")
    feed_df(spark).withColumn("ts", F.col("ts").cast("timestamp_ntz")).write.parquet(path)
    with pytest.raises(sources.SchemaMismatch, match="ts is timestamp_ntz"):
        sources.read_feed(spark, path)


def test_query_scan_applies_declared_types(spark):
    rows = query_scan(
        spark,
        "select id, name, age from {test_flink}",
        files.FEED_QUERY_TYPES,
        {"test_flink": feed_df(spark).withColumn("age", F.col("age").cast("bigint"))},
    )
    assert [f.dataType.simpleString() for f in rows.schema.fields] == ["bigint", "string", "int"]


def test_lines_are_written_as_text(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "lines")
    files.print_feed_lines(spark, feed_df(spark, [(3, "a", None, 0), (4, " b,", 1, 1)]), folder)
    assert sorted(r.value for r in spark.read.text(folder).collect()) == ["3,a,null", "4, b,,1"]


def test_lines_match_sql(spark):
    d = sf_dir("odd")
    assert_same_rows(rows_of(files.rows_to_lines_print_job(spark, d)), duckdb_rows(feed.ROWS_TO_LINES_SQL, d))


def test_replace_keeps_old_rows_when_the_computation_fails(spark, scratch_dir):
    target = os.path.join(scratch_dir, "std_scorebar")
    replace_table(reports.academy_average(exams_df(spark)), target)
    before = rows_of(spark.read.parquet(target))
    failing = exams_df(spark).select(
        F.when(F.col("id") == 8, F.raise_error(F.lit("boom"))).otherwise(F.col("academy")).alias("academy"),
        F.lit(1).alias("avgscore"),
    )
    with pytest.raises(Exception, match="boom"):
        replace_table(failing, target)
    assert rows_of(spark.read.parquet(target)) == before
    assert sorted(os.listdir(scratch_dir)) == ["std_scorebar"]


def test_append_never_merges(spark, scratch_dir):
    target = os.path.join(scratch_dir, "test_flinksink")
    rows = feed_df(spark).select("id", "name", "age")
    append_table(rows, target)
    append_table(rows, target)
    got = rows_of(spark.read.parquet(target))
    assert got == sorted(rows_of(rows) * 2, key=repr)


def test_daily_refresh_replaces_only_its_targets_and_is_repeatable(spark, scratch_dir):
    other = os.path.join(scratch_dir, "other_table")
    feed_df(spark).write.parquet(other)
    first = {r.target: r.rows for r in refresh.daily_refresh(spark, exams_df(spark), checkins_df(spark), scratch_dir).collect()}
    second = refresh.daily_refresh(spark, exams_df(spark), checkins_df(spark), scratch_dir)
    assert [r.target for r in second.collect()] == ["std_scorebar", "std_actvalarm", "std_info"]
    assert first == {r.target: r.rows for r in second.collect()} == {"std_scorebar": 2, "std_actvalarm": 4, "std_info": 5}
    bar = refresh.read_target(spark, scratch_dir, "std_scorebar")
    assert sorted(r.id for r in bar.collect()) == [1, 2]
    assert {(r.academy, r.avgscore) for r in bar.collect()} == {("north", 59), ("南院", 76)}
    assert spark.read.parquet(other).count() == 6


def test_key_check_runs_before_replacing(spark, scratch_dir, caplog):
    rows = [(1, 7, "x", "c", 50, "a"), (2, 7, "y", "c", 70, "a")]
    outcome = refresh.refresh_exam_status(exams_df(spark, rows), scratch_dir)
    assert outcome.shared_ids == 1 and outcome.rows == 2


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_surrogate_ids_are_one_to_n(spark, buckets):
    df = reports.subject_average(reports._exams(spark, sf_dir("odd")))
    ids = [r.id for r in with_surrogate_ids(df, ["examclass"], buckets=buckets).collect()]
    assert sorted(ids) == list(range(1, df.count() + 1))


def test_surrogate_ids_job_keeps_the_report(spark):
    d = sf_dir("sf0.001")
    out = refresh.surrogate_ids_job(spark, d)
    assert out.columns == ["id", "academy", "avgscore"]
    assert sorted(r.id for r in out.collect()) == list(range(1, out.count() + 1))
    assert_same_rows(rows_of(out.drop("id")), duckdb_rows(reports.ACADEMY_AVERAGE_SQL, d))


def test_jdbc_options_come_from_the_caller():
    # Connection details made up for the test; no database is contacted.
    conn = JdbcConnection("jdbc:example://db/campus", user="reader", password="not-a-secret")
    assert conn.options() == {"url": "jdbc:example://db/campus", "user": "reader", "password": "not-a-secret"}
    assert custom_schema(schemas.EXAM_SCHEMA) == (
        "id BIGINT, stdid BIGINT, name STRING, examclass STRING, score INT, academy STRING"
    )


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from campuslens.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"exam_status", "leader_feed", "daily_refresh", "stream_exam_status"} <= set(jobs)
    main(["show", "academy_average", "--data", sf_dir("sf0.001"), "--limit", "3"])
    assert "avgscore" in capsys.readouterr().out


def test_failed_overwrite_keeps_the_staged_result(spark, scratch_dir, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from campuslens.sources.targets import ReplaceFailed

    target = os.path.join(scratch_dir, "std_scorebar")
    real = DataFrameWriter.parquet

    def failing_for_target(self, path, *args, **kwargs):
        if path == target:
            raise OSError("storage unavailable")  # a simulated write failure for the test
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing_for_target)
    with pytest.raises(ReplaceFailed, match="kept at"):
        replace_table(reports.academy_average(exams_df(spark)), target)
    kept = [d for d in os.listdir(scratch_dir) if d.startswith("std_scorebar.staging-")]
    assert len(kept) == 1
    assert spark.read.parquet(os.path.join(scratch_dir, kept[0])).count() == 2


def test_a_query_leaves_the_callers_views_alone(spark):
    spark.createDataFrame([(7,)], "v int").createOrReplaceTempView("test_flink")
    files.feed_query_lines(spark, feed_df(spark)).collect()
    assert [r.v for r in spark.table("test_flink").collect()] == [7]


def test_one_file_without_a_declared_column_fails_the_read(spark, scratch_dir):
    from campuslens.streaming.sources import file_stream

    path = os.path.join(scratch_dir, "exams with a gap")
    exams_df(spark).coalesce(1).write.parquet(path)
    exams_df(spark).drop("academy").coalesce(1).write.mode("append").parquet(path)
    for read in (sources.read_exams, lambda s, p: file_stream(s, p, schemas.EXAM_SCHEMA)):
        with pytest.raises(sources.SchemaMismatch, match=r"part-.*\.parquet: missing column academy"):
            read(spark, path)


def test_a_cluster_needs_a_shared_warehouse():
    from types import SimpleNamespace

    from campuslens.sources.workspace import warehouse_root

    def session(master, warehouse):
        conf = {"spark.sql.warehouse.dir": warehouse}
        return SimpleNamespace(conf=SimpleNamespace(get=lambda k, d=None: conf.get(k, d)), sparkContext=SimpleNamespace(master=master))

    unset = f"file:{os.getcwd()}/spark-warehouse"
    with pytest.raises(ValueError, match="do not share"):
        warehouse_root(session("yarn", unset))
    assert warehouse_root(session("yarn", "hdfs:/w")) == "hdfs:/w/campuslens"
    assert warehouse_root(session("local[2]", unset)) == f"{unset}/campuslens"
