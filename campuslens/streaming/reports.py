"""The three student reports over a stream of files, refreshing their targets.

The report is an ordinary streaming aggregation: Spark keeps one aggregation buffer per key
in its state store (sum, count and the value at the smallest id so far), so the row with the
smallest id wins even when it arrives in a later batch, and no row is counted twice across
batches, stops or restarts. In ``complete`` mode every batch sees the full result, which
replaces the target through the same staged refresh as the batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campuslens import schemas
from campuslens.operators.surrogate import with_surrogate_ids
from campuslens.plans.reports import academy_average, activity_alarm, exam_status
from campuslens.sources.files import table_path
from campuslens.sources.targets import materialize, replace_table
from campuslens.sources.workspace import run_folder, stream_folder
from campuslens.streaming.sources import file_stream


def refresh_from_stream(
    report: DataFrame,
    target: str,
    checkpoint: str,
    *,
    number_rows_by: list[str] | None = None,
    available_now: bool = True,
) -> None:
    """Run ``report`` (a streaming aggregate) and replace ``target`` after every batch.

    With ``number_rows_by`` the target numbers its rows 1..n in an ``id`` column. Blocks
    until all available input is processed when ``available_now`` is set.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if number_rows_by:
            # Numbering reads its rows twice; written first, the batch updates its state once.
            batch = with_surrogate_ids(materialize(batch, run_folder(batch.sparkSession, "batch")), number_rows_by)
        replace_table(batch, target)

    writer = report.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


def _drain(spark: SparkSession, job: str, report: Callable[[DataFrame], DataFrame], source: str,
           declared, target_table: str, number_rows_by: list[str] | None, columns: list[str]) -> DataFrame:
    folder = stream_folder(spark, job, source)
    target = f"{folder}/{target_table}"
    stream = file_stream(spark, source, declared, non_null=("id",))
    refresh_from_stream(report(stream), target, f"{folder}/checkpoint", number_rows_by=number_rows_by)
    # A later run replaces the target, so the caller gets rows of its own.
    return materialize(spark.read.parquet(target).select(*columns), run_folder(spark, job))


def stream_exam_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam status over the exam table read as a stream of files, refreshing the status table."""
    return _drain(
        spark, "stream_exam_status", exam_status, table_path(data_dir, schemas.EXAM_TABLE), schemas.EXAM_SCHEMA,
        schemas.STUDENT_STATUS_TABLE, None, schemas.STUDENT_STATUS_SCHEMA.names,
    )


def stream_activity_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity alarm over the check-ins read as a stream of files, refreshing the alarm table."""
    return _drain(
        spark, "stream_activity_alarm", activity_alarm, table_path(data_dir, schemas.ACTIVITY_TABLE),
        schemas.ACTIVITY_SCHEMA, schemas.ACTIVITY_ALARM_TABLE, ["name"], schemas.ACTIVITY_ALARM_SCHEMA.names,
    )


def stream_academy_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Academy average over the exam table read as a stream of files, refreshing the score bar."""
    return _drain(
        spark, "stream_academy_average", academy_average, table_path(data_dir, schemas.EXAM_TABLE),
        schemas.EXAM_SCHEMA, schemas.SCORE_BAR_TABLE, ["academy"], schemas.SCORE_BAR_SCHEMA.names,
    )
