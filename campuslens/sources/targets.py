"""Report targets and sinks stored as Parquet folders, and text output.

``replace_table`` is a full refresh that never leaves a half-computed target: the result is
first written to a staging folder next to the target, which runs the whole computation. Only
then is the target replaced, from the staged files, by Spark's overwrite. A failed
computation leaves the previous target as it was. Only the named target is touched, and the
staging folder, which this run created, is removed afterwards.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same run."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back, cutting the lineage."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


class ReplaceFailed(RuntimeError):
    """The new result was computed but could not be written over the target."""


def replace_table(
    df: DataFrame,
    target: str,
    *,
    before_replace: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace the Parquet folder ``target`` with ``df``; return the new contents.

    The result is computed into a staging folder beside the target first; Spark's overwrite
    then replaces the target from the staged files, so a failure while computing never
    touches it. ``before_replace`` sees the fully computed result before the target is
    touched; raising from it keeps the previous target. If the overwrite itself fails, the
    staged result is kept and named in the error, so the refresh can be finished from it.
    """
    spark = df.sparkSession
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"
    try:
        staged = materialize(df, staging)
        if before_replace is not None:
            before_replace(staged)
    except BaseException:
        _remove_own(spark, staging)
        raise
    try:
        staged.write.mode("overwrite").parquet(target)
    except Exception as err:
        raise ReplaceFailed(f"writing {target} failed; the new result is kept at {staging}") from err
    _remove_own(spark, staging)
    return spark.read.parquet(target)


def append_table(df: DataFrame, target: str) -> None:
    """Append ``df`` to the Parquet folder ``target`` (created on first use). Nothing is merged."""
    df.write.mode("append").parquet(target)


def write_lines(lines: DataFrame, folder: str, *, column: str = "line") -> None:
    """Write one text line per row of the single string column ``column``."""
    lines.select(column).write.mode("errorifexists").text(folder)
