"""File streams under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from campuslens.sources.files import check_files, enforce_declared
from campuslens.sources.targets import _hadoop_path

DEFAULT_FILES_PER_TRIGGER = 1000


def file_stream(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    *,
    non_null: tuple[str, ...] = (),
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder, or one file) under ``declared``.

    Each file present at start is checked against the declaration, so a run that drains its input
    checks what it reads. A single file is read
    by streaming its folder with a filter on its name. Each micro-batch takes at most
    ``max_files_per_trigger`` files, so a large backlog drains in bounded batches.
    """
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        check_files(spark, path, declared)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        stream = reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    else:
        stream = reader.parquet(path)
    return enforce_declared(stream, declared, non_null=non_null, where=path)
