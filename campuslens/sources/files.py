"""Parquet tables read under a declared schema.

Columns are bound by name, never by position. Before any row is read, each file's own schema
is checked against the declaration: a missing column or a column of another type fails the
read and names the file. Extra columns are not returned. When the key column must never be null, a null key
fails the job as soon as a task meets it; that check runs inside the scan's own stage and
costs no extra pass over the data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens import schemas


FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """The files do not carry a declared column under its declared type."""


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside a data folder holding one ``<table>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, where: str = "") -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists in ``found`` with its type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Check the footer of every Parquet file at ``path``; a merged schema would hide a column
    that only some files lack."""

    def check(file: str) -> None:
        check_schema(spark.read.parquet(file).schema, declared, where=file)

    files = [unquote(f) for f in spark.read.schema(declared).parquet(path).inputFiles()]
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, files))


def read_declared(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    *,
    non_null: tuple[str, ...] = (),
) -> DataFrame:
    """Read Parquet at ``path`` under ``declared``, binding columns by name.

    Every file is compared with the declaration first. Columns named in ``non_null`` raise an error when a null shows up.
    """
    check_files(spark, path, declared)
    return enforce_declared(spark.read.schema(declared).parquet(path), declared, non_null=non_null, where=path)


def enforce_declared(df: DataFrame, declared: T.StructType, *, non_null: tuple[str, ...] = (), where: str = "") -> DataFrame:
    """Select the declared columns by name, failing on a null in any ``non_null`` column.

    Works on batch and streaming DataFrames alike.
    """
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if field.name in non_null:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{where}: null in column {field.name}"))).otherwise(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_exams(spark: SparkSession, path: str) -> DataFrame:
    """Exam sittings: ``id, stdid, name, examclass, score, academy``; a null ``id`` fails."""
    return read_declared(spark, path, schemas.EXAM_SCHEMA, non_null=("id",))


def read_activities(spark: SparkSession, path: str) -> DataFrame:
    """Activity check-ins: ``id, stdid, name, actvname, attempt``; a null ``id`` fails."""
    return read_declared(spark, path, schemas.ACTIVITY_SCHEMA, non_null=("id",))


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Student roster: ``id, name, classname, inschool, academy``, text kept as stored."""
    return read_declared(spark, path, schemas.ROSTER_SCHEMA, non_null=("id",))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed readings ``id, name, age, ts``; ``ts`` is a UTC instant. Repeated deliveries are kept."""
    return read_declared(spark, path, schemas.FEED_SCHEMA)
