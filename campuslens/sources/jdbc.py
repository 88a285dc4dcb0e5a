"""Relational tables over JDBC: parallel scans, query scans, appends and full refreshes.

Connection details always come from the caller. A table scan splits on ranges of an integer
key: Spark's JDBC reader gives the first range everything below its upper edge (and null
keys) and the last range everything above its lower edge, so no row is lost or read twice. Where
keys come in clusters, ranges of equal width hold very different numbers of rows; ``scan_balanced``
cuts at the keys' quantiles instead.
Text comes back as the driver returns it; nothing is collated on the Spark side.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.sources.targets import ReplaceFailed, materialize, _remove_own


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.extra}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def custom_schema(declared: T.StructType) -> str:
    """The ``customSchema`` option text for declared column types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in declared.fields)


def _typed(df: DataFrame, declared: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def key_range(spark: SparkSession, conn: JdbcConnection, table: str, key: str) -> tuple[int | None, int | None]:
    """Smallest and largest ``key`` of ``table``, read with one small query."""
    row = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    return (None, None) if row is None else (row[0], row[1])


def scan_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    declared: T.StructType,
    *,
    key: str = "id",
    partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Every row of ``table`` once, under ``declared``, read in parallel ``key`` ranges."""
    partitions = partitions or spark.sparkContext.defaultParallelism
    lo, hi = key_range(spark, conn, table, key)
    reader = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("customSchema", custom_schema(declared))
        .option("fetchsize", str(fetch_size))
    )
    if lo is not None and hi is not None and hi > lo:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(int(lo)))
            .option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(partitions))
        )
    return _typed(reader.load(), declared)


def quantile_query(table: str, key: str, ranges: int) -> str:
    """SQL for the smallest key of each of ``ranges`` equal shares of the rows. It reads the key's index only."""
    shares = f"SELECT {key} AS k, NTILE({ranges}) OVER (ORDER BY {key}) AS share FROM {table} WHERE {key} IS NOT NULL"
    return f"SELECT MIN(k) AS lo FROM ({shares}) AS shares GROUP BY share"


def range_predicates(key: str, starts: list[int]) -> list[str]:
    """Conditions that deal every row to one range; the first takes what lies below and null keys."""
    cuts = sorted(set(starts))[1:]
    if not cuts:
        return ["1 = 1"]
    inner = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *inner, f"{key} >= {cuts[-1]}"]


def scan_balanced(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    declared: T.StructType,
    *,
    key: str = "id",
    partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """As ``scan_table``, in ranges of about equally many rows, however unevenly the keys are spread.

    The database must know window functions. Rows that share one key stay together.
    """
    partitions = partitions or spark.sparkContext.defaultParallelism
    shares = spark.read.format("jdbc").options(**conn.options()).option("query", quantile_query(table, key, partitions)).load()
    starts = [int(row[0]) for row in shares.collect()]  # one row per range
    options = {k: v for k, v in conn.options().items() if k != "url"}
    reader = spark.read.option("customSchema", custom_schema(declared)).option("fetchsize", str(fetch_size))
    return _typed(reader.jdbc(conn.url, table, predicates=range_predicates(key, starts), properties=options), declared)


def scan_query(spark: SparkSession, conn: JdbcConnection, query: str, declared: T.StructType) -> DataFrame:
    """The result of ``query`` under the declared types, not the database's own."""
    df = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("query", query)
        .option("customSchema", custom_schema(declared))
        .load()
    )
    return _typed(df, declared)


def append_rows(df: DataFrame, conn: JdbcConnection, table: str, *, batch_size: int = 1000) -> None:
    """Insert the rows into an existing table in batches; existing rows are never updated."""
    df.write.format("jdbc").options(**conn.options()).option("dbtable", table).option(
        "batchsize", str(batch_size)
    ).mode("append").save()


def refresh_table(df: DataFrame, conn: JdbcConnection, table: str, staging_root: str, *, batch_size: int = 1000) -> None:
    """Replace the contents of ``table`` with ``df``, computing ``df`` fully first.

    The result is materialised under ``staging_root`` (shared storage) before the table is
    emptied, so a failed computation leaves the old rows. The table is truncated, not dropped,
    so its keys, generated columns and grants stay. Only ``table`` is touched. If the insert fails
    after that, the result is kept and the error names its folder.
    """
    staging = f"{staging_root.rstrip('/')}/jdbc-refresh-{uuid.uuid4().hex}"
    try:
        staged = materialize(df, staging)
    except BaseException:
        _remove_own(df.sparkSession, staging)
        raise
    try:
        staged.write.format("jdbc").options(**conn.options()).option("dbtable", table).option(
            "truncate", "true"
        ).option("batchsize", str(batch_size)).mode("overwrite").save()
    except Exception as err:
        raise ReplaceFailed(f"filling {table} failed; the new result is kept at {staging}") from err
    _remove_own(df.sparkSession, staging)
