"""Reading the result of a SQL query under declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def query_scan(
    spark: SparkSession, query: str, declared: T.StructType, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Run ``query`` and return its columns, matched by name, under the declared types.

    The query names each of ``tables`` in braces, as in ``select id from {feed}``; the caller's own
    views stay as they are.
    """
    result = spark.sql(query, **(tables or {}))
    missing = [f.name for f in declared.fields if f.name not in result.columns]
    if missing:
        raise ValueError(f"query result lacks declared columns {missing}")
    return result.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
