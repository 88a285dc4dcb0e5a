"""Data-quality checks on student keys.

All of them aggregate twice: first to distinct (key, other) pairs, which Spark folds inside
each task before the shuffle, then per key. A name shared by thousands of students (such as
the marker for anonymously graded papers) thus reaches the second step as distinct pairs,
never as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_first_ids(groups: DataFrame, *, id_col: str = "id") -> DataFrame:
    """Non-null ids carried by two or more report rows: ``id`` and ``groups``.

    An empty result means the report can be stored under a primary key on ``id``.
    """
    return (
        groups.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.count(F.lit(1)).alias("groups"))
        .where(F.col("groups") > 1)
    )


def spellings_per_id(df: DataFrame, *, id_col: str = "stdid", name_col: str = "name") -> DataFrame:
    """Ids that appear under two or more distinct non-null names, compared exactly.

    ``names`` is sorted by code point (Spark compares strings as UTF-8 bytes, which orders
    them by code point); ``rows`` counts every row with the id, null names included. The list
    per id is bounded by the number of spellings, not by the number of rows.
    """
    pairs = df.where(F.col(id_col).isNotNull()).groupBy(id_col, name_col).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = pairs.groupBy(id_col).agg(
        F.sort_array(F.collect_list(name_col)).alias("names"),
        F.sum("_rows").alias("rows"),
    )
    return per_id.where(F.size("names") >= 2).select(id_col, "names", F.col("rows").cast("bigint").alias("rows"))


def ids_per_name(df: DataFrame, *, id_col: str = "stdid", name_col: str = "name") -> DataFrame:
    """Non-null names carried by two or more distinct non-null ids: ``students`` and ``rows``."""
    pairs = df.where(F.col(name_col).isNotNull()).groupBy(name_col, id_col).agg(F.count(F.lit(1)).alias("_rows"))
    per_name = pairs.groupBy(name_col).agg(
        F.count(id_col).alias("students"),
        F.sum("_rows").alias("rows"),
    )
    return per_name.where(F.col("students") >= 2).select(name_col, "students", F.col("rows").cast("bigint").alias("rows"))
