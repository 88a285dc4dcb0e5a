"""Keyed aggregation: group, sum and count in one pass, and carry the first row's fields.

Every aggregate here is declarative, so Spark runs a partial aggregate before the shuffle
and a final one after it. A key holding a third of all rows is folded inside each map task
and crosses the network as one buffer per task, so hot keys cost no more than cold ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.functions.arithmetic import truncated_mean


def first_by(value: str | Column, order: str | Column = "id") -> Column:
    """``value`` of the row with the smallest ``order`` in the group, even when that value is null.

    The earliest entry defines "first", never arrival order, so the answer does not depend on
    how rows were partitioned or shuffled.
    """
    return F.min_by(value, order)


def score_groups(
    df: DataFrame,
    key: str,
    *,
    value: str = "score",
    carry: str | None = None,
    carry_as: str | None = None,
    order: str = "id",
) -> DataFrame:
    """Per ``key``: the sum and count of non-null ``value``, the row count and the truncated mean.

    ``carry`` names a column whose value is taken from the group's first row (smallest ``order``).
    Null keys form one group. Sums are ``bigint``.
    """
    aggs = []
    if carry is not None:
        aggs.append(first_by(carry, order).alias(carry_as or carry))
    aggs += [
        F.sum(value).cast("bigint").alias("score_sum"),
        F.count(value).alias("score_count"),
        F.count(F.lit(1)).alias("rows"),
    ]
    grouped = df.groupBy(key).agg(*aggs)
    return grouped.withColumn("mean", truncated_mean(F.col("score_sum"), F.col("score_count")))


def checkin_groups(df: DataFrame, key: str, *, carry: str, carry_as: str | None = None, order: str = "id") -> DataFrame:
    """Per ``key``: the row count ``n``, the first row's ``carry`` value and its quota ``q``."""
    return df.groupBy(key).agg(
        first_by(carry, order).alias(carry_as or carry),
        F.count(F.lit(1)).alias("n"),
        first_by("attempt", order).alias("q"),
    )
