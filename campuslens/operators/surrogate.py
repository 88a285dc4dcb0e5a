"""Dense numbers for rows without a single-task window: surrogate keys 1..n, and places in an order.

``row_number()`` over an unpartitioned window would put every row in one task. Instead rows
are spread over ``buckets`` hash buckets of the sort key; the rows per bucket are counted
(a table of at most ``buckets`` rows, so it may be broadcast), their running total gives
each bucket's offset, and ``row_number`` within the bucket adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.sources.targets import materialize


def with_surrogate_ids(df: DataFrame, order: list[str], *, buckets: int | None = None, id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` holding the distinct integers 1..n.

    ``order`` decides the numbering within a bucket; rows equal on ``order`` are numbered in
    an unspecified order, but every id is still used exactly once.
    """
    if buckets is None:
        buckets = max(1, df.sparkSession.sparkContext.defaultParallelism)
    keyed = df.select("*", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)).alias("_b"))
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_b").alias("_ob"),
        (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = keyed.join(F.broadcast(offsets), keyed["_b"] == offsets["_ob"], "inner")
    within = F.row_number().over(Window.partitionBy("_b").orderBy(*order))
    return joined.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + within).cast("bigint").alias(id_col), *df.columns
    )


def with_places(df: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``df`` with ``place``, the rows' numbers from 0 in the order of the columns ``order``.

    The rows are dealt out by ranges of the order and written to the new ``folder``, so that they stay where
    they are; each range then counts on from the ranges before it. Nulls come first.
    """
    dealt = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), folder)
    # One row per range.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    firsts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    placed = dealt.withColumn("_inside", inside).join(F.broadcast(firsts), "_part")
    return placed.select(*df.columns, (F.col("_before") + F.col("_inside")).alias("place"))
