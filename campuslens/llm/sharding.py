"""Contiguous shards of near-equal byte size, cut from global prefix sums.

The documents are ordered by a hash of their text, then by id, so sources and languages mix and
copies of one text stand side by side. A range partitioning deals this order out; each
partition's total then gives the bytes before it, and a running sum inside the partition the
bytes before each document. Cutting the sums at equal targets gives shards that differ by at
most one document. Only ids, sizes and hashes are shuffled, never texts, and the copies of a hot
text spread over as many partitions as they fill.

Null and empty texts have size 1. Rows with equal ids and texts are dealt as separate rows. An
empty table gives an empty result. Input columns other than the id and the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.scratch import written


def _order_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def byte_shards(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, text_key, shard and slot (the place in the shard) per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = (
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            _order_key(text).alias("text_key"),
        )
        .repartitionByRange("text_key", "doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    sized = written(sized, "shard-sizes")
    # One row per partition.
    totals = sized.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("text_key", "doc_id", "text_crc32")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        sized.withColumn("run_bytes", F.sum("size").over(running))
        .withColumn("run_rows", F.row_number().over(inside))
        .join(F.broadcast(offsets), "part")
        .withColumn("start", F.col("bytes_before") + F.col("run_bytes") - F.col("size"))
        .withColumn("row", F.col("rows_before") + F.col("run_rows") - 1)
        .withColumn("shard", F.expr(f"cast(start * {int(n_shards)} div all_bytes as int)"))
    )
    # One row per shard.
    firsts = cut.groupBy("shard").agg(F.min("row").alias("first_row"))
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "text_key", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def with_shards(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """The documents with their shard; a column named ``shard`` is replaced.

    Shards are ranges of the order, so the first key of each places every document without a
    join. Rows with equal ids and texts stay in one shard.
    """
    dealt = byte_shards(docs, n_shards)
    first = dealt.groupBy("shard").agg(F.min(F.struct("text_key", "doc_id")).alias("key")).orderBy("shard")
    here = F.struct(_order_key(F.col("text")).alias("text_key"), F.col("doc_id"))
    shard, last = F.lit(0), 0
    for row in first.collect():  # at most n_shards rows
        key = row["key"]
        edge = F.struct(F.lit(key["text_key"]).cast("long").alias("text_key"), F.lit(key["doc_id"]).alias("doc_id"))
        shard = shard + (here >= edge).cast("int") * (row["shard"] - last)
        last = row["shard"]
    return docs.withColumn("shard", shard)


def document_shards(spark, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    shards = byte_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), 8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
