"""State and output that a stream keeps by micro-batch.

A batch may run twice: after a crash, Spark repeats the last one. Output therefore goes to a folder
named for its batch, which a repeated batch overwrites. State lives in two folders used in turn: a
batch reads what the one before it left and writes the other, so a repeated batch finds its input
as it was, and old state does not pile up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class BatchState:
    """A table that each batch replaces, reading the previous batch's version."""

    def __init__(self, folder: str, schema: T.StructType | str):
        self.folder = folder
        self.schema = schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What the previous batch left; None ahead of the first batch."""
        return self.after(spark, batch_id - 1) if batch_id else None

    def after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(batch_id))

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/turn={batch_id % 2}"

    def store(self, rows: DataFrame, batch_id: int, *partition_by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(batch_id))


def write_batch(rows: DataFrame, sink: str, batch_id: int, *partition_by: str) -> None:
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{sink}/batch={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: T.StructType | str) -> DataFrame:
    """Everything written under ``sink`` so far, without the batch numbers."""
    rows = spark.read.schema(schema).parquet(sink)
    return rows.select(*[c for c in rows.columns if c != "batch"])


def drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass all input present now to ``handle``, batch by batch, from where the last run stopped."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
