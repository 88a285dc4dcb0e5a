"""Rows handed on in id order, though their files arrive in any order.

Running totals depend on the order of their rows. Before a stream starts, one job finds the smallest id of each
file. A batch then hands on the rows below the smallest id still to come and
keeps the others for later batches. The last file to come releases all rows, so nothing is left waiting once the
input is drained. Only rows ahead of their turn are kept, so files in nearly the right order cost little.

Files that land while a stream runs, or in a later run, can hold ids below those already handed on.
Their rows count from then on, as without this buffer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens import schemas
from campuslens.sources.files import table_path
from campuslens.sources.targets import materialize
from campuslens.sources.workspace import run_folder, stream_folder
from campuslens.streaming.batches import BatchState, drain, read_batches, write_batch
from campuslens.streaming.feed import RUNNING_OUTPUT, RunningSums
from campuslens.streaming.sources import file_stream

FILE = "_file"


def smallest_ids(rows: DataFrame) -> DataFrame:
    """``_file`` and ``first``, the smallest id in it, for ``rows`` read from files."""
    return rows.select("id", F.input_file_name().alias(FILE)).groupBy(FILE).agg(F.min("id").alias("first"))


class InIdOrder:
    """``foreachBatch`` handler: hands rows to ``handle`` in id order. Batches need the column ``_file``.

    ``firsts`` has the smallest id of each file, as ``smallest_ids`` finds them; files of earlier batches may be among them.
    """

    def __init__(self, folder: str, firsts: DataFrame, schema: T.StructType, handle: Callable[[DataFrame, int], None]):
        self.taken = f"{folder}/taken"
        self.waiting = BatchState(f"{folder}/waiting", schema)
        self.firsts = firsts
        self.handle = handle

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select(FILE).distinct(), self.taken, batch_id)
        taken = spark.read.schema(f"{FILE} string, batch int").parquet(self.taken).where(F.col("batch") <= batch_id)
        next_id = self.firsts.join(taken, FILE, "left_anti").agg(F.min("first")).first()[0]
        rows, kept = batch.drop(FILE), self.waiting.before(spark, batch_id)
        rows = rows if kept is None else rows.unionByName(kept)
        early = F.lit(False) if next_id is None else F.col("id") >= next_id
        self.handle(rows.where(~early), batch_id)
        self.waiting.store(rows.where(early), batch_id)


def drain_in_id_order(
    spark: SparkSession, source: str, schema: T.StructType, folder: str, handle: Callable[[DataFrame, int], None], files_per_batch: int | None = None
) -> None:
    """Pass the new rows of the files at ``source`` to ``handle`` in id order."""
    options = {} if files_per_batch is None else {"max_files_per_trigger": files_per_batch}
    stream = file_stream(spark, source, schema, **options).withColumn(FILE, F.input_file_name())
    firsts = materialize(smallest_ids(spark.read.schema(schema).parquet(source)), run_folder(spark, "smallest-ids"))
    drain(stream, InIdOrder(f"{folder}/order", firsts, schema, handle), f"{folder}/checkpoint")


def stream_ordered_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per name over the feed read as a stream, right in whatever order its files came."""
    source = table_path(data_dir, schemas.FEED_TABLE)
    folder = stream_folder(spark, "ordered-sum", source)
    handler = RunningSums(folder)
    drain_in_id_order(spark, source, schemas.FEED_SCHEMA, folder, handler)
    return read_batches(spark, handler.sums, RUNNING_OUTPUT)
