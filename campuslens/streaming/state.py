"""State by key of which a micro-batch reads and writes only what it touches.

Rows are kept in parts by a hash of their key. A part has two folders: a batch reads the one that the batches
before it left and writes the other, so a repeated batch finds its input as it was. A small index names
the valid folder of each part. When the parts have grown too large on average, the next batch
deals all rows out anew over more of them, which happens once per doubling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.operators.running import _numbers
from campuslens.sources.targets import path_exists
from campuslens.streaming.batches import BatchState

ROWS_PER_PART = 1 << 20
INDEX = "parts int, part int, slot int, n long, batch long"


class KeyedState:
    """A table with the columns ``schema`` whose rows are found by ``keys``."""

    def __init__(self, folder: str, schema: str, keys: tuple[str, ...], rows_per_part: int = ROWS_PER_PART):
        self.folder, self.schema, self.keys, self.rows_per_part = folder, schema, keys, rows_per_part
        self._index = BatchState(f"{folder}/index", INDEX)

    def index(self, spark: SparkSession, batch_id: int) -> list[T.Row]:
        """The parts as the batches before ``batch_id`` left them, in order."""
        kept = self._index.before(spark, batch_id)
        return [] if kept is None else sorted(kept.collect(), key=lambda r: r.part)

    def touch(self, keyed: DataFrame, batch_id: int) -> Touched:
        """The parts that hold the keys in ``keyed``. A part is read whole, other keys in it included."""
        index = self.index(keyed.sparkSession, batch_id)
        parts = index[0].parts if index else 1
        touched = {0}
        if parts > 1:  # at most one row per part
            touched = {r[0] for r in keyed.select(self._part(parts)).distinct().collect()}
        return Touched(self, keyed.sparkSession, batch_id, index, parts, touched)

    def everything(self, spark: SparkSession) -> DataFrame:
        """All rows as the last batch left them."""
        if not path_exists(spark, self._index.folder):
            return spark.createDataFrame([], self.schema)
        index = spark.read.schema(INDEX).parquet(self._index.folder).collect()
        last = max((r.batch for r in index), default=0)
        return self.read(spark, [r for r in index if r.batch == last])

    def read(self, spark: SparkSession, index: list[T.Row]) -> DataFrame:
        paths = [f"{self.path(r.parts)}/part={r.part}/slot={r.slot}" for r in index if r.n]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def path(self, parts: int) -> str:
        return f"{self.folder}/parts={parts}"

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int").alias("part")

    def write(self, rows: DataFrame, slots: list[int], numbers: set[int]) -> list[T.Row]:
        """Write ``rows`` of the parts ``numbers`` to the folder ``slots[part]`` each; return those parts' index rows."""
        parts = len(slots)
        placed = rows.select("*", self._part(parts)).hint("rebalance", "part")  # a large part is written by several tasks
        placed = placed.withColumn("slot", F.get(_numbers(slots, "int"), F.col("part")))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "slot").parquet(self.path(parts))
        written = rows.sparkSession.read.schema(f"{self.schema}, part int, slot int").parquet(self.path(parts))
        here = F.col("part").isin(numbers) & (F.col("slot") == F.get(_numbers(slots, "int"), F.col("part")))
        sizes = written.where(here).groupBy("part", "slot").agg(F.count(F.lit(1)).alias("n"))
        return sizes.select(F.lit(parts).alias("parts"), "part", "slot", "n", F.lit(0).alias("batch")).collect()

    def keep_index(self, spark: SparkSession, index: list[T.Row], batch_id: int) -> None:
        self._index.store(spark.createDataFrame([(r.parts, r.part, r.slot, r.n, batch_id) for r in index], INDEX).coalesce(1), batch_id)


@dataclass(frozen=True)
class Touched:
    """The parts of a state that one batch touches."""

    state: KeyedState
    spark: SparkSession
    batch_id: int
    index: list[T.Row]
    parts: int
    numbers: set[int]

    @property
    def total(self) -> int:
        """Rows in all parts."""
        return sum(r.n for r in self.index)

    @property
    def rows(self) -> DataFrame:
        return self.state.read(self.spark, [r for r in self.index if r.part in self.numbers])

    def store(self, rows: DataFrame) -> None:
        """Replace the touched parts by ``rows``, which hold every key that was in them."""
        others = [r for r in self.index if r.part not in self.numbers]
        if self.total > self.parts * self.state.rows_per_part:
            parts = 1 << (2 * self.total // self.state.rows_per_part).bit_length()
            whole = rows.unionByName(self.state.read(self.spark, others)) if others else rows
            self.state.keep_index(self.spark, self.state.write(whole, [0] * parts, set(range(parts))), self.batch_id)
            return
        slots = [0] * self.parts
        for r in self.index:
            slots[r.part] = 1 - r.slot if r.part in self.numbers else r.slot
        self.state.keep_index(self.spark, others + self.state.write(rows, slots, self.numbers), self.batch_id)
