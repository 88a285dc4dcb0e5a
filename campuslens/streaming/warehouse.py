"""Load exam rows into a fact table that names students, subjects and academies by number.

Each text column has a dictionary. A value gets the next free number when it first comes in, in the order of
the exam ids within a load, and keeps it through all later loads. So facts of different loads
join by number, and the texts are stored once.

A load looks its values up in the parts of the dictionary that they belong to, numbers the new ones in
parallel and writes its facts to a folder of its own. A load that is repeated after a crash reads the
dictionary as it was, so it gives the same numbers and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.operators.surrogate import with_places
from campuslens.sources.files import table_path
from campuslens.sources.workspace import run_folder, stream_folder
from campuslens.streaming.batches import drain, read_batches, write_batch
from campuslens.streaming.sources import file_stream
from campuslens.streaming.state import ROWS_PER_PART, KeyedState

ENTRY = "value string, number long"
NAMED = ("name", "examclass", "academy")
FACTS = "id long, stdid long, score int, name_no long, examclass_no long, academy_no long"


class Dictionary:
    """Distinct texts and their numbers 1, 2, 3 and so on, which never change.

    ``entries`` is the table to read; the parts by value serve the loads.
    """

    def __init__(self, folder: str, rows_per_part: int = ROWS_PER_PART):
        self.entries = f"{folder}/entries"
        self._parts = KeyedState(f"{folder}/parts", ENTRY, ("value",), rows_per_part)

    def extend(self, values: DataFrame, batch_id: int) -> DataFrame:
        """Add the new ones of the distinct ``values`` in the order of their column ``first``.

        Returns entries that include all of ``values``.
        """
        spark = values.sparkSession
        known = self._parts.touch(values, batch_id)
        new = with_places(values.join(known.rows, "value", "left_anti"), ["first"], run_folder(spark, "new-values"))
        write_batch(new.select("value", (F.col("place") + known.total + 1).alias("number")), self.entries, batch_id)
        added = spark.read.schema(ENTRY).parquet(f"{self.entries}/batch={batch_id}")
        known.store(known.rows.unionByName(added))
        return known.rows.unionByName(added)

    def table(self, spark: SparkSession) -> DataFrame:
        """value and number of every text so far."""
        return read_batches(spark, self.entries, ENTRY)


class ExamWarehouse:
    """``foreachBatch`` handler: one fact per exam row, and the dictionaries of its texts."""

    def __init__(self, folder: str, rows_per_part: int = ROWS_PER_PART):
        self.facts = f"{folder}/facts"
        self.dictionaries = {c: Dictionary(f"{folder}/{c}", rows_per_part) for c in NAMED}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        facts = batch
        for column, dictionary in self.dictionaries.items():
            values = batch.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.min("id").alias("first"))
            numbers = dictionary.extend(values, batch_id)
            facts = facts.join(numbers.select(F.col("value").alias(column), F.col("number").alias(f"{column}_no")), column, "left")
        write_batch(facts.select("id", "stdid", "score", *[f"{c}_no" for c in NAMED]), self.facts, batch_id)


def load_exam_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All facts, after the exam files that are new since the last run have been loaded."""
    source = table_path(data_dir, schemas.EXAM_TABLE)
    folder = stream_folder(spark, "exam-warehouse", source)
    warehouse = ExamWarehouse(folder)
    drain(file_stream(spark, source, schemas.EXAM_SCHEMA, non_null=("id",)), warehouse, f"{folder}/checkpoint")
    return read_batches(spark, warehouse.facts, FACTS)


EXAM_WAREHOUSE_SQL = """
WITH names AS (
  SELECT name, row_number() OVER (ORDER BY min(id)) AS no FROM std_exam WHERE name IS NOT NULL GROUP BY name
), subjects AS (
  SELECT examclass, row_number() OVER (ORDER BY min(id)) AS no FROM std_exam WHERE examclass IS NOT NULL GROUP BY examclass
), academies AS (
  SELECT academy, row_number() OVER (ORDER BY min(id)) AS no FROM std_exam WHERE academy IS NOT NULL GROUP BY academy
)
SELECT id, stdid, score, names.no AS name_no, subjects.no AS examclass_no, academies.no AS academy_no
FROM std_exam LEFT JOIN names USING (name) LEFT JOIN subjects USING (examclass) LEFT JOIN academies USING (academy)
"""
