"""Streams whose files arrive out of id order."""

from __future__ import annotations

from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.plans.feed import RUNNING_SUM_SQL
from campuslens.streaming.batches import read_batches
from campuslens.streaming.feed import RUNNING_OUTPUT, Leaders, RunningSums
from campuslens.streaming.ordering import drain_in_id_order, stream_ordered_sum_job
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir


def feed_of(spark, low, high):
    """Made-up readings of three names, with null ages and one id delivered twice."""
    ids = spark.range(low, high).union(spark.range(low, low + 1))
    name, age = F.concat(F.lit("n"), F.col("id") % 3), F.expr("nullif(id % 7, 3)")
    values = {"id": F.col("id"), "name": name, "age": age}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FEED_SCHEMA]
    return ids.select(*columns).coalesce(1)


def test_files_in_any_order_give_the_totals_of_one_batch(spark, scratch_dir):
    source = f"{scratch_dir}/feed"
    handler, whole, leaders = RunningSums(f"{scratch_dir}/cut"), RunningSums(f"{scratch_dir}/whole"), Leaders(f"{scratch_dir}/whole")
    cut_leaders, sizes = Leaders(f"{scratch_dir}/cut-leaders"), []

    def both(batch, batch_id):
        sizes.append(batch.count())
        handler(batch, batch_id)
        cut_leaders(batch, batch_id)

    for low in (20, 30, 0, 10):  # the first two files must wait for the third
        feed_of(spark, low, low + 10).write.mode("append").parquet(source)
    drain_in_id_order(spark, source, schemas.FEED_SCHEMA, f"{scratch_dir}/cut", both, files_per_batch=1)
    assert sizes == [0, 0, 11, 33]
    for low in (50, 40):  # a later run goes on from there
        feed_of(spark, low, low + 10).write.mode("append").parquet(source)
    drain_in_id_order(spark, source, schemas.FEED_SCHEMA, f"{scratch_dir}/cut", both, files_per_batch=1)
    assert sizes == [0, 0, 11, 33, 0, 22]
    everything = spark.read.schema(schemas.FEED_SCHEMA).parquet(source)
    whole(everything, 0)
    leaders(everything, 0)
    for cut, at_once in ((handler.sums, whole.sums), (cut_leaders.leaders, leaders.leaders)):
        assert_same_rows(rows_of(read_batches(spark, cut, RUNNING_OUTPUT)), rows_of(read_batches(spark, at_once, RUNNING_OUTPUT)))


def test_ordered_sum_job_matches_its_sql(spark):
    folder = sf_dir("sf0.001")
    assert_same_rows(rows_of(stream_ordered_sum_job(spark, folder)), duckdb_rows(RUNNING_SUM_SQL, folder))
