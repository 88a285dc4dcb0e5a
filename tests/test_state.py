"""Stored state and dictionaries: few parts touched, numbers that stay, repeated batches."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from campuslens.streaming.batches import read_batches
from campuslens.streaming.state import KeyedState
from campuslens.streaming.warehouse import EXAM_WAREHOUSE_SQL, FACTS, ExamWarehouse, load_exam_warehouse_job
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir
from tests.fixtures import exams_df


def add(state, rows, batch_id):
    """Add up n per key, as a batch would."""
    touched = state.touch(rows, batch_id)
    touched.store(touched.rows.unionByName(rows).groupBy("k").agg(F.sum("n").alias("n")))
    return touched


def test_a_small_batch_touches_few_parts_of_a_large_state(spark, scratch_dir):
    state = KeyedState(scratch_dir, "k string, n long", ("k",), rows_per_part=20)
    many = spark.range(500).select(F.col("id").cast("string").alias("k"), F.lit(1).cast("long").alias("n"))
    few = many.where("k in ('7', '8')").unionByName(spark.createDataFrame([("new", 5), (None, 6)], "k string, n long"))
    add(state, many, 0)
    add(state, many, 1)  # deals the rows out over more parts
    before = state.index(spark, 2)
    assert len(before) > 20 and sum(r.n for r in before) == 500
    for _ in range(2):  # the batch is repeated, as after a crash
        touched = add(state, few, 2)
        assert len(touched.numbers) <= 4 and touched.rows.count() < 150
    after = state.index(spark, 3)
    assert sum(a.slot != b.slot for a, b in zip(before, after)) <= 4
    expected = {str(i): 3 if i in (7, 8) else 2 for i in range(500)} | {"new": 5, None: 6}
    assert dict(state.everything(spark).collect()) == expected


def random_exams(seed):
    draw = random.Random(seed)
    text = [None, "", "a", "A", " a", "é", "é", *[f"n{i}" for i in range(40)]]
    return [(i, draw.choice([None, 1, 2]), draw.choice(text), draw.choice(text), draw.choice([None, 60]), draw.choice(text)) for i in range(300)]


def test_numbers_stay_through_later_loads(spark, scratch_dir):
    exams = exams_df(spark, random_exams(4))
    whole, cut = ExamWarehouse(f"{scratch_dir}/whole"), ExamWarehouse(f"{scratch_dir}/cut", rows_per_part=5)
    whole(exams, 0)
    for batch_id, part in enumerate(("id < 40", "id = 40", "id between 41 and 200", "id > 200", "id > 200")):
        cut(exams.where(part), min(batch_id, 3))  # the last load is repeated
    facts = rows_of(read_batches(spark, cut.facts, FACTS))
    assert facts == rows_of(read_batches(spark, whole.facts, FACTS)) and len(facts) == 300
    texts = {c: dict(d.table(spark).select("number", "value").collect()) for c, d in cut.dictionaries.items()}
    for number_to_text in texts.values():
        assert sorted(number_to_text) == list(range(1, len(number_to_text) + 1))
    read_back = {(i, *[texts[c].get(n) for c, n in zip(texts, numbers)]) for i, _, _, *numbers in facts}
    assert read_back == {(i, name, subject, academy) for i, _, name, subject, _, academy in random_exams(4)}


def test_a_load_without_texts_adds_no_numbers(spark, scratch_dir):
    warehouse = ExamWarehouse(scratch_dir)
    warehouse(exams_df(spark, [(1, None, None, None, None, None)]), 0)
    warehouse(exams_df(spark, [(2, None, "n", None, None, None)]), 1)
    assert rows_of(read_batches(spark, warehouse.facts, FACTS)) == [(1, None, None, None, None, None), (2, None, None, 1, None, None)]
    assert rows_of(warehouse.dictionaries["name"].table(spark)) == [("n", 1)]


def test_warehouse_job_matches_its_sql_and_loads_nothing_twice(spark):
    folder = sf_dir("sf0.001")
    expected = duckdb_rows(EXAM_WAREHOUSE_SQL, folder)
    for _ in range(2):
        assert_same_rows(rows_of(load_exam_warehouse_job(spark, folder)), expected)


def test_a_large_part_is_written_by_several_tasks(spark, scratch_dir):
    state = KeyedState(scratch_dir, "k long, v long", ("k",))
    rows = spark.range(50_000).select(F.col("id").alias("k"), F.xxhash64("id").alias("v")).repartition(4)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        state.touch(rows, 0).store(rows)
    finally:
        spark.conf.set(size, before)
    assert len(state.everything(spark).inputFiles()) > 1
    assert rows_of(state.everything(spark)) == rows_of(rows)
