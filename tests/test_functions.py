"""Scalar helpers against plain Python on many random values at once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from campuslens.functions.arithmetic import truncated_div, truncated_mean
from campuslens.functions.labels import pass_label, quota_flag
from campuslens.functions.lines import line_fields, row_line


def py_trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def test_truncated_division_matches_integer_rules(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**15, 10**15), rng.choice([1, 2, 3, 7, -2, -5, 10**6])) for _ in range(2000)]
    pairs += [(-7, 2), (7, -2), (0, 5), (2**62, 3)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", truncated_div(F.col("a"), F.col("b")).alias("q")).collect()
    assert all(r.q == py_trunc_div(r.a, r.b) for r in got)


def test_truncated_mean_and_labels(spark):
    df = spark.createDataFrame([(119, 2), (-3, 2), (None, 0), (60, 1), (59, 1)], "s long, c long")
    out = df.select(truncated_mean(F.col("s"), F.col("c")).alias("m")).withColumn("label", pass_label(F.col("m")))
    assert [tuple(r) for r in out.collect()] == [(59, "Fail"), (-1, "Fail"), (None, None), (60, "Pass"), (59, "Fail")]
    flags = spark.createDataFrame([(3, 3), (4, 3), (2, None)], "n long, q int").select(
        quota_flag(F.col("n"), F.col("q")).alias("strict"), quota_flag(F.col("n"), F.col("q"), inclusive=True).alias("incl")
    )
    assert [tuple(r) for r in flags.collect()] == [(0, 1), (1, 1), (None, None)]


def test_lines_round_trip_on_random_text(spark):
    rng = random.Random(5)
    alphabet = ["a", "b", " ", ",", "张", "三", "　", "é", "é"]
    rows = []
    for i in range(500):
        name = None if rng.random() < 0.1 else "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
        age = None if rng.random() < 0.1 else rng.randint(-99999, 99999)
        rows.append((i, name, age))
    df = spark.createDataFrame(rows, "id long, name string, age int")
    got = df.select("id", row_line("id", "name", "age").alias("line")).select(
        "id", "line", line_fields(F.col("line")).alias("fields")
    ).collect()
    for r, (i, name, age) in zip(sorted(got, key=lambda r: r.id), rows):
        expected = ",".join(["null" if v is None else str(v) for v in (i, name, age)])
        assert r.line == expected
        assert list(r.fields) == expected.split(",")
