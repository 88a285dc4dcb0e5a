"""The options the JDBC reader and writer hand to Spark, checked without a database.

A small recording stand-in replaces ``spark.read`` and ``df.write``; the connection details
are made up for the test.
"""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from campuslens import schemas
from campuslens.sources import jdbc

CONN = jdbc.JdbcConnection("jdbc:example://db/campus", user="reader", password="made-up")


class Recorder:
    """Records ``format``/``option``/``options``/``mode`` calls and returns itself."""

    def __init__(self, result=None):
        self.calls: dict = {}
        self.result = result

    def format(self, name):
        self.calls["format"] = name
        return self

    def option(self, key, value):
        self.calls[key] = value
        return self

    def options(self, **kw):
        self.calls.update(kw)
        return self

    def mode(self, m):
        self.calls["mode"] = m
        return self

    def load(self):
        return self.result

    def save(self):
        self.calls["saved"] = True


class FakeSpark:
    """Hands out the given readers, one per ``spark.read``."""

    def __init__(self, *readers, parallelism=4):
        self.readers = list(readers)
        self.sparkContext = SimpleNamespace(defaultParallelism=parallelism)

    @property
    def read(self):
        return self.readers.pop(0)


class FakeFrame:
    def __init__(self, row=None):
        self.row = row
        self.selected = None

    def first(self):
        return self.row

    def select(self, *cols):
        self.selected = cols
        return self


def test_table_scan_splits_on_the_key_range(monkeypatch):
    range_reader, table_reader = Recorder(FakeFrame((5, 904))), Recorder(FakeFrame())
    spark = FakeSpark(range_reader, table_reader)
    monkeypatch.setattr(jdbc, "_typed", lambda df, declared: df)
    jdbc.scan_table(spark, CONN, "std_exam", schemas.EXAM_SCHEMA, partitions=6)
    assert "SELECT MIN(id) AS lo, MAX(id) AS hi FROM std_exam" == range_reader.calls["query"]
    calls = table_reader.calls
    assert calls["dbtable"] == "std_exam" and calls["url"] == CONN.url and calls["user"] == "reader"
    assert (calls["partitionColumn"], calls["lowerBound"], calls["upperBound"], calls["numPartitions"]) == ("id", "5", "905", "6")
    assert calls["customSchema"].startswith("id BIGINT, stdid BIGINT, name STRING")


def test_query_scan_declares_the_types(monkeypatch):
    reader = Recorder(FakeFrame())
    spark = FakeSpark(reader)
    monkeypatch.setattr(jdbc, "_typed", lambda df, declared: df)
    declared = schemas.FEED_SCHEMA
    jdbc.scan_query(spark, CONN, "select id, name, age, ts from test_flink", declared)
    assert reader.calls["query"] == "select id, name, age, ts from test_flink"
    assert reader.calls["customSchema"] == "id BIGINT, name STRING, age INT, ts TIMESTAMP"


def test_append_inserts_without_truncating():
    writer = Recorder()
    df = SimpleNamespace(write=writer)
    jdbc.append_rows(df, CONN, "test_flinksink", batch_size=500)
    assert writer.calls["mode"] == "append" and writer.calls["batchsize"] == "500"
    assert writer.calls["dbtable"] == "test_flinksink" and "truncate" not in writer.calls and writer.calls["saved"]


def test_a_failed_insert_keeps_the_computed_result(monkeypatch):
    removed = []
    monkeypatch.setattr(jdbc, "materialize", lambda df, folder: SimpleNamespace(write=None))
    monkeypatch.setattr(jdbc, "_remove_own", lambda spark, path: removed.append(path))
    with pytest.raises(jdbc.ReplaceFailed, match="kept at /shared/staging/jdbc-refresh-"):
        jdbc.refresh_table(SimpleNamespace(sparkSession=None), CONN, "std_scorebar", "/shared/staging")
    assert removed == []


def test_refresh_materialises_before_truncating(monkeypatch):
    order = []
    writer = Recorder()
    staged = SimpleNamespace(write=writer)

    def fake_materialize(df, folder):
        order.append(("materialize", folder))
        return staged

    monkeypatch.setattr(jdbc, "materialize", fake_materialize)
    monkeypatch.setattr(jdbc, "_remove_own", lambda spark, path: order.append(("remove", path)))
    df = SimpleNamespace(sparkSession=None)
    jdbc.refresh_table(df, CONN, "std_scorebar", "/shared/staging")
    assert order[0][0] == "materialize" and order[0][1].startswith("/shared/staging/jdbc-refresh-")
    assert writer.calls["mode"] == "overwrite" and writer.calls["truncate"] == "true"
    assert writer.calls["dbtable"] == "std_scorebar" and order[-1] == ("remove", order[0][1])


def test_balanced_ranges_hold_equally_many_rows_of_clustered_ids():
    import duckdb

    # Made-up ids: two dense clusters far apart, single ones between them, and a null.
    ids = [*range(1, 5001), *range(10**12, 10**12 + 3000), *range(10**6, 10**9, 10**7), None]
    con = duckdb.connect()
    con.execute("CREATE TABLE exams AS SELECT unnest(?::BIGINT[]) AS id", [ids])
    starts = [r[0] for r in con.execute(jdbc.quantile_query("exams", "id", 8)).fetchall()]
    sizes = [con.execute(f"SELECT count(*) FROM exams WHERE {p}").fetchone()[0] for p in jdbc.range_predicates("id", starts)]
    assert len(sizes) == 8 and sum(sizes) == len(ids) and max(sizes) <= min(sizes) + 2
    # Few different keys, or none, still give each row one range.
    for few in ([7, 7, 7, None], [None], []):
        con.execute("CREATE OR REPLACE TABLE exams AS SELECT unnest(?::BIGINT[]) AS id", [few])
        starts = [r[0] for r in con.execute(jdbc.quantile_query("exams", "id", 8)).fetchall()]
        sizes = [con.execute(f"SELECT count(*) FROM exams WHERE {p}").fetchone()[0] for p in jdbc.range_predicates("id", starts)]
        assert sum(sizes) == len(few)


def test_balanced_scan_hands_its_ranges_to_spark(monkeypatch):
    shares, table_reader = Recorder(SimpleNamespace(collect=lambda: [(40,), (5,), (90,)])), Recorder()
    table_reader.jdbc = lambda url, table, **kw: table_reader.calls.update(url=url, table=table, **kw)
    monkeypatch.setattr(jdbc, "_typed", lambda df, declared: df)
    jdbc.scan_balanced(FakeSpark(shares, table_reader), CONN, "std_exam", schemas.EXAM_SCHEMA, partitions=3)
    calls = table_reader.calls
    assert (calls["url"], calls["table"], calls["properties"]) == (CONN.url, "std_exam", {"user": "reader", "password": "made-up"})
    assert calls["predicates"] == ["id < 40 OR id IS NULL", "id >= 40 AND id < 90", "id >= 90"]
    assert calls["customSchema"].startswith("id BIGINT")
