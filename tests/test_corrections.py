"""Corrected results equal a full run over the corrected feed, and earlier ranges are left alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from campuslens.plans import feed
from campuslens.plans.corrections import CORRECT_LEADER_FEED_SQL, PublishedFeed, correct_leader_feed_job
from tests.conftest import assert_same_rows, duckdb_rows, rows_of, sf_dir
from tests.fixtures import feed_df
from tests.test_feed import random_feed


def stored(published, spark, run):
    """(total, leader, best) by reading and copy, and the rows as the feed jobs return them."""
    rows = published.table(spark, run).select("seq", "copy", "name", "total", "leader_id", "leader", "best").collect()
    leaders = sorted(((r.seq, r.leader_id, r.leader, r.best) for r in rows), key=repr)
    return {(r.seq, r.copy): (r.total, r.leader, r.best) for r in rows}, sorted(((r.seq, r.name, r.total) for r in rows), key=repr), leaders


def test_corrections_one_after_the_other_equal_full_runs(spark, scratch_dir):
    rows = random_feed(5, 250)
    published = PublishedFeed(scratch_dir)
    published.publish(feed_df(spark, rows), rows_per_range=30)
    # Made-up corrections: the highest readings, single later and earlier ones, and none.
    found_false = [lambda i, age: age > 38, lambda i, age: i in (111, 200), lambda i, age: i == 60, lambda i, age: age > 1000]
    for run, is_false in enumerate(found_false, start=1):
        false = {i for i, _, age, _ in rows if age is not None and is_false(i, age)}
        df = feed_df(spark, rows)
        for _ in range(2 if run == 1 else 1):  # a run may be repeated
            changes = published.correct(df, F.col("id").isin(false), run).collect()
        rows = [(i, name, None if i in false else age, ts) for i, name, age, ts in rows]
        (before, *_), (after, totals, leaders) = stored(published, spark, run - 1), stored(published, spark, run)
        corrected = feed_df(spark, rows)
        assert totals == rows_of(feed.running_sum(corrected).select("seq", "name", "age"))
        assert leaders == rows_of(feed.running_leader(corrected))
        expected = [(seq, before[seq, copy], after[seq, copy]) for seq, copy in before if before[seq, copy] != after[seq, copy]]
        got = [(c.seq, (c.total_before, c.leader_before, c.best_before), (c.total_after, c.leader_after, c.best_after)) for c in changes]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_only_ranges_from_the_first_false_reading_on_are_written(spark, scratch_dir):
    df = feed_df(spark, [(i, "ab"[i % 2], 1, i) for i in range(1, 401)])
    published = PublishedFeed(scratch_dir)
    published.publish(df, rows_per_range=25)
    assert rows_of(published.correct(df, F.col("id") == 390, 1))[0][0] == 390
    written = {name for name in os.listdir(f"{scratch_dir}/rows/batch=1") if name.startswith("range=")}
    assert len(written) <= 2 < len(os.listdir(f"{scratch_dir}/rows/batch=0")) - 10


def test_job_matches_its_sql(spark):
    folder = sf_dir("sf0.001")
    assert_same_rows(rows_of(correct_leader_feed_job(spark, folder)), duckdb_rows(CORRECT_LEADER_FEED_SQL, folder))
    assert correct_leader_feed_job(spark, folder, limit=10**6).count() == 0
