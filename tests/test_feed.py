"""Feed operators: hand-made cases, brute force on random feeds, and SQL on the sample tables."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.operators import folds, sessions
from campuslens.plans import feed
from tests.conftest import assert_same_rows, duckdb_rows, normalise, rows_of, sf_dir
from tests.fixtures import EPOCH, feed_df


def test_running_sum_and_leader_on_people(spark):
    sums = [(r.seq, r.id, r.name, r.age) for r in feed.running_sum(feed_df(spark)).orderBy("seq").collect()]
    assert sums == [(1, 1, "a", 5), (2, 2, "b", 9), (3, 1, "a", 9), (4, 1, "a", 12), (5, 2, "b", 7), (6, 1, "a", 5)]
    leaders = [(r.seq, r.id, r.name, r.age) for r in feed.running_leader(feed_df(spark)).orderBy("seq").collect()]
    assert leaders == [(1, 1, "a", 5), (2, 2, "b", 9), (3, 2, "b", 9), (4, 1, "a", 12), (5, 1, "a", 12), (6, 1, "a", 12)]
    kept = [r.seq for r in feed.leader_feed(feed_df(spark)).orderBy("seq").collect()]
    assert kept == [2, 3, 4, 5, 6]


def test_sessions_on_people(spark):
    two = {(r.id, r.name, r.age) for r in feed.session_sum(feed_df(spark)).collect()}
    assert two == {(1, "a", 9), (2, "b", 9), (4, "a", 3), (5, "b", -2), (6, "a", -7)}
    three = {(r.id, r.name, r.age) for r in feed.session_half_sum(feed_df(spark)).collect()}
    assert three == {(1, "a", 6), (2, "b", 4), (5, "b", -1), (6, "a", -3)}
    bounds = {r.id: (r.session_start, r.session_end) for r in feed.session_sum(feed_df(spark)).collect()}
    start, end = bounds[1]
    assert normalise(start) == "2024-01-01T00:00:00" and normalise(end) == "2024-01-01T00:00:04"


def test_untimed_reduce_and_aggregate_on_people(spark):
    assert {tuple(r) for r in feed.session_sum_untimed(feed_df(spark)).collect()} == {(1, "a", 5), (2, "b", 7)}
    assert {tuple(r) for r in feed.custom_aggregate(feed_df(spark)).collect()} == {(1, "a", 2), (2, "b", 3)}
    assert {tuple(r) for r in feed.custom_reduce(feed_df(spark)).collect()} == {(1, "a", 5), (2, "b", 9)}


def test_null_ages_and_names(spark):
    rows = [(1, None, None, 0), (2, None, 3, 1), (3, "x", None, 2), (3, "x", None, 2), (4, "x", 4, 3)]
    sums = sorted(tuple(r) for r in feed.running_sum(feed_df(spark, rows)).collect())
    assert sums == [(1, 1, None, None), (2, 1, None, 3), (3, 3, "x", None), (3, 3, "x", None), (4, 3, "x", 4)]
    agg = {tuple(r) for r in feed.custom_aggregate(feed_df(spark, [(1, "z", None, 0), (2, "z", None, 1)])).collect()}
    assert agg == {(1, "z", 0)}
    assert feed.custom_reduce(feed_df(spark, [(1, "z", None, 0)])).count() == 0


def test_explode_and_lines_keep_commas_and_nulls(spark):
    # A name with a comma and a space inside, made up for the test.
    rows = [(3, "a b", None, 0), (4, "c,d", 7, 1)]
    fields = sorted(tuple(r) for r in feed.explode_fields(feed_df(spark, rows)).collect())
    assert fields == [(3, 1, "3"), (3, 2, "a b"), (3, 3, "null"), (4, 1, "4"), (4, 2, "c"), (4, 3, "d"), (4, 4, "7")]
    lines = sorted(r.line for r in feed.feed_lines(feed_df(spark, rows)).collect())
    assert lines == ["3,a b,null", "4,c,d,7"]


def test_threshold_filter_reaches_the_scan(spark):
    df = feed.threshold_filter_job(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,8)]" in plan


# ---------------------------------------------------------------------------------------------
# Brute force on random feeds with copies, nulls, hot keys and negative readings


def random_feed(seed: int, n: int = 400):
    rng = random.Random(seed)
    names = ["hot", "hot", "hot", "a", "b", "c", None, " a"]
    rows = []
    t = 0.0
    for i in range(1, n + 1):
        t += rng.choice([0.0, 0.5, 1.3, 2.0, 2.5, 3.0, 60.0])
        ts = None if rng.random() < 0.05 else round(t - (rng.random() * 5 if rng.random() < 0.1 else 0), 3)
        age = None if rng.random() < 0.1 else rng.randint(-20, 40)
        row = (i, rng.choice(names), age, ts)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # a repeated delivery
    rng.shuffle(rows)
    return rows


def brute_running(rows):
    ordered = sorted(rows, key=lambda r: r[0])
    totals, first, sums, leaders = {}, {}, [], []
    best = None
    for pos, (i, name, age, _) in enumerate(ordered):
        first.setdefault(name, i)
        if age is not None:
            totals[name] = totals.get(name, 0) + age
        total = totals.get(name)
        sums.append((i, first[name], name, total))
        if total is not None and (best is None or total > best[0]):
            best = (total, first[name], name)
        leaders.append((i, None, None, None) if best is None else (i, best[1], best[2], best[0]))
    return sorted(sums, key=repr), sorted(leaders, key=repr)


def brute_sessions(rows, gap):
    by_key = {}
    for i, name, age, ts in rows:
        if ts is not None:
            by_key.setdefault(name, []).append((ts, i, age))
    out = []
    for name, items in by_key.items():
        items.sort()
        current = None
        for ts, i, age in items:
            if current is None or ts - current["last"] > gap:
                if current:
                    out.append(current)
                current = {"name": name, "ids": [], "ages": [], "first": ts, "last": ts}
            current["ids"].append(i)
            current["ages"].append(age)
            current["last"] = ts
        out.append(current)
    result = []
    for s in out:
        ages = [a for a in s["ages"] if a is not None]
        result.append((min(s["ids"]), s["name"], sum(ages) if ages else None))
    return sorted(result, key=repr)


def brute_late(rows):
    ordered = sorted(rows, key=lambda r: r[0])
    out = []
    for i, name, _, ts in ordered:
        if ts is None:
            continue
        earlier = [r[3] for r in ordered if r[0] < i and r[3] is not None]
        if earlier and max(earlier) > ts:
            out.append((i, name, round((max(earlier) - ts) * 1_000_000)))
    return sorted(out, key=repr)


def to_df(spark, rows):
    return feed_df(spark, rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_running_matches_brute_force(spark, seed):
    rows = random_feed(seed)
    sums, leaders = brute_running(rows)
    df = to_df(spark, rows)
    got_sums = sorted((tuple(r) for r in feed.running_sum(df, rows_per_bucket=7).collect()), key=repr)
    got_leaders = sorted((tuple(r) for r in feed.running_leader(df, rows_per_bucket=7).collect()), key=repr)
    assert got_sums == sums
    assert got_leaders == leaders


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("gap", [2.0, 3.0])
def test_bucketed_sessions_match_brute_force(spark, seed, gap):
    rows = random_feed(seed)
    expected = brute_sessions(rows, gap)
    df = to_df(spark, rows)
    for per_bucket in (3, 50, 10_000):
        got = sorted(
            (tuple(r) for r in feed.session_sum(df, gap_seconds=gap, rows_per_bucket=per_bucket)
             .select("id", "name", "age").collect()),
            key=repr,
        )
        assert got == expected, per_bucket


def test_sessions_never_overlap_and_larger_gap_never_adds(spark):
    rows = random_feed(9)
    df = to_df(spark, rows)
    small = feed.session_sum(df, gap_seconds=1.0, rows_per_bucket=5).collect()
    large = feed.session_sum(df, gap_seconds=4.0, rows_per_bucket=5).collect()
    assert len(large) <= len(small)
    by_key = {}
    for r in small:
        by_key.setdefault(r.name, []).append((r.session_start, r.session_end))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert s2 > e1 - dt.timedelta(seconds=1.0)


@pytest.mark.parametrize("seed", [6])
def test_late_rows_match_brute_force(spark, seed):
    rows = random_feed(seed, 250)
    got = sorted(((r.id, r.name, r.lateness_us) for r in feed.late_feed_rows(to_df(spark, rows), rows_per_bucket=5).collect()), key=repr)
    assert got == brute_late(rows)


def test_event_time_running_sum_uses_event_order(spark):
    rows = [(1, "a", 1, 10), (2, "a", 2, 5), (3, "a", 4, None), (4, "a", 8, 5)]
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in feed.running_sum_event_time(feed_df(spark, rows), rows_per_bucket=1).collect())
    assert got == [(1, 2, "a", 11), (2, 2, "a", 2), (4, 2, "a", 10)]


def test_general_reduce_matches_declarative(spark):
    rows = random_feed(7)
    df = to_df(spark, rows)

    def larger(a, b):
        if b["age"] is not None and (a["age"] is None or b["age"] > a["age"] or (b["age"] == a["age"] and b["id"] < a["id"])):
            return b
        return a

    general = folds.reduce_by_key(df.where(F.col("age").isNotNull()), "name", larger).select("id", "name", "age")
    assert rows_of(general) == rows_of(feed.custom_reduce(df))


def test_general_aggregate_with_callable_add(spark):
    df = to_df(spark, random_feed(8))
    agg = folds.KeyedAggregate(
        zero=lambda: 0,
        add=lambda acc, values: acc + int(values.dropna().sum()),
        merge=lambda a, b: a + b,
        finish=lambda acc: -(abs(acc) // 2) if acc < 0 else acc // 2,
    )
    got = folds.aggregate_by_key(df.repartition(5), "name", "age", agg).select("id", "name", "age")
    assert rows_of(got) == rows_of(feed.custom_aggregate(df))


def test_half_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-7,), (12,), (None,)], "v long")
    assert [r[0] for r in df.select(sessions.half(F.col("v"))).collect()] == [-3, 6, None]


SQL_CASES = [
    ("running_sum", feed.running_sum_job, feed.RUNNING_SUM_SQL),
    ("running_leader", feed.running_leader_job, feed.RUNNING_LEADER_SQL),
    ("leader_feed", feed.leader_feed_job, feed.LEADER_FEED_SQL),
    ("leader_feed_dedup", feed.leader_feed_dedup_job, feed.LEADER_FEED_DEDUP_SQL),
    ("running_sum_event_time", feed.running_sum_event_time_job, feed.RUNNING_SUM_EVENT_TIME_SQL),
    ("late_feed_rows", feed.late_feed_rows_job, feed.LATE_FEED_ROWS_SQL),
    ("session_sum", feed.session_sum_job, feed.SESSION_SUM_SQL),
    ("session_half_sum", feed.session_half_sum_job, feed.SESSION_HALF_SUM_SQL),
    ("session_sum_feed", feed.session_sum_feed_job, feed.SESSION_SUM_FEED_SQL),
    ("session_half_sum_feed", feed.session_half_sum_feed_job, feed.SESSION_HALF_SUM_FEED_SQL),
    ("session_sum_untimed", feed.session_sum_untimed_job, feed.SESSION_SUM_UNTIMED_SQL),
    ("custom_reduce", feed.custom_reduce_job, feed.CUSTOM_REDUCE_SQL),
    ("custom_aggregate", feed.custom_aggregate_job, feed.CUSTOM_AGGREGATE_SQL),
    ("feed_dedup", feed.feed_dedup_job, feed.FEED_DEDUP_SQL),
    ("threshold_filter", feed.threshold_filter_job, feed.THRESHOLD_FILTER_SQL),
    ("explode_fields", feed.explode_fields_job, feed.EXPLODE_FIELDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_feed_jobs_match_sql(spark, folder, name, job, sql):
    d = sf_dir(folder)
    assert_same_rows(rows_of(job(spark, d)), duckdb_rows(sql, d))


def test_feed_dedup_is_idempotent(spark):
    once = feed.dedup_feed(feed._feed(spark, sf_dir("odd")))
    assert rows_of(feed.dedup_feed(once)) == rows_of(once)


def test_callbacks_map_filter_and_flat_map(spark):
    from campuslens.functions.callbacks import filter_rows, flat_map_rows, map_rows

    df = feed_df(spark)
    doubled = map_rows(df.select("id", "age"), lambda p: p.assign(age=p["age"] * 2), "id long, age int")
    assert sorted(tuple(r) for r in doubled.collect())[:2] == [(1, 10), (2, 18)]
    kept = filter_rows(df, lambda p: p["age"] > 8)
    assert rows_of(kept) == rows_of(df.where(F.col("age") > 8))
    pieces = flat_map_rows(
        df.select("id", "name"),
        lambda p: p.loc[p.index.repeat(2)].reset_index(drop=True),
        "id long, name string",
    )
    assert pieces.count() == 2 * df.count()


def test_leader_rows_are_appended_to_the_feed_sink(spark, scratch_dir):
    sink = f"{scratch_dir}/test_flinksink"
    leaders = feed.leader_feed(feed_df(spark))
    feed.append_to_feed_sink(leaders, sink)
    feed.append_to_feed_sink(feed.session_sum(feed_df(spark)), sink)
    stored = spark.read.parquet(sink)
    assert stored.columns == ["id", "name", "age"]
    assert stored.count() == leaders.count() + 5


@pytest.mark.parametrize(
    "op",
    [feed.running_sum, feed.running_leader, feed.session_sum, feed.late_feed_rows, feed.custom_aggregate, feed.custom_reduce],
    ids=lambda f: f.__name__,
)
def test_feed_results_do_not_depend_on_partitioning(spark, op):
    df = feed._feed(spark, sf_dir("sf0.001"))
    shuffled = df.repartition(7, "age").sortWithinPartitions(F.col("ts").desc())
    assert rows_of(op(df)) == rows_of(op(shuffled))


def test_a_hot_key_is_spread_over_buckets(spark):
    # One name holds most rows; with small buckets its rows land in many window partitions.
    rows = [(i, "hot" if i % 4 else f"k{i % 7}", 1, i) for i in range(1, 401)]
    df = feed_df(spark, rows)
    from campuslens.operators import running

    buckets = running.plan_buckets(df, F.col("id"), rows_per_bucket=25)
    totals = running.running_totals(df, key="name", value="age", order=["id"], bucket=buckets.of(F.col("id")))
    spread = totals.where(F.col("name") == "hot").select("_bucket").distinct().count()
    assert buckets.count >= 16 and spread == buckets.count
    assert [r._total for r in totals.where(F.col("name") == "hot").orderBy("id").collect()][-1] == 300


def test_given_buckets_give_the_same_totals(spark):
    from campuslens.operators.running import Buckets

    rows = random_feed(21)
    df = to_df(spark, rows)
    fixed = Buckets.even(low=1, width=37, count=11)
    assert rows_of(feed.running_leader(df, buckets=fixed)) == rows_of(feed.running_leader(df))
    assert rows_of(feed.running_sum(df, buckets=fixed)) == rows_of(feed.running_sum(df))


def test_ordered_reduce_merges_partials_in_input_order(spark):
    # An associative, non-commutative reduce: join names in id order. Its result keeps a
    # constant id, so nothing but the input order can place the partials.
    rows = [(i, "k", i, i) for i in range(1, 61)]
    df = to_df(spark, rows).select("id", F.col("name").alias("key"), F.col("id").cast("string").alias("name"))

    def join_names(a, b):
        return {"id": 0, "key": a["key"], "name": a["name"] + "," + b["name"]}

    out = folds.reduce_by_key(df.repartition(6), "key", join_names).collect()
    assert [r.name for r in out] == [",".join(str(i) for i in range(1, 61))]


def test_a_hot_copy_group_is_windowed_once(spark):
    # One reading delivered 3000 times among ordinary rows, made up for the test.
    rows = random_feed(22, 100) + [(7_777, "hot", 2, 500.0)] * 3000
    df = to_df(spark, rows)
    windowed = sessions.session_rows(df, gap_seconds=2.0, rows_per_bucket=10)
    hot = windowed.where(F.col("id") == 7_777).collect()
    assert len(hot) == 1 and hot[0]._copies == 3000
    got = sorted((tuple(r) for r in feed.session_sum(df, rows_per_bucket=10).select("id", "name", "age").collect()), key=repr)
    assert got == brute_sessions(rows, 2.0)


@pytest.mark.parametrize("age", [2, 0, -3, None])
def test_a_hot_copy_group_is_windowed_once_in_running_jobs(spark, age):
    from campuslens.operators import running

    # One reading delivered 3000 times among ordinary rows, made up for the test.
    rows = [(i * 10, n, a, t) for i, n, a, t in random_feed(23, 120)] + [(605, "copied", age, 30.0)] * 3000
    df = to_df(spark, rows)
    buckets = running.plan_buckets(df, F.col("id"), rows_per_bucket=10)
    collapsed = running.collapsed_totals(
        df.select("id", "name", "age"), key="name", value="age", order=["id"], bucket=buckets.of(F.col("id"))
    )
    hot = collapsed.where(F.col("id") == 605).collect()
    assert len(hot) == 1 and hot[0]._copies == 3000
    sums, leaders = brute_running(rows)
    got_sums = sorted((tuple(r) for r in feed.running_sum(df, rows_per_bucket=10).collect()), key=repr)
    got_leaders = sorted((tuple(r) for r in feed.running_leader(df, rows_per_bucket=10).collect()), key=repr)
    assert got_sums == sums
    assert got_leaders == leaders


def test_late_rows_keep_every_copy_of_a_hot_reading(spark):
    # A late reading delivered 2000 times, made up for the test.
    rows = [(i * 10, n, a, t) for i, n, a, t in random_feed(24, 120)] + [(605, "copied", 1, -50.0)] * 2000
    got = sorted(((r.id, r.name, r.lateness_us) for r in feed.late_feed_rows(to_df(spark, rows), rows_per_bucket=7).collect()), key=repr)
    assert got == brute_late(rows)


@pytest.mark.parametrize("outlier", [-(10**15), 10**15])
def test_one_far_off_value_does_not_fill_a_range(spark, outlier):
    from campuslens.operators import running

    df = spark.range(4000).union(spark.createDataFrame([(outlier,)], "id long"))
    buckets = running.plan_buckets(df, F.col("id"), rows_per_bucket=100)
    sizes = [r["count"] for r in df.groupBy(buckets.of(F.col("id"))).count().collect()]
    assert len(sizes) == buckets.count >= 40 and max(sizes) <= 200


def test_ranges_keep_the_order_of_values(spark):
    from campuslens.operators.running import Buckets

    rows = spark.createDataFrame([(v,) for v in (None, -9, 4, 5, 6, 11, 12, 99)], "v long")
    got = [r[0] for r in rows.select(Buckets((5, 6, 12)).of(F.col("v"))).collect()]
    assert got == [0, 0, 0, 1, 2, 2, 3, 3]


def test_user_folds_keep_large_integers_next_to_nulls(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(1, "a", big), (2, "b", None), (3, None, 1)], "id long, name string, age long")
    reduced = folds.reduce_by_key(df, "name", lambda a, b: b)
    assert rows_of(reduced) == rows_of(df)
    kept = folds.KeyedAggregate(zero=lambda: 0, add="max", merge=lambda a, b: b, finish=lambda v: None if v is pd.NA else int(v))
    assert rows_of(folds.aggregate_by_key(df.coalesce(1), "name", "age", kept)) == rows_of(df)


def test_folds_hold_one_key_at_a_time_across_batches(spark):
    # Batches of three rows, so that keys begin and end anywhere in them.
    rows = [(i, f"k{i % 40}" if i % 9 else None, i % 7 if i % 5 else None, 0) for i in range(1, 401)]
    df = feed_df(spark, rows).select("id", "name", "age").repartition(3)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(size, "3")
    try:
        last = rows_of(folds.reduce_by_key(df, "name", lambda a, b: b))
        summed = rows_of(folds.aggregate_by_key(df, "name", "age", folds.HALVED_SUM))
    finally:
        spark.conf.unset(size)
    names = {r[1] for r in rows}
    assert last == sorted((max(r[:3] for r in rows if r[1] == n) for n in names), key=repr)
    expected = [(min(r[0] for r in rows if r[1] == n), n, sum(r[2] or 0 for r in rows if r[1] == n) // 2) for n in names]
    assert summed == sorted(expected, key=repr)


@pytest.mark.parametrize("job", [feed.running_leader, feed.running_sum, feed.running_sum_event_time])
def test_no_task_holds_more_than_one_range(spark, job):
    rows = feed_df(spark, [(i, f"k{i % 5}", 1, i) for i in range(1000)])
    sizes = job(rows, rows_per_bucket=50).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 1000 and max(r["count"] for r in sizes) <= 100


def test_sessions_spread_over_as_many_tasks_as_ranges(spark):
    rows = feed_df(spark, [(i, f"k{i % 5}", 1, i) for i in range(1000)])
    tasks = sessions.session_rows(rows, rows_per_bucket=50).select(F.spark_partition_id()).distinct().count()
    assert tasks >= 10
