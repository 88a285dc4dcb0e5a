"""Event-time sessions per key, for bounded data.

A key's rows, sorted by event time, form sessions: a row starts a new session when its time
is more than ``gap`` after the previous row's; rows exactly ``gap`` apart stay together.

Spark's batch ``session_window`` sorts each key's rows in one task, so a key with a third of
all rows would be one task. Here each key's timeline is cut into time ranges ("buckets"):

1. Within each (key, bucket), a ``lag`` window finds the local session starts.
2. A per-(key, bucket) summary (first time, last time, start of the last local session) is
   small. A window over it, partitioned by key and ordered by bucket, decides whether a
   bucket's first local session continues the previous bucket's last one, and resolves
   chains of such continuations to the start time of the session they belong to.
3. Rows take that resolved start, and a final aggregate groups them by (key, session start),
   with partial aggregation before the shuffle.

Sessions of one key never overlap, so (key, start) names a session uniquely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.operators.running import DEFAULT_ROWS_PER_BUCKET, Buckets, plan_buckets

MICROS = 1_000_000


def gap_micros(gap_seconds: float) -> int:
    return int(round(gap_seconds * MICROS))


def _continued(summary: DataFrame, place: str, gap: int) -> DataFrame:
    """``summary`` with ``_first_start``: where the first local session of each stretch of a key's time began.

    Per ``_k`` and ``place`` it has the first time ``_ft``, the last time ``_lt`` and ``_lls``, the start of the last local session.
    """
    by_key = Window.partitionBy("_k").orderBy(place)
    prev_last = F.lag("_lt").over(by_key)
    summary = summary.withColumn("_cont", prev_last.isNotNull() & (F.col("_ft") - prev_last <= F.lit(gap)))
    # The last session of a stretch starts inside it unless the stretch holds one local session
    # that continues the previous stretch; then it inherits that stretch's resolved start.
    breaker = (F.col("_lls") > F.col("_ft")) | ~F.col("_cont")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn("_last_start", F.last(F.when(breaker, F.col("_lls")), ignorenulls=True).over(so_far))
    first_start = F.when(F.col("_cont"), F.lag("_last_start").over(by_key)).otherwise(F.col("_ft"))
    return summary.withColumn("_first_start", first_start)


def session_rows(
    df: DataFrame,
    *,
    key: str = "name",
    time: str = "ts",
    gap_seconds: float = 2.0,
    buckets: Buckets | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    tie_break: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Every distinct row with a non-null ``time``, plus ``_copies`` (how often it occurs),
    ``_k`` (the key as a struct) and ``_start``: the start of its session in microseconds.
    Rows with a null time are left out.

    Within a bucket rows are ordered by time, then by ``tie_break``. Listing there every
    column the caller aggregates later makes both uses of the bucketed rows (the per-bucket
    summary and the rows themselves) need the same columns, so they share one shuffle.
    """
    gap = gap_micros(gap_seconds)
    timed = df.where(F.col(time).isNotNull()).select("*", F.unix_micros(F.col(time)).alias("_t"))
    if buckets is None:
        buckets = plan_buckets(timed, F.col("_t"), rows_per_bucket=rows_per_bucket)
    rows = timed.select(
        "*",
        F.struct(F.col(key).alias("k")).alias("_k"),
        buckets.of(F.col("_t")).alias("_tb"),
    )
    # Stated here, so that the join below does not add it to one use of the rows only and
    # both uses keep the same plan (and share one shuffle).
    rows = rows.where(F.col("_tb").isNotNull())
    # Identical rows (repeated deliveries) become one row with a count before the window
    # sorts them. The grouping runs on the rows as shuffled by (key, range), which already
    # satisfies it, so it adds no exchange; a reading delivered very often is then sorted
    # and windowed once instead of once per copy.
    rows = rows.repartition(buckets.count, "_k", "_tb").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    local = Window.partitionBy("_k", "_tb").orderBy("_t", *tie_break)
    prev = F.lag("_t").over(local)
    rows = rows.withColumn("_brk", prev.isNull() | (F.col("_t") - prev > F.lit(gap)))
    rows = rows.withColumn(
        "_ls",
        F.max(F.when(F.col("_brk"), F.col("_t"))).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    summary = rows.groupBy("_k", "_tb").agg(
        F.min("_t").alias("_ft"), F.max("_t").alias("_lt"), F.max("_ls").alias("_lls")
    )
    summary = _continued(summary, "_tb", gap).select(F.col("_k").alias("_sk"), F.col("_tb").alias("_stb"), "_ft", "_first_start")
    joined = rows.join(summary, (rows["_k"] == summary["_sk"]) & (rows["_tb"] == summary["_stb"]), "inner")
    start = F.when(F.col("_ls") == F.col("_ft"), F.col("_first_start")).otherwise(F.col("_ls"))
    return joined.select(*df.columns, "_copies", "_k", "_t", start.alias("_start"))


def session_aggregate(
    df: DataFrame,
    *,
    key: str = "name",
    time: str = "ts",
    value: str = "age",
    gap_seconds: float = 2.0,
    finish=None,
    buckets: Buckets | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """One row per key and session: ``id`` (smallest id), the key, ``age`` and the bounds.

    ``age`` is the sum of non-null ``value`` (null if none), passed through ``finish`` when
    given. ``session_start`` is the first event time, ``session_end`` the last plus the gap.
    """
    gap = gap_micros(gap_seconds)
    rows = session_rows(
        df,
        key=key,
        time=time,
        gap_seconds=gap_seconds,
        buckets=buckets,
        rows_per_bucket=rows_per_bucket,
        tie_break=("id", value),
    )
    g = rows.groupBy("_k", "_start").agg(
        F.min("id").alias("id"),
        F.sum(F.col(value).cast("bigint") * F.col("_copies")).alias("_sum"),
        F.max("_t").alias("_last"),
    )
    return _described(g, key, gap, finish)


PIECE = "_k struct<k:string>, _hour long, _first long, _last long, _id long, _sum long"
_HOUR = 3600 * MICROS


def reading_pieces(df: DataFrame, *, key: str = "name", time: str = "ts", value: str = "age") -> DataFrame:
    """The readings as pieces of sessions, one per key and time. Rows with a null time are left out."""
    t = F.unix_micros(F.col(time))
    timed = df.where(F.col(time).isNotNull()).groupBy(F.struct(F.col(key).alias("k")).alias("_k"), t.alias("_first"))
    pieces = timed.agg(F.min("id").alias("_id"), F.sum(F.col(value).cast("bigint")).alias("_sum"))
    return pieces.select("_k", F.floor(F.col("_first") / _HOUR).alias("_hour"), "_first", F.col("_first").alias("_last"), "_id", "_sum")


def joined_pieces(pieces: DataFrame, gap_seconds: float) -> DataFrame:
    """Pieces of one key and hour that lie within the gap, or overlap, made one.

    An hour has few pieces left, as they lie more than a gap apart. So the readings of any key, in
    whatever order they come, need no more room than its hours.
    """
    by_time = Window.partitionBy("_k", "_hour").orderBy("_first", "_last")
    before = F.max("_last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (F.col("_first") - before > F.lit(gap_micros(gap_seconds)))
    numbered = pieces.withColumn("_apart", apart.cast("int")).withColumn("_no", F.sum("_apart").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_k", "_hour", "_no").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.min("_id").alias("_id"), F.sum("_sum").alias("_sum")
    ).drop("_no")


def sessions_of_pieces(pieces: DataFrame, *, gap_seconds: float = 2.0, finish=None) -> DataFrame:
    """``session_aggregate`` from ``joined_pieces``: sessions that go on past the hour are put together."""
    gap = gap_micros(gap_seconds)
    hours = pieces.groupBy("_k", "_hour").agg(F.min("_first").alias("_ft"), F.max("_last").alias("_lt"), F.max("_first").alias("_lls"))
    hours = _continued(hours, "_hour", gap).select("_k", F.col("_ft").alias("_first"), "_first_start")
    whole = pieces.join(hours, ["_k", "_first"], "left").groupBy("_k", F.coalesce("_first_start", "_first").alias("_start"))
    return _described(whole.agg(F.min("_id").alias("id"), F.sum("_sum").alias("_sum"), F.max("_last").alias("_last")), "name", gap, finish)


def _described(found: DataFrame, key: str, gap: int, finish) -> DataFrame:
    total = F.col("_sum") if finish is None else finish(F.col("_sum"))
    return found.select(
        "id",
        F.col("_k").getField("k").alias(key),
        total.cast("bigint").alias("age"),
        F.timestamp_micros(F.col("_start")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"),
    )


def half(total: Column) -> Column:
    """The summed value divided by the constant 2, truncated toward zero (not a mean)."""
    from campuslens.functions.arithmetic import truncated_div

    return truncated_div(total, 2)
