"""Jobs over the feed of keyed readings (``id, name, age, ts``).

``id`` is the arrival sequence number; a reading delivered again keeps its ``id`` and its
content. Keys are names compared exactly, and a null name is one key.

* running sum: per row, the key's total so far in arrival order, carrying the key's first id;
* running leader: per row, the best running total so far across keys, kept until beaten;
* leader feed: the leaders whose total exceeds 8, as the feed sink receives them;
* sessions: per key and event-time session, the summed (or halved) readings;
* user reduce and aggregate per key; deduplication; lateness; rows as text lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.functions.arithmetic import truncated_div
from campuslens.functions.lines import line_fields, row_line
from campuslens.operators import folds, running, sessions
from campuslens.sources.files import read_feed, table_path
from campuslens.sources.targets import append_table

LEADER_THRESHOLD = 8  # leaders are appended to the feed sink only when their total exceeds this
SESSION_GAP_SECONDS = 2.0
HALF_SESSION_GAP_SECONDS = 3.0


def append_to_feed_sink(rows: DataFrame, sink: str) -> None:
    """Append the ``(id, name, age)`` columns of ``rows`` to the feed sink; nothing is merged."""
    append_table(rows.select("id", "name", "age"), sink)


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per reading id. Copies are identical, so any copy may stay.

    Spark removes copies within each task before the shuffle, so only distinct ids move. The columns get
    new identities here, unlike with ``dropDuplicates``: then Spark recognises the shuffle where a plan
    uses the rows again, and runs it once.
    """
    others = [F.first(c).alias(c) for c in feed.columns if c != "id"]
    return feed.groupBy("id").agg(*others).select(*[F.col(c).alias(c) for c in feed.columns])


def running_sum(
    feed: DataFrame,
    *,
    rows_per_bucket: int = running.DEFAULT_ROWS_PER_BUCKET,
    buckets: running.Buckets | None = None,
) -> DataFrame:
    """Per input row: ``seq`` (its id), ``id`` (the key's first id), ``name`` and ``age``.

    ``age`` is the key's total of non-null readings up to and including the row, in id order
    with copies taken one after the other; null while none is non-null. ``buckets`` fixes the
    id ranges (for example from a known id range) and saves the scan that plans them.
    """
    totals = _totals_by_arrival(feed, rows_per_bucket, buckets)[0]
    return totals.select(
        F.col("id").alias("seq"), F.col("_first").alias("id"), "name", F.col("_total").alias("age")
    )


def _totals_by_arrival(feed: DataFrame, rows_per_bucket: int, buckets: running.Buckets | None = None):
    rows = feed.select("id", "name", "age")
    if buckets is None:
        buckets = running.plan_buckets(rows, F.col("id"), rows_per_bucket=rows_per_bucket)
    totals = running.running_totals(rows, key="name", value="age", order=["id"], bucket=buckets.of(F.col("id")), ranges=buckets.count)
    return totals, buckets


def _leaders(feed: DataFrame, rows_per_bucket: int, buckets: running.Buckets | None = None) -> DataFrame:
    rows = feed.select("id", "name", "age")
    if buckets is None:
        buckets = running.plan_buckets(rows, F.col("id"), rows_per_bucket=rows_per_bucket)
    collapsed = running.collapsed_totals(rows, key="name", value="age", order=["id"], bucket=buckets.of(F.col("id")), ranges=buckets.count)
    led = running.copy_leaders(collapsed, key="name", seq="id")
    leader = F.col("_leader")
    return led.select(
        F.col("id").alias("seq"),
        leader.getField("id").alias("id"),
        leader.getField("name").alias("name"),
        leader.getField("age").alias("age"),
    )


def running_leader(
    feed: DataFrame,
    *,
    rows_per_bucket: int = running.DEFAULT_ROWS_PER_BUCKET,
    buckets: running.Buckets | None = None,
) -> DataFrame:
    """Per input row, the leader so far: the running-sum row with the largest total.

    On equal totals the earlier row wins; a leader whose key's total later falls stays until
    another row beats its peak. Before any non-null total, ``id``, ``name`` and ``age`` are null.
    """
    return _leaders(feed, rows_per_bucket, buckets)


def leader_feed(
    feed: DataFrame,
    *,
    threshold: int = LEADER_THRESHOLD,
    rows_per_bucket: int = running.DEFAULT_ROWS_PER_BUCKET,
    buckets: running.Buckets | None = None,
) -> DataFrame:
    """Running sums, then running leaders, keeping rows whose leader total exceeds ``threshold``.

    The filter stays after both windows: it selects leaders, not readings.
    """
    return _leaders(feed, rows_per_bucket, buckets).where(F.col("age") > threshold)


def leader_feed_dedup(
    feed: DataFrame,
    *,
    threshold: int = LEADER_THRESHOLD,
    rows_per_bucket: int = running.DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """The leader feed over the feed without repeated deliveries.

    Copies share their id, so the id ranges are planned on the raw feed and the
    deduplication runs only once, inside the job.
    """
    buckets = running.plan_buckets(feed, F.col("id"), rows_per_bucket=rows_per_bucket)
    return _leaders(dedup_feed(feed), rows_per_bucket, buckets).where(F.col("age") > threshold)


def running_sum_event_time(feed: DataFrame, *, rows_per_bucket: int = running.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running total per key in event-time order (``ts``, then ``id``); null ``ts`` left out.

    ``id`` is the id of the key's first row in that order; late arrivals take their place by
    event time.
    """
    rows = feed.where(F.col("ts").isNotNull()).select("id", "name", "age", "ts")
    micros = F.unix_micros(F.col("ts"))
    buckets = running.plan_buckets(rows, micros, rows_per_bucket=rows_per_bucket)
    totals = running.running_totals(rows, key="name", value="age", order=["ts", "id"], bucket=buckets.of(micros), ranges=buckets.count)
    return totals.select(
        F.col("id").alias("seq"), "ts", F.col("_first").alias("id"), "name", F.col("_total").alias("age")
    )


def late_feed_rows(feed: DataFrame, *, rows_per_bucket: int = running.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows that arrived behind the event-time high-water mark, and by how much.

    The mark for a row is the largest event time among rows with a smaller id; copies of the
    same reading do not see each other. ``lateness_us`` is always positive.
    """
    rows = feed.where(F.col("ts").isNotNull()).select("id", "name", "ts")
    buckets = running.plan_buckets(rows, F.col("id"), rows_per_bucket=rows_per_bucket)
    marked = running.running_max_before(rows, value="ts", order="id", buckets=buckets)
    late = running.expand_copies(marked.where(F.col("_high") > F.col("ts")))
    return late.select(
        "id", "name", "ts", (F.unix_micros(F.col("_high")) - F.unix_micros(F.col("ts"))).alias("lateness_us")
    )


def session_sum(feed: DataFrame, *, gap_seconds: float = SESSION_GAP_SECONDS, **kw) -> DataFrame:
    """Per key and event-time session: smallest id, key, summed readings and the bounds."""
    return sessions.session_aggregate(feed, gap_seconds=gap_seconds, **kw)


def session_half_sum(feed: DataFrame, *, gap_seconds: float = HALF_SESSION_GAP_SECONDS, **kw) -> DataFrame:
    """As ``session_sum`` with the summed readings divided by 2, truncated toward zero."""
    return sessions.session_aggregate(feed, gap_seconds=gap_seconds, finish=sessions.half, **kw)


def session_sum_untimed(feed: DataFrame) -> DataFrame:
    """The session reduce without event time: one group per key over all its rows."""
    return feed.groupBy("name").agg(F.min("id").alias("id"), F.sum("age").cast("bigint").alias("age")).select(
        "id", "name", "age"
    )


def custom_reduce(feed: DataFrame) -> DataFrame:
    """Per key, keep the row with the larger reading, the earlier row on ties."""
    return folds.keep_best_by_key(feed, "name", [F.col("age"), -F.col("id")], ["id", "name", "age"])


def custom_aggregate(feed: DataFrame) -> DataFrame:
    """Per key, a user aggregate (start 0, add, merge by adding, finish by halving)."""
    return folds.aggregate_by_key(feed, "name", "age", folds.HALVED_SUM).select("id", "name", "age")


def threshold_filter(feed: DataFrame, *, threshold: int = LEADER_THRESHOLD) -> DataFrame:
    """Readings above ``threshold``; the predicate reaches the Parquet scan."""
    return feed.where(F.col("age") > threshold).select("id", "name", "age")


def feed_lines(feed: DataFrame) -> DataFrame:
    """Each row as one line ``id,name,age``; null prints as ``null``."""
    return feed.select(row_line("id", "name", "age").alias("line"))


def explode_fields(feed: DataFrame) -> DataFrame:
    """Each row's line split at every comma, one output row per piece with its position."""
    lines = feed.select("id", line_fields(row_line("id", "name", "age")).alias("_fields"))
    return lines.select("id", F.posexplode("_fields").alias("_pos", "field")).select(
        "id", (F.col("_pos") + 1).cast("int").alias("pos"), "field"
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, schemas.FEED_TABLE))


def running_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of readings per name for every feed row, in arrival order."""
    return running_sum(_feed(spark, data_dir))


def running_leader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every feed row, the best running total so far across names, kept until beaten."""
    return running_leader(_feed(spark, data_dir))


def leader_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running leaders whose total exceeds 8, one row per feed row, as the feed sink receives them."""
    return leader_feed(_feed(spark, data_dir))


def leader_feed_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader feed after dropping repeated deliveries, so a replayed reading counts once."""
    return leader_feed_dedup(_feed(spark, data_dir))


def running_sum_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per name in event-time order; rows without event time are left out."""
    return running_sum_event_time(_feed(spark, data_dir))


def late_feed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that arrived behind the event-time high-water mark, with their lateness in microseconds."""
    return late_feed_rows(_feed(spark, data_dir))


def session_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and 2-second event-time session: smallest id, summed readings and session bounds."""
    return session_sum(_feed(spark, data_dir))


def session_half_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and 3-second event-time session: smallest id, half the summed readings and bounds."""
    return session_half_sum(_feed(spark, data_dir))


def session_sum_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2-second sessions as the feed sink receives them: smallest id, name and summed readings."""
    return session_sum(_feed(spark, data_dir)).select("id", "name", "age")


def session_half_sum_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3-second half-sum sessions as the feed sink receives them: smallest id, name and value."""
    return session_half_sum(_feed(spark, data_dir)).select("id", "name", "age")


def session_sum_untimed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session reduce without event time: per name, smallest id and summed readings."""
    return session_sum_untimed(_feed(spark, data_dir))


def custom_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, the row with the largest reading, the earliest on ties (a user pairwise reduce)."""
    return custom_reduce(_feed(spark, data_dir))


def custom_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, a user aggregate in tree form: readings summed from 0 and halved at the end."""
    return custom_aggregate(_feed(spark, data_dir))


def feed_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with one row per reading id."""
    return dedup_feed(_feed(spark, data_dir))


def threshold_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose reading exceeds 8."""
    return threshold_filter(_feed(spark, data_dir))


def explode_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row printed as an ``id,name,age`` line and split into one row per field."""
    return explode_fields(_feed(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL over ``test_flink``, for cross-checking the plans above. They
# use whole-table windows, which is fine for a check but is what the plans above avoid.

_LINE_SQL = (
    "concat_ws(',', coalesce(CAST(id AS VARCHAR), 'null'), coalesce(name, 'null'), "
    "coalesce(CAST(age AS VARCHAR), 'null'))"
)

RUNNING_SUM_SQL = """
SELECT id AS seq, min(id) OVER (PARTITION BY name) AS id, name,
       CAST(sum(age) OVER (PARTITION BY name ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS age
FROM test_flink
"""

_LEADER_SQL_TEMPLATE = """
WITH f AS (SELECT *, row_number() OVER (ORDER BY id) AS p FROM {source}),
s AS (
  SELECT p, id AS seq, name, min(id) OVER (PARTITION BY name) AS first_id,
         sum(age) OVER (PARTITION BY name ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM f),
l AS (
  SELECT p, seq,
         max(CASE WHEN total IS NOT NULL THEN {{'t': total, 'np': -p}} END)
           OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM s)
SELECT l.seq, w.first_id AS id, w.name, CAST(w.total AS BIGINT) AS age
FROM l LEFT JOIN s w ON w.p = -l.best.np
{where}
"""

_DEDUP_FEED_SQL = "(SELECT * FROM test_flink QUALIFY row_number() OVER (PARTITION BY id) = 1)"

RUNNING_LEADER_SQL = _LEADER_SQL_TEMPLATE.format(source="test_flink", where="")
LEADER_FEED_SQL = _LEADER_SQL_TEMPLATE.format(source="test_flink", where="WHERE w.total > 8")
LEADER_FEED_DEDUP_SQL = _LEADER_SQL_TEMPLATE.format(source=_DEDUP_FEED_SQL, where="WHERE w.total > 8")

RUNNING_SUM_EVENT_TIME_SQL = """
SELECT id AS seq, ts, first_value(id) OVER (PARTITION BY name ORDER BY ts, id) AS id, name,
       CAST(sum(age) OVER (PARTITION BY name ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS age
FROM test_flink WHERE ts IS NOT NULL
"""

LATE_FEED_ROWS_SQL = """
WITH h AS (
  SELECT id, name, ts, max(ts) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM test_flink WHERE ts IS NOT NULL)
SELECT id, name, ts, epoch_us(high) - epoch_us(ts) AS lateness_us FROM h WHERE high > ts
"""

_SESSION_SQL_TEMPLATE = """
WITH t AS (SELECT *, epoch_us(ts) AS us FROM test_flink WHERE ts IS NOT NULL),
b AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > {gap} THEN 1 ELSE 0 END AS brk
  FROM t WINDOW w AS (PARTITION BY name ORDER BY us)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY name ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM b)
SELECT min(id) AS id, name, CAST({total} AS BIGINT) AS age{bounds}
FROM s GROUP BY name, sid
"""
_SESSION_BOUNDS = ", make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + {gap}) AS session_end"

SESSION_SUM_SQL = _SESSION_SQL_TEMPLATE.format(
    gap=2_000_000, total="sum(age)", bounds=_SESSION_BOUNDS.format(gap=2_000_000)
)
SESSION_HALF_SUM_SQL = _SESSION_SQL_TEMPLATE.format(
    gap=3_000_000, total="CAST(sum(age) AS BIGINT) // 2", bounds=_SESSION_BOUNDS.format(gap=3_000_000)
)
SESSION_SUM_FEED_SQL = _SESSION_SQL_TEMPLATE.format(gap=2_000_000, total="sum(age)", bounds="")
SESSION_HALF_SUM_FEED_SQL = _SESSION_SQL_TEMPLATE.format(gap=3_000_000, total="CAST(sum(age) AS BIGINT) // 2", bounds="")

SESSION_SUM_UNTIMED_SQL = "SELECT min(id) AS id, name, CAST(sum(age) AS BIGINT) AS age FROM test_flink GROUP BY name"

CUSTOM_REDUCE_SQL = """
SELECT id, name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY age DESC, id ASC) AS rn
  FROM test_flink WHERE age IS NOT NULL)
WHERE rn = 1
"""

CUSTOM_AGGREGATE_SQL = """
SELECT min(id) AS id, name, CAST(coalesce(CAST(sum(age) AS BIGINT), 0) // 2 AS BIGINT) AS age
FROM test_flink GROUP BY name
"""

FEED_DEDUP_SQL = f"SELECT id, name, age, ts FROM {_DEDUP_FEED_SQL}"

THRESHOLD_FILTER_SQL = "SELECT id, name, age FROM test_flink WHERE age > 8"

EXPLODE_FIELDS_SQL = f"""
SELECT id, CAST(pos AS INTEGER) AS pos, field FROM (
  SELECT id, unnest(parts) AS field, unnest(generate_series(1, len(parts))) AS pos
  FROM (SELECT id, string_split({_LINE_SQL}, ',') AS parts FROM test_flink))
"""

ROWS_TO_LINES_SQL = f"SELECT {_LINE_SQL} AS line FROM test_flink"
