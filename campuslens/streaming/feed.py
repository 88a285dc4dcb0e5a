"""The feed operators over a stream of files.

* Running sums, running leaders and verdict changes run the batch operators of
  ``operators.running`` on every micro-batch. These cut the rows into ranges, so a key that holds
  most rows is still spread over all tasks. One small row per key carries its totals from batch to
  batch, and one row carries the leader. Totals are never reset or expired.
* Sessions are kept as pieces by key and hour, which hold sums and no readings. No row counts as too
  late, and files may come in any order.
* Deduplication remembers every delivered id in the state store.

Rows are taken batch after batch, by id within a batch, so the output equals the batch job
whenever files arrive in id order, however they are cut into batches. ``streaming.ordering`` brings
files that arrive in another order into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens import schemas
from campuslens.functions.arithmetic import truncated_div
from campuslens.functions.labels import pass_label
from campuslens.operators import running, sessions
from campuslens.plans.feed import HALF_SESSION_GAP_SECONDS, LEADER_THRESHOLD, SESSION_GAP_SECONDS
from campuslens.sources.files import table_path
from campuslens.sources.targets import materialize
from campuslens.sources.workspace import run_folder, stream_folder
from campuslens.streaming.batches import BatchState, drain, read_batches, write_batch
from campuslens.streaming.sources import file_stream
from campuslens.streaming.state import ROWS_PER_PART, KeyedState, Touched

RUNNING_OUTPUT = "seq long, id long, name string, age long"
SINK_OUTPUT = "id long, name string, age long"
VERDICT_OUTPUT = "id long, stdid long, previous string, verdict string, mean int"
LEADER_STATE = "id long, name string, age long"


class RunningTotals:
    """Collapsed running totals of each batch, continuing from the totals of earlier batches.

    A batch reads and writes only the parts of the stored totals that hold its keys.
    """

    def __init__(self, folder: str, key: str, value: str, key_type: str):
        self.key, self.value = key, value
        self.state = KeyedState(f"{folder}/totals", f"_k struct<k:{key_type}>, _s long, _c long, _f long", ("_k",))

    def _touched(self, batch: DataFrame, batch_id: int) -> Touched:
        return self.state.touch(batch.select(F.struct(F.col(self.key).alias("k")).alias("_k")), batch_id)

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """``collapsed_totals`` of the batch's ``id``, key and value."""
        rows = batch.select("id", self.key, self.value)
        carried = self._touched(batch, batch_id).rows if batch_id else None
        buckets = running.plan_buckets(rows, F.col("id"))
        return running.collapsed_totals(
            rows, key=self.key, value=self.value, order=["id"], bucket=buckets.of(F.col("id")), ranges=buckets.count, carried=carried
        )

    def carry_on(self, batch: DataFrame, batch_id: int) -> None:
        touched = self._touched(batch, batch_id)
        touched.store(running.key_totals(batch, key=self.key, value=self.value, carried=touched.rows if batch_id else None))


class RunningSums:
    """``foreachBatch`` handler: one output row per input row with its name's total so far."""

    def __init__(self, folder: str):
        self.sums = f"{folder}/sums"
        self.totals = RunningTotals(folder, "name", "age", "string")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = running.expand_copies(self.totals.of(batch, batch_id))
        out = rows.select(
            F.col("id").alias("seq"),
            F.col("_first").alias("id"),
            "name",
            running.total_at(F.col("_pos")).alias("age"),
        )
        write_batch(out, self.sums, batch_id)
        self.totals.carry_on(batch, batch_id)


class Leaders:
    """``foreachBatch`` handler: the leader after each input row.

    Leaders whose total exceeds ``threshold`` also go to the feed sink, without ``seq``.
    """

    def __init__(self, folder: str, threshold: int | None = None):
        self.leaders = f"{folder}/leaders"
        self.sink = f"{folder}/{schemas.FEED_SINK_TABLE}"
        self.threshold = threshold
        self.totals = RunningTotals(folder, "name", "age", "string")
        self.last = BatchState(f"{folder}/leader", LEADER_STATE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = self.last.before(spark, batch_id)
        held = last.first() if last is not None else None
        led = running.copy_leaders(self.totals.of(batch, batch_id), key="name", seq="id")
        leader = F.col("_leader") if held is None else F.greatest("_leader", running.held_leader(held.age, held.id, held.name))
        out = led.select(F.col("id").alias("seq"), leader.alias("_l")).select("seq", "_l.id", "_l.name", "_l.age")
        write_batch(out, self.leaders, batch_id)

        written = spark.read.schema(RUNNING_OUTPUT).parquet(f"{self.leaders}/batch={batch_id}")
        if self.threshold is not None:
            write_batch(written.where(F.col("age") > self.threshold).drop("seq"), self.sink, batch_id)
        # A leader's total never falls, so the largest one belongs to the last leader.
        best = written.where("age is not null").agg(F.max(F.struct("age", "id", "name")).alias("b")).select("b.*").first()
        best = held if best.age is None else best
        rows = [] if best is None else [(best.id, best.name, best.age)]
        self.last.store(spark.createDataFrame(rows, LEADER_STATE).coalesce(1), batch_id)
        self.totals.carry_on(batch, batch_id)


class VerdictChanges:
    """``foreachBatch`` handler: exam rows after which a student passes or fails anew."""

    def __init__(self, folder: str):
        self.alerts = f"{folder}/alerts"
        self.totals = RunningTotals(folder, "stdid", "score", "bigint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("stdid").isNotNull())
        rows = self.totals.of(batch, batch_id)
        before = F.when(F.col("_nb") > 0, truncated_div(F.col("_vb"), F.col("_nb")))
        count = F.col("_nb") + F.col("_n")
        after = F.when(count > 0, truncated_div(F.col("_vb") + F.coalesce("_v", F.lit(0)), count))
        changes = rows.select(
            "id",
            "stdid",
            pass_label(before).alias("previous"),
            pass_label(after).alias("verdict"),
            after.cast("int").alias("mean"),
        ).where(~F.col("previous").eqNullSafe(F.col("verdict")))
        write_batch(changes, self.alerts, batch_id)
        self.totals.carry_on(batch, batch_id)


class Sessions:
    """``foreachBatch`` handler: keeps the feed's sessions, of whatever time the readings of a batch are.

    It keeps no readings, only pieces of sessions by key and hour. A batch reads and writes the parts that hold its hours;
    a late reading that closes a gap joins two pieces.
    """

    def __init__(self, folder: str, gap_seconds: float, rows_per_part: int = ROWS_PER_PART):
        self.gap_seconds = gap_seconds
        self.pieces = KeyedState(f"{folder}/pieces", sessions.PIECE, ("_k", "_hour"), rows_per_part)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = sessions.reading_pieces(batch)
        touched = self.pieces.touch(new, batch_id)
        touched.store(sessions.joined_pieces(touched.rows.unionByName(new), self.gap_seconds))

    def found(self, spark: SparkSession, finish=None) -> DataFrame:
        """All sessions so far, as ``session_aggregate`` finds them in all rows."""
        return sessions.sessions_of_pieces(self.pieces.everything(spark), gap_seconds=self.gap_seconds, finish=finish)


def drained_sessions(feed: DataFrame, folder: str, gap_seconds: float, finish=None) -> DataFrame:
    """Take in the feed's new rows, then return the sessions of all rows so far."""
    handler = Sessions(folder, gap_seconds)
    drain(feed, handler, f"{folder}/checkpoint")
    return handler.found(feed.sparkSession, finish)


def dedup_stream(feed: DataFrame, *, within: str | None = None) -> DataFrame:
    """Each reading id once.

    By default every delivered id is remembered for good, so a copy is dropped however late
    it comes; the state grows with the number of ids. With ``within`` (a delay such as
    ``"1 hour"``), an id is forgotten once that much processing time has passed since its
    first delivery, which bounds the state when copies are known to arrive within the delay.
    The watermark is kept on arrival time, not event time, so no reading is ever dropped for
    being late; only copies arriving after the delay pass through again.
    """
    if within is None:
        return feed.dropDuplicates(["id"])
    arrived = feed.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", within)
    return arrived.dropDuplicatesWithinWatermark(["id"]).drop("_arrival")


def run_dedup(feed: DataFrame, sink: str, checkpoint: str, *, within: str | None = None) -> None:
    """Pass each reading id on once, remembering delivered ids across batches and restarts."""
    drain(dedup_stream(feed, within=within), lambda batch, batch_id: write_batch(batch, sink, batch_id), checkpoint)


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder: each run takes the files that are new since the last one, and returns
# the result over all files so far.


def _feed_stream(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    source = table_path(data_dir, schemas.FEED_TABLE)
    return file_stream(spark, source, schemas.FEED_SCHEMA), stream_folder(spark, job, source)


def stream_running_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per name over the feed read as a stream, one output per input row."""
    stream, folder = _feed_stream(spark, data_dir, "running-sum")
    handler = RunningSums(folder)
    drain(stream, handler, f"{folder}/checkpoint")
    return read_batches(spark, handler.sums, RUNNING_OUTPUT)


def stream_running_leader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running leaders over the feed read as a stream, carried across batches."""
    stream, folder = _feed_stream(spark, data_dir, "running-leader")
    handler = Leaders(folder)
    drain(stream, handler, f"{folder}/checkpoint")
    return read_batches(spark, handler.leaders, RUNNING_OUTPUT)


def stream_leader_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader feed over the feed read as a stream, which also fills the stream's feed sink."""
    stream, folder = _feed_stream(spark, data_dir, "leader-feed")
    handler = Leaders(folder, LEADER_THRESHOLD)
    drain(stream, handler, f"{folder}/checkpoint")
    return read_batches(spark, handler.leaders, RUNNING_OUTPUT).where(F.col("age") > LEADER_THRESHOLD)


def stream_session_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-second sessions over the feed read as a stream, emitted once the input is drained."""
    stream, folder = _feed_stream(spark, data_dir, "session-sum")
    return materialize(drained_sessions(stream, folder, SESSION_GAP_SECONDS), run_folder(spark, "session-sum"))


def stream_session_half_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-second half-sum sessions over the feed read as a stream, emitted once drained."""
    stream, folder = _feed_stream(spark, data_dir, "session-half-sum")
    found = drained_sessions(stream, folder, HALF_SESSION_GAP_SECONDS, finish=sessions.half)
    return materialize(found, run_folder(spark, "session-half-sum"))


def stream_feed_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a stream with each reading id passed on once."""
    stream, folder = _feed_stream(spark, data_dir, "feed-dedup")
    run_dedup(stream, f"{folder}/sink", f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/sink", schemas.FEED_SCHEMA)


def stream_verdict_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam row that turns its student's verdict, for advisers to act on while marks come in."""
    source = table_path(data_dir, schemas.EXAM_TABLE)
    folder = stream_folder(spark, "verdict-changes", source)
    handler = VerdictChanges(folder)
    drain(file_stream(spark, source, schemas.EXAM_SCHEMA, non_null=("id",)), handler, f"{folder}/checkpoint")
    return read_batches(spark, handler.alerts, VERDICT_OUTPUT)


VERDICT_CHANGES_SQL = """
WITH running AS (
  SELECT id, stdid, sum(score) OVER w AS total, count(score) OVER w AS n
  FROM std_exam WHERE stdid IS NOT NULL
  WINDOW w AS (PARTITION BY stdid ORDER BY id)
), judged AS (
  SELECT id, stdid, CASE WHEN n > 0 THEN trunc(total / n) END::INT AS mean FROM running
), verdicts AS (
  SELECT *, CASE WHEN mean >= 60 THEN 'Pass' WHEN mean < 60 THEN 'Fail' END AS verdict FROM judged
), turns AS (
  SELECT *, lag(verdict) OVER (PARTITION BY stdid ORDER BY id) AS previous FROM verdicts
)
SELECT id, stdid, previous, verdict, mean FROM turns WHERE verdict IS DISTINCT FROM previous
"""
