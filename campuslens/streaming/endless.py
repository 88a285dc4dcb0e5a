"""Event-time sessions over an endless feed, with a side output for rows that come too late.

The watermark trails the largest event time of earlier batches by a fixed delay. A row behind it
cannot join a session that was emitted already, so it goes to the side output, as does a row without
event time. A session is emitted once the watermark has passed its end.

Each batch runs the range-split batch operator on its own rows and those of the sessions still
open, so a busy key is spread over tasks. No new row can come between the rows of an open session that
lie behind the watermark, so these are folded into one; the state holds little more than the rows
within the delay.

Sessions follow the bounded jobs: rows more than the gap apart start a new session; exactly the
gap apart stay together; a session ends one gap after its last row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens import schemas
from campuslens.operators.sessions import gap_micros, session_rows
from campuslens.plans.feed import SESSION_GAP_SECONDS
from campuslens.sources.files import table_path
from campuslens.sources.workspace import stream_folder
from campuslens.streaming.batches import BatchState, drain, read_batches, write_batch
from campuslens.streaming.sources import file_stream

SESSION = "session"  # a closed session
LATE = "late"  # a row behind the watermark
UNTIMED = "untimed"  # a row without event time
DELAY_SECONDS = 600.0

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
# Rows of sessions: ``ts`` is the last event time folded into the row, ``start`` the first.
OPEN_ROWS = "name string, ts timestamp, start long, id long, total long, counted long, closed boolean"


class EndlessSessions:
    """``foreachBatch`` handler that emits closed sessions and sets late rows aside."""

    def __init__(self, folder: str, gap_seconds: float = SESSION_GAP_SECONDS, delay_seconds: float = DELAY_SECONDS):
        self.gap_seconds = gap_seconds
        self.delay = gap_micros(delay_seconds)
        self.sink = f"{folder}/sink"
        self.rows = BatchState(f"{folder}/open", OPEN_ROWS)
        self.high = BatchState(f"{folder}/high", "high long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        gap = gap_micros(self.gap_seconds)
        earlier = self.high.before(spark, batch_id)
        before = earlier.first().high if earlier is not None else None
        newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        high = max((h for h in (before, newest) if h is not None), default=None)
        time = F.unix_micros("ts")
        late = F.lit(False) if before is None else F.coalesce(time < before - self.delay, F.lit(False))

        pending = batch.where(F.col("ts").isNotNull() & ~late).select(
            "name",
            "ts",
            time.alias("start"),
            "id",
            F.coalesce(F.col("age").cast("bigint"), F.lit(0)).alias("total"),
            F.col("age").isNotNull().cast("bigint").alias("counted"),
        )
        if batch_id:
            kept = self.rows.before(spark, batch_id).where("not closed").drop("closed")
            pending = pending.unionByName(kept)
        rows = session_rows(pending, gap_seconds=self.gap_seconds, tie_break=("id", "start", "total", "counted"))
        watermark = F.lit(None if high is None else high - self.delay).cast("bigint")
        folded = rows.groupBy("_k", "_start", F.when(F.col("_t") >= watermark, F.col("_t")).alias("_at")).agg(
            F.max("ts").alias("ts"),
            F.min("start").alias("start"),
            F.min("id").alias("id"),
            F.sum(F.col("total") * F.col("_copies")).alias("total"),
            F.sum(F.col("counted") * F.col("_copies")).alias("counted"),
        )
        # The last row of a session behind the watermark by more than the gap is its only one left.
        closed = F.coalesce(F.unix_micros("ts") + gap < watermark, F.lit(False))
        state = folded.select(F.col("_k.k").alias("name"), "ts", "start", "id", "total", "counted", closed.alias("closed"))
        self.rows.store(state, batch_id)

        done = self.rows.after(spark, batch_id).where("closed").select(
            F.lit(SESSION).alias("kind"),
            "id",
            "name",
            F.when(F.col("counted") > 0, F.col("total")).alias("age"),
            F.timestamp_micros("start").alias("session_start"),
            F.timestamp_micros(F.unix_micros("ts") + gap).alias("session_end"),
            F.lit(None).cast("timestamp").alias("ts"),
        )
        aside = batch.where(F.col("ts").isNull() | late).select(
            F.when(F.col("ts").isNull(), UNTIMED).otherwise(LATE).alias("kind"),
            "id",
            "name",
            F.col("age").cast("bigint").alias("age"),
            F.lit(None).cast("timestamp").alias("session_start"),
            F.lit(None).cast("timestamp").alias("session_end"),
            "ts",
        )
        write_batch(done.unionByName(aside), self.sink, batch_id)
        self.high.store(spark.createDataFrame([(high,)], "high long").coalesce(1), batch_id)


def stream_session_sum_endless_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the feed as an endless stream with a 10-minute watermark delay: closed
    sessions and set-aside rows. Sessions that the watermark has not passed stay open for the
    next run."""
    source = table_path(data_dir, schemas.FEED_TABLE)
    folder = stream_folder(spark, "endless-sessions", source)
    handler = EndlessSessions(folder)
    drain(file_stream(spark, source, schemas.FEED_SCHEMA), handler, f"{folder}/checkpoint")
    return read_batches(spark, handler.sink, OUTPUT_SCHEMA)
