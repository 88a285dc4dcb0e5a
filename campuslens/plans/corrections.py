"""Put published running totals and leaders right after readings turn out to be false.

A published feed is stored in ranges of its reading ids, with the sums of every key per range. The sums form a
tree: two neighbouring ranges have one node with the sums of both, and so on. What came before any range
is then the sum of a few nodes, found without reading earlier readings.

A correction starts in the range of the first false reading. It takes the totals before that range from the tree
and the leader from the range before, forms the later rows anew and writes them beside the old ones. Earlier ranges stay
as they are. The tree is corrected by adding what the false readings had added, negated.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens import schemas
from campuslens.operators import running
from campuslens.sources.files import read_feed, table_path
from campuslens.sources.workspace import run_folder
from campuslens.streaming.batches import BatchState, write_batch

HIGHEST_READING = 999
ROWS = "seq long, copy long, name string, total long, leader_id long, leader string, best long"
SUMS = "level int, node int, _k struct<k:string>, _s long, _c long, _f long"


class PublishedFeed:
    """Running totals and leaders of a feed, kept under ``folder``. Runs are numbered from 0, the first one publishes.

    A run that is repeated after a crash gives the same result again.
    """

    def __init__(self, folder: str):
        self.rows, self.sums = f"{folder}/rows", f"{folder}/sums"
        # Where each range starts (null: open), and the last run that wrote it.
        self._ranges = BatchState(f"{folder}/ranges", "range int, start long, run int")

    def publish(self, feed: DataFrame, *, rows_per_range: int = running.DEFAULT_ROWS_PER_BUCKET) -> None:
        ranges = running.plan_buckets(feed, F.col("id"), rows_per_bucket=rows_per_range)
        self._write(self._formed(feed, ranges), 0)
        self._add_sums(feed, ranges, 0, sign=1)
        starts = [(i, start, 0) for i, start in enumerate((None, *ranges.cuts))]
        self._ranges.store(feed.sparkSession.createDataFrame(starts, self._ranges.schema).coalesce(1), 0)

    def table(self, spark: SparkSession, run: int) -> DataFrame:
        """The rows as the runs up to ``run`` left them: ``ROWS`` and their range."""
        return self._read(spark, self._ranges.after(spark, run).collect())

    def correct(self, feed: DataFrame, false: Column, run: int) -> DataFrame:
        """Take the ages of the readings for which ``false`` holds as null; return the rows that change.

        ``feed`` is the feed as the run before left it. Copies of a reading are compared in turn.
        """
        spark = feed.sparkSession
        index = sorted(self._ranges.before(spark, run).collect(), key=lambda r: r.range)
        ranges = running.Buckets(tuple(r.start for r in index[1:]))
        wrong = feed.where(false)
        first = wrong.agg(F.min("id")).first()[0]
        at = len(index) if first is None else bisect.bisect_right(ranges.cuts, first)
        if at < len(index):
            later = feed if at == 0 else feed.where(F.col("id") >= index[at].start)
            later = later.withColumn("age", F.when(~F.coalesce(false, F.lit(False)), F.col("age")))
            self._write(self._formed(later, ranges, self._sums_before(spark, at, run), self._leader_before(spark, index, at)), run)
            self._add_sums(wrong, ranges, run, sign=-1)
        now = [(r.range, r.start, run if r.range >= at else r.run) for r in index]
        self._ranges.store(spark.createDataFrame(now, self._ranges.schema).coalesce(1), run)
        old, new = self._read(spark, index[at:]).alias("old"), self._read(spark, [T.Row(range=i, run=r) for i, _, r in now[at:]]).alias("new")
        pairs = old.join(new, ["range", "seq", "copy"])
        values, sides = ("total", "leader", "best"), {"before": "old", "after": "new"}
        before, after = (F.struct(*[f"{side}.{c}" for c in values]) for side in sides.values())
        both = [F.col(f"{side}.{c}").alias(f"{c}_{when}") for c in values for when, side in sides.items()]
        return pairs.where(~before.eqNullSafe(after)).select("seq", F.col("old.name").alias("name"), *both)

    def _formed(self, feed: DataFrame, ranges: running.Buckets, carried: DataFrame | None = None, held: Column | None = None) -> DataFrame:
        """``ROWS`` and the range of every reading, after the totals ``carried`` and the leader ``held`` of earlier ones."""
        rows = feed.select("id", "name", "age")
        totals = running.collapsed_totals(
            rows, key="name", value="age", order=["id"], bucket=ranges.of(F.col("id")), ranges=ranges.count, carried=carried
        )
        led = running.copy_leaders(totals, key="name", seq="id")
        leader = F.col("_leader") if held is None else F.greatest("_leader", held)
        return led.withColumn("_leader", leader).select(
            F.col("id").alias("seq"), F.col("_pos").alias("copy"), "name", F.col("_total").alias("total"),
            F.col("_leader.id").alias("leader_id"), F.col("_leader.name").alias("leader"), F.col("_leader.age").alias("best"),
            F.col("_bucket").alias("range"),
        )

    def _write(self, rows: DataFrame, run: int) -> None:
        write_batch(rows, self.rows, run, "range")

    def _read(self, spark: SparkSession, index: list[T.Row]) -> DataFrame:
        """The rows of the ranges in ``index``, each as its run wrote them."""
        found = spark.createDataFrame([], f"{ROWS}, range int")
        for run in sorted({r.run for r in index}):
            written = spark.read.schema(f"{ROWS}, range int").parquet(f"{self.rows}/batch={run}")
            # The runs' ranges follow each other, as a correction rewrites all later ones.
            mine = [r.range for r in index if r.run == run]
            found = found.unionByName(written.where(F.col("range").between(min(mine), max(mine))))
        return found

    def _add_sums(self, readings: DataFrame, ranges: running.Buckets, run: int, *, sign: int) -> None:
        """Add the readings to the nodes above their ranges, or take them away. First ids stay, as the rows stay."""
        keyed = readings.select("id", "name", "age", ranges.of(F.col("id")).alias("range"))
        leaves = keyed.groupBy("range", F.struct(F.col("name").alias("k")).alias("_k")).agg(
            (sign * F.sum(F.col("age").cast("bigint"))).alias("_s"), (sign * F.count("age")).alias("_c"), F.min("id").alias("_f")
        )
        levels = F.sequence(F.lit(0), F.lit((ranges.count - 1).bit_length()))
        nodes = leaves.select("*", F.explode(levels).alias("level")).withColumn("node", F.expr("shiftright(range, level)"))
        sums = nodes.groupBy("level", "node", "_k").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.min("_f").alias("_f"))
        # Sorted, so that a read of some nodes skips the others.
        write_batch(sums.repartitionByRange("level", "node").sortWithinPartitions("level", "node"), self.sums, run)

    def _sums_before(self, spark: SparkSession, at: int, run: int) -> DataFrame | None:
        """``key_totals`` of all ranges before ``at``, from one node for each bit of ``at``."""
        wanted = [(level, (at >> level) - 1) for level in range(at.bit_length()) if at >> level & 1]
        if not wanted:
            return None
        stored = spark.read.schema(f"{SUMS}, batch int").parquet(self.sums).where(F.col("batch") < run)
        chosen = F.lit(False)
        for level, node in wanted:
            chosen = chosen | ((F.col("level") == level) & (F.col("node") == node))
        return stored.where(chosen).groupBy("_k").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.min("_f").alias("_f"))

    def _leader_before(self, spark: SparkSession, index: list[T.Row], at: int) -> Column | None:
        """The leader when range ``at`` begins. Every range but the first has readings, and a leader's total never falls."""
        if at == 0:
            return None
        last = self._read(spark, [index[at - 1]]).where("best is not null")
        held = last.agg(F.max(F.struct("best", "leader_id", "leader")).alias("held")).first().held
        return None if held is None else running.held_leader(held.best, held.leader_id, held.leader)


def correct_leader_feed_job(spark: SparkSession, data_dir: str, limit: int = HIGHEST_READING) -> DataFrame:
    """Publish the feed, strike out readings above ``limit``, and return the published rows that change."""
    feed = read_feed(spark, table_path(data_dir, schemas.FEED_TABLE))
    published = PublishedFeed(run_folder(spark, "published-feed"))
    published.publish(feed)
    changes = published.correct(feed, F.col("age") > limit, 1)
    return changes.select(
        "seq", "name", "total_before", "total_after", "leader_before", "leader_after", "best_before", "best_after"
    )


_RUN_SQL = """
  WITH f AS (SELECT id, name, {age} AS age, row_number() OVER (ORDER BY id) AS p FROM test_flink),
  s AS (SELECT *, sum(age) OVER (PARTITION BY name ORDER BY p) AS total FROM f),
  l AS (SELECT *, max(CASE WHEN total IS NOT NULL THEN {{'t': total, 'np': -p}} END) OVER (ORDER BY p) AS lead FROM s)
  SELECT l.p, l.id, l.name, l.total, w.name AS leader, w.total AS best FROM l LEFT JOIN s w ON w.p = -l.lead.np
"""
CORRECT_LEADER_FEED_SQL = f"""
WITH a AS ({_RUN_SQL.format(age="age")}), b AS ({_RUN_SQL.format(age="CASE WHEN age <= 999 THEN age END")})
SELECT a.id AS seq, a.name, a.total::BIGINT AS total_before, b.total::BIGINT AS total_after, a.leader AS leader_before,
       b.leader AS leader_after, a.best::BIGINT AS best_before, b.best::BIGINT AS best_after
FROM a JOIN b USING (p)
WHERE a.total IS DISTINCT FROM b.total OR a.leader IS DISTINCT FROM b.leader OR a.best IS DISTINCT FROM b.best
"""
