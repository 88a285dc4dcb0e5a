"""Running totals per key and running leaders across keys, without single-task windows.

A running total is a cumulative window ordered by arrival. Written naively it is
``sum(v) over (partition by key order by id)``; a key holding a third of all rows would then
sit in one task, and a running leader over all keys would put every row in one task.

Both are computed in two levels instead:

1. The order column is cut into ranges ("buckets") that hold about equally many rows, however
   unevenly its values are spread.
2. A small table per (bucket, key) holds each range's sum, count and first row. A window
   over that table, partitioned by key and ordered by bucket, gives the total carried into
   each range from earlier ones. Only this summary, never the rows, is grouped by key alone.
3. The carried totals enter the rows as one marker row per (bucket, key) that sorts ahead of
   the range's own rows. The rows and the markers are shuffled once, by bucket, and a
   cumulative window within (bucket, key) then yields the exact running total: no join of
   the large side is needed.
4. For the leader, the best total of each bucket is reduced to one row per bucket, the
   running best over buckets is taken on that table (at most ``n_buckets`` rows, a bound fixed
   before the job runs, so it may be broadcast), and the within-bucket running best is
   combined with it. The data stays partitioned by bucket from step 3 on.

Repeated deliveries of one reading are identical rows. Right after the shuffle of step 3
they collapse into one row with a copy count (the grouping is satisfied by the shuffle, so it
adds no exchange), the windows run on the collapsed rows with copy weights, and each row is
then expanded into its copies in bounded chunks. Along a row's copies the total moves one
way, so each copy's total and leader follow from the row's state before its first copy; a
reading delivered millions of times is never sorted or windowed once per copy.

A stream runs the same steps on every micro-batch: ``carried`` brings in the totals that its keys
had before the batch, and ``key_totals`` gives the totals to carry on.

Every range is a task of its own. Rows are small once compressed, so Spark would otherwise merge millions of
them into one task, which then needs more memory the larger the feed is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.functions.arithmetic import truncated_div

DEFAULT_ROWS_PER_BUCKET = 1 << 18


@dataclass(frozen=True)
class Buckets:
    """Ranges of an integer order value: range ``i`` starts at ``cuts[i - 1]``, the first is open."""

    cuts: tuple[int, ...] = ()

    @classmethod
    def even(cls, low: int, width: int, count: int) -> Buckets:
        """``count`` ranges of ``width`` each, starting at ``low``."""
        return cls(tuple(low + i * width for i in range(1, count)))

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def of(self, value: Column) -> Column:
        """The number of the range that holds ``value``, from 0; a null is in the first range."""
        if not self.cuts:
            return F.lit(0)
        # A binary search: each step is added when the cut it leads to is not above the value.
        cuts = _numbers(self.cuts, "bigint")
        steps = [1 << i for i in reversed(range(len(self.cuts).bit_length()))]

        def advance(at: Column, step: Column) -> Column:
            return F.when(F.get(cuts, at + step - 1) <= value, at + step).otherwise(at)

        return F.aggregate(_numbers(steps, "int"), F.lit(0), advance)


def _numbers(values, kind: str) -> Column:
    """An array constant; one text constant stays small in the plan, however long the list."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def plan_buckets(
    df: DataFrame,
    value: Column,
    *,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
) -> Buckets:
    """Choose ranges so that each holds about ``rows_per_bucket`` rows.

    The cuts are approximate quantiles of the order column, so a few far-off values do not draw
    all other rows into one range. Only rows that share one value always stay together. At least
    ``min_buckets`` ranges are used (default: the default parallelism), so small inputs still
    spread over all cores.
    """
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    target = max(1, min_buckets, math.ceil(df.count() / max(1, rows_per_bucket)))
    if target == 1:
        return Buckets()
    shares = _numbers([i / target for i in range(1, target)], "double")
    # A quantile is off by at most n / accuracy rows, an eighth of a range.
    cuts = df.agg(F.percentile_approx(value, shares, max(10_000, 8 * target))).first()[0]
    return Buckets(tuple(sorted(set(cuts or ()))))


def _key_struct(key: str) -> Column:
    # A struct is never null and compares null fields as equal, so a null key is one group in
    # joins as well as in grouping.
    return F.struct(F.col(key).alias("k"))


COPY_CHUNK = 1 << 20  # copies generated per array when a collapsed row is expanded


def collapsed_totals(
    df: DataFrame,
    *,
    key: str,
    value: str,
    order: list[str],
    bucket: Column,
    ranges: int | None = None,
    first_of: str = "id",
    carried: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct input row, with the running state before its first copy.

    Identical rows (repeated deliveries) are collapsed into one row with ``_copies`` right
    after the shuffle by bucket; that grouping is satisfied by the shuffle and adds no
    exchange, and a reading delivered very often is sorted and windowed once. Columns added:
    ``_bucket``, ``_copies``, ``_v`` (value as bigint), ``_n`` (1 when the value is not null),
    ``_nb`` and ``_vb`` (count and sum of non-null values of the key before this row's first
    copy) and ``_first`` (``first_of`` of the key's first row in ``order``). ``bucket`` must
    not decrease along ``order``. The result is partitioned by ``_bucket``, one task per bucket when
    their number is given as ``ranges``. ``carried``
    holds the ``key_totals`` of rows that came before all of ``df``; it needs ``order`` to be
    ``first_of`` alone.
    """
    order_cols = [F.col(c) for c in order]
    rows = df.select(
        "*",
        bucket.alias("_bucket"),
        _key_struct(key).alias("_k"),
        F.lit(False).alias("_marker"),
        F.col(value).cast("bigint").alias("_v"),
        F.when(F.col(value).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("_n"),
    )
    # When the order is the carried column itself, the key's first row is a plain numeric
    # minimum, which keeps the aggregate hash-based; otherwise compare (order..., value) structs.
    simple_first = order == [first_of]
    first_agg = F.min(first_of) if simple_first else F.min(F.struct(*order_cols, F.col(first_of).alias("_fv")))
    part = rows.groupBy("_bucket", "_k").agg(
        F.sum("_v").alias("_s"),
        F.sum("_n").alias("_c"),
        first_agg.alias("_f"),
    )
    if carried is not None:
        # What came before counts as one more range ahead of the first.
        part = part.unionByName(carried.select(F.lit(-1).alias("_bucket"), "_k", "_s", "_c", "_f"))
    if ranges is not None:
        part = part.repartition(ranges, "_k")
    by_key = Window.partitionBy("_k").orderBy("_bucket")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    key_first = F.min("_f").over(Window.partitionBy("_k"))
    markers = part.select(
        "_bucket",
        "_k",
        F.lit(True).alias("_marker"),
        F.sum("_s").over(earlier).alias("_v"),
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).cast("bigint").alias("_n"),
        (key_first if simple_first else key_first.getField("_fv")).alias("_first"),
    ).where(F.col("_bucket") >= 0)
    both = rows.unionByName(markers, allowMissingColumns=True)
    both = both.repartition("_bucket") if ranges is None else both.repartitionById(ranges, "_bucket")
    # Markers are unique per (bucket, key); only identical input rows collapse.
    both = both.groupBy(*both.columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy("_bucket", "_k").orderBy(F.col("_marker").desc(), *order_cols, "_v")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = both.select(
        "*",
        F.sum(F.col("_n") * F.col("_copies")).over(upto).alias("_tn"),
        F.sum(F.col("_v") * F.col("_copies")).over(upto).alias("_tv"),
        F.first("_first", ignorenulls=True).over(upto).alias("_first_id"),
    ).where(~F.col("_marker"))
    return out.select(
        *df.columns,
        "_bucket",
        "_copies",
        "_v",
        "_n",
        (F.col("_tn") - F.col("_n") * F.col("_copies")).alias("_nb"),
        (F.coalesce(F.col("_tv"), F.lit(0)) - F.coalesce(F.col("_v") * F.col("_copies"), F.lit(0))).alias("_vb"),
        F.col("_first_id").alias("_first"),
    )


def key_totals(df: DataFrame, *, key: str, value: str, first_of: str = "id", carried: DataFrame | None = None) -> DataFrame:
    """Per key (``_k``): the sum ``_s`` and count ``_c`` of its values and its smallest ``first_of``.

    ``carried`` is an earlier result of this function, to which the rows are added.
    """
    rows = df.select(
        _key_struct(key).alias("_k"),
        F.col(value).cast("bigint").alias("_s"),
        F.col(value).isNotNull().cast("bigint").alias("_c"),
        F.col(first_of).alias("_f"),
    )
    if carried is not None:
        rows = rows.unionByName(carried)
    return rows.groupBy("_k").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.min("_f").alias("_f"))


def _copy_numbers() -> Column:
    """Explode target for 1.._copies, generated in chunks so no array holds a huge group."""
    return F.explode(
        F.sequence(
            F.col("_chunk") * F.lit(COPY_CHUNK) + 1,
            F.least(F.col("_copies"), (F.col("_chunk") + 1) * F.lit(COPY_CHUNK)),
        )
    )


def expand_copies(collapsed: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, numbering the copies 1.. in ``_pos``."""
    chunks = collapsed.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), truncated_div(F.col("_copies") - 1, F.lit(COPY_CHUNK)))).alias("_chunk")
    )
    return chunks.select("*", _copy_numbers().alias("_pos")).drop("_chunk")


def total_at(copy: Column) -> Column:
    """Running total after the ``copy``-th copy of a collapsed row (null while none is set)."""
    n = F.col("_nb") + F.col("_n") * copy
    v = F.col("_vb") + F.coalesce(F.col("_v"), F.lit(0)) * copy
    return F.when(n > 0, v)


def running_totals(
    df: DataFrame,
    *,
    key: str,
    value: str,
    order: list[str],
    bucket: Column,
    ranges: int | None = None,
    first_of: str = "id",
) -> DataFrame:
    """Add ``_total``, ``_first``, ``_pos`` and ``_bucket`` to every row of ``df``.

    ``_total`` is the sum of non-null ``value`` over the key's rows up to and including this
    one in ``order`` (null while none is non-null); ``_first`` is ``first_of`` of the key's
    first row in ``order``; ``_pos`` numbers copies of one row, which are taken one after the
    other. ``bucket`` must not decrease along ``order``; ``ranges`` is the number of buckets.
    """
    collapsed = collapsed_totals(df, key=key, value=value, order=order, bucket=bucket, ranges=ranges, first_of=first_of)
    expanded = expand_copies(collapsed)
    return expanded.select(*df.columns, "_bucket", total_at(F.col("_pos")).alias("_total"), "_first", "_pos")


def copy_leaders(collapsed: DataFrame, *, key: str, seq: str) -> DataFrame:
    """Per-copy rows of ``collapsed_totals`` output with ``_total`` and ``_leader``.

    The leader after a row is the row with the largest total so far; on equal totals the
    earlier row wins, and a leader stays until another row beats its peak. Leaders are found
    on the collapsed rows: along a row's copies the total moves one way, so the best of its
    first copies is the latest copy when the value is positive and the first copy otherwise.
    """

    def cand(total: Column) -> Column:
        return F.when(
            total.isNotNull(),
            F.struct(
                total.alias("age"),
                (-F.col(seq)).alias("_negseq"),
                F.col("_first").alias("id"),
                F.col(key).alias("name"),
            ),
        )

    rising = F.col("_v") > 0
    best_of_row = F.when(rising, total_at(F.col("_copies"))).otherwise(total_at(F.lit(1)))
    per_bucket = collapsed.groupBy("_bucket").agg(F.max(cand(best_of_row)).alias("_bm"))
    carried = per_bucket.select(
        F.col("_bucket").alias("_cb"),
        F.max("_bm").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = collapsed.join(F.broadcast(carried), collapsed["_bucket"] == carried["_cb"], "left")
    before = F.max(cand(best_of_row)).over(
        Window.partitionBy("_bucket").orderBy(seq, "_v").rowsBetween(Window.unboundedPreceding, -1)
    )
    ahead = joined.select(*collapsed.columns, F.greatest(F.col("_carry"), before).alias("_lead_before"))
    expanded = expand_copies(ahead)
    total = total_at(F.col("_pos"))
    best_so_far = F.when(rising, total).otherwise(total_at(F.lit(1)))
    return expanded.select(
        *[c for c in collapsed.columns],
        "_pos",
        total.alias("_total"),
        F.greatest(F.col("_lead_before"), cand(best_so_far)).alias("_leader"),
    )


def held_leader(total: int, first_id: int, name: str | None) -> Column:
    """The leader of earlier rows as ``copy_leaders`` ranks it; it wins every tie."""
    return F.struct(
        F.lit(total).cast("bigint").alias("age"),
        F.lit((1 << 63) - 1).alias("_negseq"),
        F.lit(first_id).cast("bigint").alias("id"),
        F.lit(name).cast("string").alias("name"),
    )


def running_max_before(
    df: DataFrame, *, value: str, order: str, buckets: Buckets
) -> DataFrame:
    """Distinct rows with ``_copies`` and ``_high``: the largest non-null ``value`` among rows
    with a strictly smaller ``order``.

    Rows sharing an ``order`` value do not see each other. Same two-level scheme as the
    leader: per-bucket maxima (a table of at most ``buckets.count`` rows) carry into a range
    frame within each bucket.
    """
    bucket = buckets.of(F.col(order))
    # The per-bucket maxima fold inside each scan task, so only one row per bucket and task
    # crosses the network; the rows themselves are shuffled once, by bucket.
    per_bucket = df.groupBy(bucket.alias("_bucket")).agg(F.max(value).alias("_bm"))
    rows = df.select("*", bucket.alias("_bucket")).repartitionById(buckets.count, "_bucket")
    # Identical rows collapse after the shuffle (no extra exchange) and are windowed once.
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    carried = per_bucket.select(
        F.col("_bucket").alias("_cb"),
        F.max("_bm").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = rows.join(F.broadcast(carried), rows["_bucket"] == carried["_cb"], "left")
    within = F.max(value).over(Window.partitionBy("_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -1))
    return joined.select(*df.columns, "_copies", F.greatest(F.col("_carry"), within).alias("_high"))
