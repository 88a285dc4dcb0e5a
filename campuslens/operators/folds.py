"""User reduces and aggregates per key.

Declarative forms come first: ``keep_best_by_key`` expresses "keep one of two records by a
preference" as a ``max`` over a struct, which Spark folds partially in every task.

For functions written in Python, ``reduce_by_key`` and ``aggregate_by_key`` run as a tree:
each task folds its own rows per key, the partial results are shuffled by key, and a second
step merges them. A key therefore meets at most one partial per map task in the final step, however
many rows it has. Both steps get their rows sorted by key and pass a key on as soon as
the next one begins, so a worker holds one key and one batch, never all keys of its task. Rows
pass through Arrow with their own types, so large integers next to nulls stay exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
import pickle
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens._shipping import ship_by_value

ship_by_value(__name__)


def keep_best_by_key(df: DataFrame, key: str, prefer: list[Column], columns: list[str]) -> DataFrame:
    """Per ``key``, the row that is largest under ``prefer`` (compared left to right).

    Rows where the first preference is null are never kept. For "larger reading, earlier row
    on ties" pass ``[col('age'), -col('id')]``.
    """
    best = F.max(F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(prefer)], *[F.col(c) for c in columns]))
    g = df.where(prefer[0].isNotNull()).groupBy(F.col(key).alias("_key")).agg(best.alias("_best"))
    return g.select(*[F.col("_best").getField(c).alias(c) for c in columns])


# Integer columns that hold nulls would otherwise reach pandas as floating point.
EXACT_INTEGERS = {
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
}


def _key_value(v: Any) -> Any:
    return None if pd.isna(v) else v


def _lower(a: Any, b: Any) -> Any:
    return b if a is None else a if b is None else min(a, b)


def reduce_by_key(
    df: DataFrame,
    key: str,
    fn: Callable[[dict, dict], dict],
    *,
    order: str = "id",
    commutative: bool = False,
) -> DataFrame:
    """Fold each key's rows pairwise with ``fn(earlier, later) -> row`` in ``order``.

    ``fn`` must be associative. Unless it is also commutative, rows are range-partitioned by
    ``order`` first so that each task holds a contiguous stretch and partials merge in order.
    The output has ``df``'s schema, one row per key.
    """
    # Each partial carries the smallest order value of the rows it folded, so the merge can
    # put partials in input order whatever ``fn`` returns in the order column.
    partial_schema = T.StructType([*df.schema.fields, T.StructField("_seg", df.schema[order].dataType, True)])
    src = df if commutative else df.repartitionByRange(order)

    def fold(batches, step, schema_of):
        """One row per run of equal keys, folded by ``step(folded or None, row)``."""
        key_now, folded, schema = None, None, None
        for batch in batches:
            schema, done = schema_of(batch.schema), []
            for row in batch.to_pylist():
                if folded is not None and row[key] != key_now:
                    done.append(folded)
                    folded = None
                key_now = row[key]
                folded = step(folded, row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if folded is not None:
            yield pa.RecordBatch.from_pylist([folded], schema)

    def partial(batches):
        def step(folded, row):
            if folded is None:
                return {**row, "_seg": row[order]}
            start = folded.pop("_seg")
            return {**fn(folded, row), "_seg": start}

        return fold(batches, step, lambda schema: schema.append(pa.field("_seg", schema.field(order).type)))

    def final(batches):
        def step(folded, row):
            del row["_seg"]
            return row if folded is None else fn(folded, row)

        return fold(batches, step, lambda schema: schema.remove(schema.get_field_index("_seg")))

    partials = src.sortWithinPartitions(key, order).mapInArrow(partial, partial_schema)
    # At most one partial per map task and key reaches the second step, in input order, nulls first.
    return partials.repartition(key).sortWithinPartitions(key, "_seg").mapInArrow(final, df.schema)


@dataclass(frozen=True)
class KeyedAggregate:
    """An aggregate given by a start value, an add step, a merge and a finish.

    ``add`` is either the name of a pandas grouped reduction (``"sum"``, ``"min"``, ``"max"``,
    ``"count"``...), applied to a whole batch at once and merged into the running accumulator
    with ``merge``, or a callable ``add(acc, values)`` that receives one key's values from one
    batch as a pandas Series.
    """

    zero: Callable[[], Any]
    add: str | Callable[[Any, pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: T.DataType = T.LongType()


def aggregate_by_key(df: DataFrame, key: str, value: str, agg: KeyedAggregate, *, first_of: str = "id") -> DataFrame:
    """Per ``key``: the smallest ``first_of``, the key and the finished aggregate.

    Each task builds one accumulator per key it holds; the accumulators are shuffled by key
    and merged per partition. A key meets at most one accumulator per map task in the merge,
    and the order of merging does not matter when ``merge`` is associative and commutative.
    """
    key_type = df.schema[key].dataType
    partial_schema = T.StructType([T.StructField(key, key_type, True), T.StructField("_acc", T.BinaryType(), True)])
    out_schema = T.StructType(
        [
            T.StructField(first_of, df.schema[first_of].dataType, True),
            T.StructField(key, key_type, True),
            T.StructField(value, agg.result_type, True),
        ]
    )

    def partial(batches):
        held = None  # (key, first, accumulator) of the key that may go on in the next batch

        def packed(groups, key_type):
            keys = pa.array([g[0] for g in groups], key_type)
            return pa.RecordBatch.from_arrays([keys, pa.array(map(pickle.dumps, groups), pa.binary())], names=[key, "_acc"])

        for batch in batches:
            if not batch.num_rows:
                continue
            grouped = batch.to_pandas(types_mapper=EXACT_INTEGERS.get).groupby(key, dropna=False, sort=False)
            firsts = grouped[first_of].min()
            parts = grouped[value].agg(agg.add) if isinstance(agg.add, str) else (part[value] for _, part in grouped)
            done = []
            for (k, lo), part in zip(firsts.items(), parts):
                k, lo = _key_value(k), _key_value(lo)
                if held is not None and held[0] == k:
                    lo, acc = _lower(held[1], lo), held[2]
                else:
                    done += [] if held is None else [held]
                    acc = agg.zero()
                held = (k, lo, agg.merge(acc, part) if isinstance(agg.add, str) else agg.add(acc, part))
            if done:
                yield packed(done, batch.schema.field(key).type)
            last_type = batch.schema.field(key).type
        if held is not None:
            yield packed([held], last_type)

    def final(batches):
        def table(groups):
            columns = zip((first_of, key, value), zip(*[(lo, k, agg.finish(acc)) for k, lo, acc in groups]))
            return pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in columns})

        held = None
        for pdf in batches:
            done = []
            for k, lo, acc in map(pickle.loads, pdf["_acc"]):
                if held is not None and held[0] == k:
                    held = (k, _lower(held[1], lo), agg.merge(held[2], acc))
                else:
                    done += [] if held is None else [held]
                    held = (k, lo, acc)
            if done:
                yield table(done)
        if held is not None:
            yield table([held])

    partials = df.select(key, value, first_of).sortWithinPartitions(key).mapInArrow(partial, partial_schema)
    return partials.repartition(key).sortWithinPartitions(key).mapInPandas(final, out_schema)


def _truncate_half(total: int) -> int:
    quotient = abs(total) // 2
    return quotient if total >= 0 else -quotient


# The sum of readings halved: start at 0, add non-null values, merge by adding, finish by
# dividing by 2 truncated toward zero. A group of only nulls gives 0.
HALVED_SUM = KeyedAggregate(
    zero=lambda: 0,
    add="sum",
    merge=lambda a, b: int(a) + int(b),
    finish=_truncate_half,
)
