"""Mix sources to target weights by pivotal rounding of copy probabilities.

A source's target divided by its size is the number of copies each of its documents should
have, such as 1.4: one copy for sure and a second with probability 0.4. Rounding each document
on its own would miss the target by chance. Here documents meet in pairs and one passes
probability to the other, counted in words, until one of the two has probability 0 or 1. The
direction is drawn so that each document's own chance stays as it was. The sum of words never
changes, so a source misses its target by at most one document.

The pairs form a reduction tree: groups of about ``GROUP`` documents of a source each leave one
undecided document, and these meet again in groups, until one per source is left. A source with
most of the documents is spread over its groups like any other.

Draws are hashes of the document ids, so a rerun takes the same documents. Documents without
words are taken 0 times. Null is a source of its own. Rows that repeat an id are drawn
separately. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.scratch import written
from campuslens.llm.text import let, word_count

GROUP = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """source, documents, source_size and target, one row per source.

    The sources, by code point with null last, take the weights in turn and share the total
    size by them. No target passes ``most`` times its source's size; what is cut off goes to the
    others by weight. The shares are then a common level times the weight, so the level is found
    by one running sum over the sources in the order in which they reach their limit: it is the
    largest of the levels that leave the next source below its limit.
    """
    by_source = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int"))
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    return (
        by_source.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_level"), F.col("level"))).over(everything))
        .select(
            "source", "documents", "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def _draw(seed: int, *ids: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the ids alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *ids), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """One pair: ``state.open`` and the next document exchange mass until one is decided."""
    mine = state["open"]
    up = F.least(mine["size"] - mine["mass"], other["mass"])
    down = F.least(mine["mass"], other["size"] - other["mass"])

    def settle(x: Column) -> Column:
        rises = _draw(seed, mine["doc_id"], other["doc_id"]) * (x["up"] + x["down"]) < x["down"]
        moved = F.when(rises, x["up"]).otherwise(-x["down"])
        own_ends = F.when(rises, x["up"] >= mine["size"] - mine["mass"]).otherwise(x["down"] >= mine["mass"])
        decided = F.when(own_ends, mine).otherwise(other)
        taken = F.when(own_ends, rises).otherwise(~rises)
        left = F.when(own_ends, other.withField("mass", other["mass"] - moved)).otherwise(
            mine.withField("mass", mine["mass"] + moved)
        )
        done = F.struct(decided.alias("doc"), taken.cast("int").alias("extra"))
        return F.struct(left.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    return let(F.struct(up.alias("up"), down.alias("down")), settle)


def _round(docs: DataFrame, level: int, seed: int) -> DataFrame:
    """Decide all but one document of each group; ``extra`` is null for the one left open."""
    groups = F.ceil(F.col("doc.documents") / F.lit(float(GROUP) ** (level + 1)))
    group = F.pmod(F.xxhash64(F.lit(seed + level), "doc.doc_id"), groups)
    members = docs.groupBy(F.col("doc.source").alias("source"), group.alias("group")).agg(
        F.sort_array(F.collect_list("doc")).alias("docs")
    )
    kind = docs.schema["doc"].dataType.simpleString()
    start = F.struct(F.col("docs")[0].alias("open"), F.array().cast(f"array<struct<doc:{kind},extra:int>>").alias("done"))
    folded = F.aggregate(
        F.slice("docs", F.lit(2), F.greatest(F.size("docs") - 1, F.lit(0))), start, lambda s, d: _meet(s, d, seed + level)
    )
    def all_rows(state: Column) -> Column:
        undecided = F.struct(state["open"].alias("doc"), F.lit(None).cast("int").alias("extra"))
        return F.concat(state["done"], F.array(undecided))

    rows = members.select(let(folded, all_rows).alias("rows"))
    return rows.select(F.explode("rows").alias("row")).select("row.doc", "row.extra")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """doc_id, source, size, source_size, target and copies, one row per document."""
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = written(source_targets(sizes, weights, most), "mix-targets")
    largest = targets.agg(F.max("documents")).first()[0] or 1
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        sizes.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "documents", "source_size", "target", F.least(rate, F.lit(float(most))).alias("rate"))
        .withColumn("whole", F.floor("rate"))
        .withColumn("mass", (F.col("rate") - F.col("whole")) * F.col("size"))
    )
    doc = F.struct("doc_id", "source", "size", "documents", "source_size", "target", "whole", "mass")
    rounds = max(1, math.ceil(math.log(largest, GROUP)))
    parts, current = [], planned.select(doc.alias("doc"))
    for level in range(rounds):
        current = written(_round(current, level, seed), f"mix-round-{level}")
        parts.append(current.where("extra is not null"))
        current = current.where("extra is null").select("doc")
    # One document per source is left; it is rounded by its own draw.
    last = _draw(seed, F.col("doc.doc_id")) * F.col("doc.size") < F.col("doc.mass")
    decided = current.select("doc", last.cast("int").alias("extra"))
    for part in parts:
        decided = decided.unionByName(part)
    return decided.select("doc.*", "extra").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0).cast("long").alias("copies"),
    )


def with_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents, each repeated as often as ``mix`` takes it.

    Rows that share an id, or have none, are all repeated as often as the most taken of them.
    """
    copies = mix.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    joined = docs.alias("d").join(copies.alias("m").hint("merge"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
    return joined.select("d.*", F.explode(F.sequence(F.lit(1), F.col("m.copies").cast("int")))).select(
        *[F.col(f"d.`{c}`") for c in docs.columns]
    )


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """How many words of every document the mixture of its source takes."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
