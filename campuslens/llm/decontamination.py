"""Find benchmark items inside documents by SimHash fingerprints of item-sized windows.

A window is a run of words as long as an item. Windows and items get a 64-bit SimHash of their
five-word shingles. An item and a window of its length are compared when they share a shingle and one of
``RADIUS + 1`` blocks of their fingerprints is equal. The latter holds for every pair within Hamming distance
``RADIUS``, and without a common shingle their similarity is 0. Such pairs are then verified: the weighted
Jaccard similarity of their shingles, weighted by how often each occurs, must reach the threshold.

A window without any shingle of an item has similarity 0 with all of them, so fingerprints are
only made where a document and an item share a shingle, at the place that aligns the two. The
item shingles are broadcast in blocks of at most ``BROADCAST_SHINGLES``, whatever the size of
the benchmark. Documents are read once per block and never shuffled; what moves is one row per
matching window.

An item under five words has no such shingle. It is found wherever a document has the very same words
in a row, so a one-word item is found in every document that uses the word. Such finds are reported, but
``without_leaks`` drops no document for them unless asked to.

Case is ignored. Null and blank texts and items match nothing. Equal items are all reported.
Rows that repeat a document id give one result per item. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.llm.scratch import written
from campuslens.llm.text import SHINGLE_WORDS, let, shingle_hashes, words

RADIUS = 19
BROADCAST_SHINGLES = 1_000_000
BITS = 64


def _block_masks(blocks: int) -> list[int]:
    """Bit masks that cut the fingerprint into ``blocks`` runs of near-equal width."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def simhash(shingles: Column) -> Column:
    """Each bit is the one that most shingle hashes have there, repeated shingles counted again."""
    def bit(b: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda h: F.getbit(h, b) == 1))
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), lambda acc, b: acc.bitwiseOR(bit(b)))


def weighted_jaccard(a: Column, b: Column) -> Column:
    """Similarity of two shingle arrays, each shingle weighted by how often it occurs."""
    def times(array: Column, x: Column) -> Column:
        return F.size(F.filter(array, lambda y: y == x))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x))
    )
    return let(shared, lambda s: s / (F.size(a) + F.size(b) - s))


def _shingled(texts: DataFrame, key: str, count: str) -> DataFrame:
    """The key, the number of words and the shingle hashes of each text."""
    both = let(
        words(F.lower(F.col("text"))),
        lambda t: F.struct(F.size(t).alias(count), shingle_hashes(t).alias("shingles")),
    )
    return texts.select(key, both.alias("both")).select(key, "both.*")


def _by_block(rows: DataFrame, blocks: int) -> DataFrame:
    """Each row once per fingerprint block, with the block's number and bits."""
    parts = [
        F.struct(F.lit(k).alias("block"), F.col("print").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
        for k, mask in enumerate(_block_masks(blocks))
    ]
    return rows.select("*", F.explode(F.array(*parts)).alias("part")).select("*", "part.*").drop("part")


def _short_leaks(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """The first place of each item under ``SHINGLE_WORDS`` words in each document, as ``find_leaks`` gives it."""
    def of_length(tokens: Column, n: int) -> Column:
        return F.transform(
            shingle_hashes(tokens, n), lambda h, i: F.struct(F.lit(n).alias("n_words"), h.alias("shingle"), i.alias("start"))
        )

    def runs(tokens: Column) -> Column:
        return F.concat(*[of_length(tokens, n) for n in lengths])

    places = docs.select("doc_id", F.explode(let(words(F.lower(F.col("text"))), runs)).alias("run")).select("doc_id", "run.*")
    items = items.select("item_id", "n_words", F.col("shingles")[0].alias("shingle"))
    slices = math.ceil(2 * items.count() / BROADCAST_SHINGLES)
    parts = [items.where(F.pmod(F.xxhash64("item_id", "shingle"), F.lit(slices)) == part) for part in range(slices)]
    found = reduce(DataFrame.unionByName, [places.join(F.broadcast(some), ["n_words", "shingle"]) for some in parts])
    return found.groupBy("doc_id", "item_id").agg(F.min("start").alias("start_word"), F.first("n_words").alias("n_words")).select(
        "doc_id", "item_id", F.lit(1.0).alias("similarity"), "start_word", "n_words"
    )


def meeting_pairs(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """window_id and item_id of the pairs of one length that share a shingle and are within the radius.

    ``shared`` are the window's shingles that some item has at the same place. An item meets the windows that its own
    shingles point to, so frequent fingerprint bits bring no strangers together.
    """
    prints = _by_block(windows.select("window_id", "n_words", "print", F.explode("shared").alias("shingle")), radius + 1)
    item_prints = _by_block(items.select("item_id", "n_words", "print", F.explode(F.array_distinct("shingles")).alias("shingle")), radius + 1)
    pairs = prints.alias("w").join(item_prints.alias("i"), ["n_words", "shingle", "block", "bits"])
    near = F.bit_count(F.col("w.print").bitwiseXOR(F.col("i.print"))) <= radius
    return pairs.where(near).select("window_id", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """doc_id, item_id, similarity, start_word and n_words of each item's best window per document."""
    items = _shingled(benchmark, "item_id", "n_words").where("n_words > 0")
    items = written(items.withColumn("print", simhash(F.col("shingles"))), "benchmark-items")
    short = items.where(F.col("n_words") < SHINGLE_WORDS)
    lengths = [r.n_words for r in short.select("n_words").distinct().collect()]
    items = items.where(F.col("n_words") >= SHINGLE_WORDS)
    spots = items.select("n_words", F.posexplode("shingles").alias("item_place", "shingle")).distinct()
    n_spots = spots.count()
    # Slices are cut by hash, so half the bound leaves room for uneven ones.
    slices = 1 if n_spots <= BROADCAST_SHINGLES else 2 * math.ceil(n_spots / BROADCAST_SHINGLES)
    places = _shingled(docs, "doc_id", "doc_words").select("doc_id", "doc_words", "shingles", F.posexplode_outer("shingles").alias("place", "shingle"))

    def windows_of(part: int) -> DataFrame:
        some = spots.where(F.pmod(F.xxhash64("shingle"), F.lit(slices)) == part)
        start = F.greatest(F.least(F.col("place") - F.col("item_place"), F.col("doc_words") - F.col("n_words")), F.lit(0))
        length = F.greatest(F.col("n_words") - (SHINGLE_WORDS - 1), F.lit(1))
        return (
            places.join(F.broadcast(some), "shingle")
            .withColumn("start", start)
            .select("doc_id", "start", "n_words", "shingle", F.slice("shingles", F.col("start") + 1, length).alias("window"))
        )

    windows = reduce(DataFrame.unionByName, [windows_of(part) for part in range(slices)])
    windows = windows.groupBy("doc_id", "start", "n_words", "window").agg(F.collect_set("shingle").alias("shared"))
    windows = windows.withColumn("print", simhash(F.col("window"))).withColumn("window_id", F.monotonically_increasing_id())
    windows = written(windows, "benchmark-windows")
    met = meeting_pairs(windows, items, radius).alias("m")
    scored = (
        windows.alias("w")
        .join(met, "window_id")
        .join(items.alias("i"), F.col("m.item_id").eqNullSafe(F.col("i.item_id")) & (F.col("w.n_words") == F.col("i.n_words")))
        .select("doc_id", "i.item_id", "start", "w.n_words", weighted_jaccard(F.col("window"), F.col("i.shingles")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_words")).alias("best")
    leaks = scored.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("start_word"), "best.n_words"
    )
    return leaks.unionByName(_short_leaks(docs, short, lengths)) if lengths else leaks


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of ``least_words`` or more, as "yes" is no leak.

    Documents without an id can't be named as leaks and stay.
    """
    found = find_leaks(docs, benchmark, similarity).where(F.col("n_words") >= least_words)
    leaks = written(found.select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place of its best match."""
    return find_leaks(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
