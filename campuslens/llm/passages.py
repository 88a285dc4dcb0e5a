"""Remove passages that occur more than once in a corpus, found by super-k-mer partitioning.

A window is a run of ``window`` words. Its minimiser is the five-word run inside it with the smallest
hash. Equal windows have equal minimisers, so only windows that share one need to meet:

1. Every text's minimisers are counted. One that occurs once belongs to no repeated window, and
   its part of the text does not travel.
2. Consecutive windows with one minimiser are a stretch of text. It travels as one packed string to
   the bucket of its minimiser, where sorting the windows of all strings counts them.
3. A minimiser with stretches of over ``HOT`` times the usual length in all, as in a passage that many
   documents share or a text that repeats one line without end, would fill a bucket. Its windows travel as digests instead and are counted by an aggregation, which
   folds copies in each task before they move.
4. Every word covered by a window found twice or more, in any documents or in one, is removed.

Windows are told apart by 128-bit digests of their words. Null and blank texts have no words. A text
shorter than a window stays whole. Repeated rows count as copies of each other; ids are taken to
name one text. Rows without an id stay whole and are compared with none. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens._shipping import ship_by_value
from campuslens.llm.scratch import written
from campuslens.llm.text import Tokenizer, Words, mix, run_hashes

ship_by_value(__name__)

WINDOW = 35
MINIMISER_WORDS = 5
HOT = 20_000
# Stretches that share a bucket, about 15 MB of text.
BUCKET_STRETCHES = 40_000
_PLACE = np.uint64((1 << 24) - 1)


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive keys, by doubling spans."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def stretches(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, end window, minimiser) of each run of windows with one minimiser."""
    none = np.zeros(0, dtype=np.int64)
    if len(found.hashes) < window:
        return none, none, none, none.astype(np.uint64)
    parts = run_hashes(found.hashes, MINIMISER_WORDS)
    # The place in the low bits tells which run a key came from; the text's order breaks ties. These bits come
    # round again in long texts, but not within a window.
    keys = (parts & ~_PLACE) | (np.arange(len(parts), dtype=np.uint64) & _PLACE)
    least = _sliding_least(keys, window - MINIMISER_WORDS + 1)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    at = np.flatnonzero(text[: len(least)] == text[window - 1 :])
    minimiser = parts[at + ((least[at] - at.astype(np.uint64)) & _PLACE).astype(np.int64)]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (minimiser[1:] != minimiser[:-1]) | (text[at[1:]] != text[at[:-1]])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(at))
    return text[at[starts]], at[starts], at[ends - 1] + 1 if len(at) else none, minimiser[starts]


def _occurrences(docs: DataFrame, kind: str, window: int) -> DataFrame:
    """doc_id, minimiser, whether it may occur again there, and the size, per stretch of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer()
        for batch in batches:
            for start, _, found, _ in tokenizer.chunks(batch.column(1)):
                text, low, high, minimiser = stretches(found, window)
                # A longer run than one place can serve has the minimiser at two places or more, and
                # so may a shorter one that repeats within itself.
                parts = run_hashes(found.hashes, MINIMISER_WORDS)
                spots, of = np.sort(parts), minimiser
                times = np.searchsorted(spots, of, side="right") - np.searchsorted(spots, of, side="left")
                # 1 for a usual stretch, which is under two windows long.
                size = 1 + (high - low) // (2 * window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + start)), pa.array(minimiser.view(np.int64)), pa.array(times > 1), pa.array(size)],
                    ["doc_id", "minimiser", "again", "size"],
                )

    return docs.mapInArrow(find, f"doc_id {kind}, minimiser long, again boolean, size long")


def _packed(texts: DataFrame, kind: str, window: int, buckets: int) -> DataFrame:
    """Stretches with a repeated minimiser: packed for a bucket, or as window digests if it is hot."""
    schema = f"bucket int, doc_id {kind}, place long, packed string, one long, two long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer()
        for batch in batches:
            batch = batch.filter(batch.column("wanted").is_valid())
            ids = batch.column("doc_id")
            for start, end, found, _ in tokenizer.chunks(batch.column("text")):
                text, low, high, minimiser = stretches(found, window)
                wanted = batch.column("wanted").slice(start, end - start)
                owner = np.repeat(np.arange(end - start), np.asarray(wanted.value_lengths()))
                listed, hot = (np.asarray(wanted.flatten().field(k)) for k in range(2))
                # Look (text, minimiser) up in the lists of all texts of the chunk.
                key = mix(listed.view(np.uint64)) + owner.astype(np.uint64)
                order = np.argsort(key)
                sought = mix(minimiser) + text.astype(np.uint64)
                at = np.minimum(np.searchsorted(key[order], sought), max(len(key) - 1, 0))
                hit = key[order][at] == sought if len(key) else np.zeros(len(text), dtype=bool)
                is_hot = hit & hot[order][at] if len(key) else hit
                cold = np.flatnonzero(hit & ~is_hot)
                packed = [
                    found.data[a:b] for a, b in zip(found.starts[low[cold]], found.ends[high[cold] + window - 2])
                ]
                nothing = pa.nulls(len(cold), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((minimiser[cold] % np.uint64(buckets)).astype(np.int32)), ids.take(pa.array(text[cold] + start)),
                        pa.array(low[cold] - found.first[text[cold]]), pa.array(packed, pa.binary()).cast(pa.string()), nothing, nothing,
                    ],
                    names=["bucket", "doc_id", "place", "packed", "one", "two"],
                )
                hot_at = np.flatnonzero(is_hot)
                if len(hot_at):
                    n = high[hot_at] - low[hot_at]
                    windows = np.arange(n.sum()) + np.repeat(low[hot_at] - (np.cumsum(n) - n), n)
                    of = np.repeat(text[hot_at], n)
                    one, two = _digests(found.hashes, window)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.nulls(len(of), pa.int32()), ids.take(pa.array(of + start)), pa.array(windows - found.first[of]),
                            pa.nulls(len(of), pa.string()), pa.array(one[windows].view(np.int64)), pa.array(two[windows].view(np.int64)),
                        ],
                        names=["bucket", "doc_id", "place", "packed", "one", "two"],
                    )

    return texts.mapInArrow(pack, schema)


def _digests(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    return run_hashes(hashes, window), run_hashes(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), window)


def _repeated_in_buckets(packed: DataFrame, kind: str, window: int) -> DataFrame:
    """doc_id, low and high: the words that repeated windows of the packed stretches cover."""
    made: list[Tokenizer] = []  # one per task

    def count(table: pa.Table) -> pa.Table:
        if not made:
            made.append(Tokenizer())
        ones, twos, rows, places, seen = [], [], [], [], 0
        for column in table["packed"].chunks:
            for start, _, found, _ in made[0].chunks(column):
                text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
                one, two = _digests(found.hashes, window)
                at = np.flatnonzero(text[: len(one)] == text[len(text) - len(one) :])
                ones.append(one[at])
                twos.append(two[at])
                rows.append(text[at] + start + seen)
                places.append(at - found.first[text[at]])
            seen += len(column)
        one, two, row = np.concatenate(ones), np.concatenate(twos), np.concatenate(rows)
        order = np.lexsort((two, one))
        equal = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        again = np.zeros(len(one), dtype=bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        row, place = row[again], np.concatenate(places)[again]
        # Windows that follow each other are one range of words.
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(row)) - 1
        offset = table["place"].to_numpy()[row[starts]]
        return pa.table(
            {
                "doc_id": table["doc_id"].combine_chunks().take(pa.array(row[starts])),
                "low": offset + place[starts], "high": offset + (place[ends] if len(row) else place[starts]) + window,
            }
        )

    return packed.groupBy("bucket").applyInArrow(count, f"doc_id {kind}, low long, high long")


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the words left in each text, joined by single spaces."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = written(_occurrences(texts, kind, window), "minimisers")
    counts = found.groupBy("minimiser").agg(F.count("*").alias("n"), F.max("again").alias("again"), F.sum("size").alias("size"))
    repeated = written(counts.where("n > 1 or again").select("minimiser", "size", (F.col("size") > HOT).alias("hot")), "repeated-minimisers")
    total = repeated.where("not hot").agg(F.sum("size")).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_STRETCHES))
    wanted = (
        found.drop("size").join(repeated, "minimiser")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("minimiser", "hot")).alias("wanted"))
    )
    # Both joins of the texts are outer ones on the id, so they share one shuffle.
    packed = _packed(texts.join(wanted, "doc_id", "left"), kind, window, buckets)
    ranges = _repeated_in_buckets(packed.where("packed is not null").select("bucket", "doc_id", "place", "packed"), kind, window)
    digests = packed.where("packed is null").select("doc_id", "place", "one", "two")
    many = digests.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").select("one", "two")
    hot_ranges = digests.join(many, ["one", "two"]).select("doc_id", F.col("place").alias("low"), (F.col("place") + window).alias("high"))
    covered = ranges.union(hot_ranges).groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("ranges")):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if spans.is_valid:
                    keep = np.ones(len(words), dtype=bool)
                    for span in spans.as_py():
                        keep[span["low"] : span["high"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return texts.join(covered, "doc_id", "left").mapInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, kept string"
    )


def deduplicated_passages(spark, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    kept = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
