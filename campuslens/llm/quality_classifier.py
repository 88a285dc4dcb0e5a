"""A quality classifier: regularised quadratic discriminant over document statistics.

Ten statistics of a text (length, word length, capitals, symbols, digits, repetition, lines) are
smoothed towards the usual value of a short text and put on a log scale, which makes them
close to normal. Each class then has a mean and a covariance, summed up by Spark over all labelled
documents. A covariance is shrunk towards the pooled one and its diagonal, so it can be inverted
however few documents a class has. The score is the logistic function of the difference
of the two log-densities, from Mahalanobis distances with Cholesky factors made once.

Null and empty texts get the score of a text without words. Labels other than 0 and 1 are left
out. If a class has no labelled document, every score is the share of label 1 (one half without
labels). Repeated rows count and score as separate rows. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from campuslens.llm.scratch import written
from campuslens.llm.text import Tokenizer, Words, run_hashes

STATISTICS = (
    "words", "letters_per_word", "capitals", "symbols", "digits", "distinct_words", "repeated_runs", "lines",
    "bars", "marks",
)
# A text counts as if it had this many more words of a usual text.
SMOOTHING = 20.0
SHRINKAGE = 0.1


class QualityModel(NamedTuple):
    """Per class (0, then 1): the mean, the inverse Cholesky factor of the covariance, and the
    log of prior over root determinant. ``share`` is the score when a class has no documents."""

    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    offsets: list[float]
    share: float


def _kinds() -> np.ndarray:
    """Which of capital, symbol, digit, bar and mark each byte is, one row per kind."""
    rows = np.zeros((5, 256))
    for row, characters in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#*$%&<>{}[]=_~^\\/@+", "0123456789", "|", "!?")):
        rows[row, list(characters.encode())] = 1
    return rows


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each of ``n`` rows has."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=n)


def text_statistics(words: Words, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text; ``bounds`` are the texts' byte offsets."""
    n = len(words.first) - 1
    counts = np.diff(words.first).astype(float)
    row_of = np.repeat(np.arange(n), np.diff(words.first))
    codes = np.frombuffer(words.data, dtype=np.uint8)
    each_byte = np.zeros((len(kinds) + 1, len(codes) + 1))
    for k, kind in enumerate(kinds):
        np.cumsum(kind[codes], out=each_byte[k, 1:])
    np.cumsum(codes == 10, out=each_byte[-1, 1:])
    by_text = each_byte[:, bounds[1:]] - each_byte[:, bounds[:-1]]
    letters = np.bincount(row_of, weights=words.ends - words.starts, minlength=n)
    runs = run_hashes(words.hashes, 3)
    inside = row_of[: len(runs)] == row_of[len(row_of) - len(runs) :]
    in_text = np.bincount(row_of[: len(runs)][inside], minlength=n)
    repeats = in_text - _distinct(row_of[: len(runs)][inside], runs[inside], n)
    distinct = _distinct(row_of, words.hashes, n)

    def rate(count: np.ndarray, usual: float) -> np.ndarray:
        return np.log((count + SMOOTHING * usual) / (counts + SMOOTHING))

    capitals, symbols, digits, bars, marks, lines = by_text
    return np.stack(
        [
            np.log(counts + SMOOTHING), rate(letters, 6.0), rate(capitals, 0.1), rate(symbols, 0.02), rate(digits, 0.05),
            # Long texts repeat common words, so distinct words are taken against a root of the length.
            np.log((distinct + SMOOTHING) / (counts + SMOOTHING) ** 0.85), rate(repeats, 0.02), rate(lines, 0.05),
            rate(bars, 0.02), rate(marks, 0.02),
        ],
        axis=1,
    )


def with_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each document, as the struct ``row``, and ``stats``, an array."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["row"], StructField("stats", ArrayType(DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, kinds = Tokenizer(), _kinds()
        for batch in batches:
            for start, end, words, bounds in tokenizer.chunks(batch.column(1)):
                stats = text_statistics(words, bounds, kinds)
                offsets = np.arange(0, stats.size + 1, stats.shape[1], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(stats.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), column], ["row", "stats"])

    return rows.mapInArrow(measure, schema)


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """The discriminant for ``labels`` (doc_id, label) over the statistics of their documents."""
    d = len(STATISTICS)
    x = [F.get("stats", F.lit(i)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    known = labels.where("label in (0, 1)").select("doc_id", "label")
    sums = (
        stats.join(known, "doc_id")
        .groupBy("label")
        .agg(F.count("*"), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs])
        .collect()  # one row per class
    )
    found = {row[0]: np.array(row[1:], dtype=float) for row in sums}
    total = sum(s[0] for s in found.values())
    share = found[1][0] / total if 1 in found and total else 0.5 if not total else 0.0
    if len(found) < 2:
        return QualityModel([], [], [], share)
    means, scatters = [], []
    for label in (0, 1):
        n, mean, products = found[label][0], found[label][1 : d + 1] / found[label][0], np.zeros((d, d))
        for (i, j), value in zip(pairs, found[label][d + 1 :]):
            products[i, j] = products[j, i] = value
        means.append(mean)
        scatters.append(products - n * np.outer(mean, mean))
    pooled = (scatters[0] + scatters[1]) / total
    pooled = 0.9 * pooled + np.diag(0.1 * np.diag(pooled) + 1e-3)
    whiteners, offsets = [], []
    for label, scatter in enumerate(scatters):
        n = found[label][0]
        # The pooled covariance counts as much as ten documents per statistic, and at least a tenth.
        shrink = max(SHRINKAGE, 10 * d / (n + 10 * d))
        factor = np.linalg.cholesky((1 - shrink) * scatter / n + shrink * pooled)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(float(np.log(n / total) - np.log(np.diag(factor)).sum()))
    return QualityModel(means, whiteners, offsets, share)


def quality_score(model: QualityModel) -> Column:
    """The chance of label 1, from the column ``stats``."""
    if not model.means:
        return F.lit(model.share)
    densities = []
    for mean, whitener, offset in zip(model.means, model.whiteners, model.offsets):
        density = F.lit(offset)
        for row in range(len(mean)):
            along = F.lit(float(-whitener[row] @ mean))
            for i in range(row + 1):
                along = along + F.get("stats", F.lit(i)) * float(whitener[row, i])
            density = density - F.pow(along, F.lit(2.0)) / 2
        densities.append(density)
    return 1 / (1 + F.exp(F.greatest(F.least(densities[0] - densities[1], F.lit(500.0)), F.lit(-500.0))))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, learned from ``labels`` (doc_id, label)."""
    stats = written(with_statistics(docs).select("row.*", "stats"), "quality-statistics")
    score = quality_score(fit_quality(stats, labels))
    return with_statistics(docs, docs.columns).where(score >= least).select("row.*")


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept for testing, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labels."""
    stats = written(with_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("row.*", "stats"), "quality-statistics")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(stats, labels.where(~held_out(3, 1)))
    scored = stats.select("doc_id", held_out(3, 1).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
