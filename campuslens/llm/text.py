"""Words and their hashes, as Spark expressions and as numpy arrays over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslens._shipping import ship_by_value

ship_by_value(__name__)

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def shingle_hashes(tokens: Column, n: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash for each run of ``n`` words; shorter texts have one, of all their words."""
    def each(t: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(t) - n, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(t, i + k) for k in range(n)]))
        return F.when(F.size(t) == 0, F.array().cast("array<bigint>")).otherwise(hashes)

    return let(tokens, each)


# Bytes hashed at once; longer single texts are hashed whole.
CHUNK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of some texts: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


class Tokenizer:
    """Splits the texts of Arrow string arrays into words and hashes each word.

    A word's hash is a polynomial over its bytes, taken from one running sum over the whole
    buffer, so no word becomes a Python object.
    """

    def __init__(self) -> None:
        table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self._values = table
        self._solid = np.ones(256, dtype=bool)
        self._solid[list(WHITE_SPACE.encode())] = False
        self._grow(CHUNK_BYTES)

    def _grow(self, n: int) -> None:
        inverse = pow(_BASE, -1, 1 << 64)
        self._powers = np.multiply.accumulate(np.full(n + 1, _BASE, dtype=np.uint64))
        self._inverses = np.multiply.accumulate(np.full(n + 1, inverse, dtype=np.uint64))

    def chunks(self, texts: pa.Array) -> Iterator[tuple[int, int, Words, np.ndarray]]:
        """(first row, end row, words, byte offsets of the texts) for runs of rows of about
        ``CHUNK_BYTES``; null is empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not len(texts):
            return
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), len(texts))
            low, high = int(offsets[row]), int(offsets[end])
            piece = data[low:high].to_pybytes() if data is not None else b""
            bounds = offsets[row : end + 1] - low
            yield row, end, self._words(piece, bounds), bounds
            row = end

    def _words(self, data: bytes, bounds: np.ndarray) -> Words:
        n = len(data)
        if not n:
            none = np.zeros(0, dtype=np.int64)
            return Words(data, none, none, np.zeros(len(bounds), dtype=np.int64), none.astype(np.uint64))
        if n >= len(self._powers):
            self._grow(n)
        codes = np.frombuffer(data, dtype=np.uint8)
        solid = self._solid[codes]
        inner = bounds[(bounds > 0) & (bounds < n)]
        before = np.empty(n, dtype=bool)
        before[0], before[1:] = False, solid[:-1]
        before[inner] = False
        after = np.empty(n, dtype=bool)
        after[-1], after[:-1] = False, solid[1:]
        after[inner - 1] = False
        starts = np.flatnonzero(solid & ~before)
        ends = np.flatnonzero(solid & ~after) + 1
        running = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self._values[codes] * self._powers[:n], out=running[1:])
        hashes = mix((running[ends] - running[starts]) * self._inverses[starts])
        return Words(data, starts, ends, np.searchsorted(starts, bounds), hashes)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive word hashes (none if there are fewer)."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + size]
    return mix(total)
