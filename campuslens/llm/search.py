r"""Rank documents for queries of many words, exactly, from posting lists that know their greatest values.

A term's posting list holds the documents with the term and its impact there, the score that it adds.
A sparse table over the list gives the greatest impact between any two places at once. For a query, the
sum of these answers over its terms bounds the score of every document in an interval. So the search is
best first: take the intervals with the highest bounds, score the document where the strongest term
has its greatest impact, and go on with what lies left and right of it. An interval whose bound can't
reach the k-th best score is never opened, and the result is the same as if every document were scored.

Documents are indexed in blocks of ``BLOCK_ROWS`` where they lie. A task carries its best documents from block to
block, so later blocks are pruned from the start, and hands on k rows per query. Only query terms are
indexed; queries are taken in groups of about ``TERMS_AT_ONCE`` terms.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are
lower-cased. They are known by 64-bit hashes. A query with null text or without terms finds nothing; rows
that share a query id are one query. Documents without terms don't count. Repeated rows are ranked as rows of
their own; among equal scores the smallest id comes first, null before all. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens._shipping import ship_by_value
from campuslens.llm.scratch import written
from campuslens.llm.text import Tokenizer

ship_by_value(__name__)

BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_ROWS = 8192
TERMS_AT_ONCE = 200_000
# Intervals that a query opens at once, so that numpy works on many.
OPENED_AT_ONCE = 16
_NO_ID = np.iinfo(np.int64).min


class Terms(Tokenizer):
    """Finds terms instead of words."""

    def __init__(self) -> None:
        super().__init__()
        self._solid = np.arange(256) >= 0x80
        self._solid[list((string.ascii_letters + string.digits).encode())] = True
        upper, lower = list(string.ascii_uppercase.encode()), list(string.ascii_lowercase.encode())
        self._values = self._values.copy()
        self._values[upper] = self._values[lower]

    def hashes(self, terms: list[str]) -> np.ndarray:
        return np.concatenate([found.hashes for _, _, found, _ in self.chunks(pa.array(terms, pa.string()))])


def query_terms(text: Column) -> Column:
    """The distinct terms of a text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.filter(F.split(lower, BETWEEN_TERMS), lambda t: t != ""))


def _postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """doc_id, n (terms in the text), and the ``known`` terms (sorted hashes) in it by number, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Terms()
        for batch in batches:
            for start, end, found, _ in finder.chunks(batch.column(1)):
                n = np.diff(found.first)
                at = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
                hit = np.flatnonzero(known[at] == found.hashes)
                text = np.repeat(np.arange(end - start), n)
                pairs, counts = np.unique(text[hit] * len(known) + at[hit], return_counts=True)
                edges = np.searchsorted(pairs, np.arange(end - start + 1) * len(known)).astype(np.int32)
                made = pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start), pa.array(n, pa.int64()),
                        pa.ListArray.from_arrays(edges, pa.array(pairs % len(known), pa.int32())),
                        pa.ListArray.from_arrays(edges, pa.array(counts, pa.int32())),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )
                yield made.filter(pa.array(n > 0))

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Postings:
    """The posting lists of a block: documents by place, impacts, and a sparse table of the greatest ones."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int) -> None:
        order = np.lexsort((docs, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.keys = terms[order].astype(np.int64) * n_docs + self.docs
        # greatest[j][i] is the place of the greatest impact among the 2 ** j postings from i on.
        self.greatest = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.bincount(terms).max()) if len(terms) else 0
        while 2 << (len(self.greatest) - 1) <= longest:
            last, span = self.greatest[-1], 1 << (len(self.greatest) - 1)
            one, two = last[:-span], last[span:]
            self.greatest.append(np.where(self.impacts[one] >= self.impacts[two], one, two))
        self._offsets = np.cumsum([0] + [len(level) for level in self.greatest])
        self._flat = np.concatenate(self.greatest)

    def top(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The place of the greatest impact in each range of places."""
        level = np.frexp(high - low)[1] - 1
        base = self._offsets[level]
        one, two = self._flat[base + low], self._flat[base + high - (1 << level)]
        return np.where(self.impacts[one] >= self.impacts[two], one, two)


class Best:
    """The k best documents of every query so far: highest score first, then smallest id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k = k
        self.query, self.score, self.doc = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.last_score = np.zeros(n_queries, dtype=np.int64)
        self.last_doc = np.full(n_queries, _NO_ID)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        can = (score > self.last_score[query]) | ((score == self.last_score[query]) & (doc < self.last_doc[query]))
        if not can.any():
            return
        query, score, doc = (np.concatenate(pair) for pair in ((self.query, query[can]), (self.score, score[can]), (self.doc, doc[can])))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        full = order[rank == self.k - 1]
        self.query, self.score, self.doc = query[rank < self.k], score[kept], doc[kept]
        found = query[rank == self.k - 1]
        self.last_score[found], self.last_doc[found] = score[full], doc[full]


def search_block(index: Postings, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, best: Best) -> None:
    """Add a block's best documents to ``best``.

    ``ids`` are the documents' ids, ascending by place. Query q has the terms ``terms[starts[q]:starts[q + 1]]``.
    """
    n = index.n_docs
    # An interval has one range of places per term that still occurs in it.
    low, high = np.searchsorted(index.keys, terms * n), np.searchsorted(index.keys, (terms + 1) * n)
    query = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    waiting = _intervals(index, ids, query, query, terms, low, high, best)
    while len(waiting["query"]):
        # Drop what can no longer win, then open the highest bounds of every query.
        last = best.last_score[waiting["query"]]
        alive = (waiting["bound"] > last) | ((waiting["bound"] == last) & (waiting["first_id"] < best.last_doc[waiting["query"]]))
        order = np.lexsort((waiting["first_id"], -waiting["bound"], waiting["query"]))
        order = order[alive[order]]
        sorted_query = waiting["query"][order]
        rank = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
        now, later = order[rank < OPENED_AT_ONCE], order[rank >= OPENED_AT_ONCE]
        if not len(now):
            return
        opened, rest = _pick(waiting, now), _pick(waiting, later)
        of = np.repeat(np.arange(len(now)), opened["size"])
        sought = opened["term"] * n + opened["split"][of]
        at = np.searchsorted(index.keys, sought)
        here = index.keys[np.minimum(at, len(index.keys) - 1)] == sought
        edges = np.cumsum(opened["size"]) - opened["size"]
        score = np.add.reduceat(np.where(here, index.impacts[np.minimum(at, len(index.keys) - 1)], 0), edges)
        best.add(opened["query"], score, ids[opened["split"]])
        children = _intervals(
            index, ids, np.concatenate([2 * of, 2 * of + 1]), np.tile(opened["query"][of], 2), np.tile(opened["term"], 2),
            np.concatenate([opened["low"], at + here]), np.concatenate([at, opened["high"]]), best,
        )
        waiting = {name: np.concatenate([rest[name], children[name]]) for name in rest}


_PER_INTERVAL = ("query", "bound", "first_id", "split", "size")


def _pick(waiting: dict[str, np.ndarray], chosen: np.ndarray) -> dict[str, np.ndarray]:
    size = waiting["size"][chosen]
    first = (np.cumsum(waiting["size"]) - waiting["size"])[chosen]
    rows = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
    return {name: values[chosen if name in _PER_INTERVAL else rows] for name, values in waiting.items()}


def _intervals(index: Postings, ids, interval, query, term, low, high, best: Best) -> dict[str, np.ndarray]:
    """The intervals that can still win, with their bounds, from one range of places per interval and term."""
    some = np.flatnonzero(high > low)
    some = some[np.argsort(interval[some], kind="stable")]
    interval, query, term, low, high = (x[some] for x in (interval, query, term, low, high))
    edges = np.flatnonzero(np.diff(interval, prepend=-1))
    if not len(edges):
        none = np.zeros(0, dtype=np.int64)
        return {name: none for name in (*_PER_INTERVAL, "term", "low", "high")}
    top = index.top(low, high)
    value = index.impacts[top]
    size = np.diff(edges, append=len(some))
    strongest = np.flatnonzero(value == np.repeat(np.maximum.reduceat(value, edges), size))
    strongest = strongest[np.searchsorted(strongest, edges)]
    made = {
        "query": query[edges], "bound": np.add.reduceat(value, edges),
        "first_id": ids[np.minimum.reduceat(index.docs[low], edges)], "split": index.docs[top[strongest]].astype(np.int64),
        "size": size, "term": term, "low": low, "high": high,
    }
    last = best.last_score[made["query"]]
    can = (made["bound"] > last) | ((made["bound"] == last) & (made["first_id"] < best.last_doc[made["query"]]))
    return _pick(made, np.flatnonzero(can))


def _best_of_each_task(postings: DataFrame, kind: str, query_ids: pa.Array, starts, terms, weights, n_docs: int, n_terms: int, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(query_ids), k)
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                order = np.argsort(ids, kind="stable")
                place = np.empty(len(order), dtype=np.int32)
                place[order] = np.arange(len(order))
                found, counts = batch.column(2), batch.column(3)
                of = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
                term, tf = found.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
                length = 10 + 90 * batch.column(1).to_numpy() * n_docs // n_terms
                impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[of]))
                some = impact > 0
                if some.any():
                    search_block(Postings(term[some], place[of[some]], impact[some], len(ids)), ids[order], starts, terms, best)
        yield pa.RecordBatch.from_arrays(
            [query_ids.take(pa.array(best.query)), pa.array(best.doc, mask=best.doc == _NO_ID), pa.array(best.score)],
            names=["item_id", "doc_id", "score"],
        )

    return postings.mapInArrow(search, f"item_id {kind}, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score: for each query (item_id, text) its ``k`` best documents with a score above 0.

    A term weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``, with N documents that have terms and df that have this one.
    With tf occurrences in a document it adds ``w * (10**9 * tf // (1000 * tf + 8 * m))``, where m is
    ``10 + 90 * n * N // L`` for a document of n terms in a corpus of L. Document ids are integers.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    asked = queries.select("item_id", F.explode(query_terms(F.col("text"))).alias("term")).distinct()
    asked = written(asked.groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms")), "queries")
    groups = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    for group in range(groups):
        # About TERMS_AT_ONCE terms.
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        lists = some["terms"].combine_chunks()
        if not len(lists):
            continue
        distinct = sorted(set(lists.flatten().to_pylist()))
        hashes = Terms().hashes(distinct)
        order = np.argsort(hashes)
        number = {distinct[i]: rank for rank, i in enumerate(order)}
        terms = np.array([number[t] for t in lists.flatten().to_pylist()], dtype=np.int64)
        postings = written(_postings(texts, hashes[order]), "postings")
        n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(distinct), dtype=np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
        starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        ids = some["item_id"].combine_chunks()
        found.append(_best_of_each_task(postings, kind, ids, starts, terms, weights, n_docs, n_terms, k))
    if not found:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
