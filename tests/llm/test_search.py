"""Ranked search against scoring every document."""

from __future__ import annotations

import collections
import math
import random
import re
import string

import pytest

from campuslens.llm import search

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, queries, k: int) -> list[tuple]:
    counted = [(i, collections.Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    total = sum(n for *_, n in counted)
    holding = collections.Counter(t for _, c, _ in counted for t in c)
    found = []
    for item in {q for q, _ in queries}:
        asked = {t for q, text in queries if q == item for t in terms(text)}
        scores = []
        for i, c, n in counted:
            m = 10 + 90 * n * len(counted) // total
            weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1))) for t in asked}
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c)
            if score:
                scores.append((-score, i is not None, i or 0))
        found += [(item, rank, i if real else None, -s) for rank, (s, real, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts over few words, so that scores tie; with copies, odd characters, nulls and a very long one."""
    draw = random.Random(3)
    vocabulary = ["the", "The", "of", "Éa", "éa", "x1", "ß", "漢字", *[f"w{i}" for i in range(60)]]
    texts = [" ,".join(draw.choices(vocabulary, k=draw.randrange(1, 40))) for _ in range(400)]
    texts += ["w1 w2 w3"] * 50 + [None, "", " - ", "w9 " * 30_000]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(5000, "w7 rare"), (5000, "w7 rare"), (None, "w7 rare rare")]
    queries = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(1, 25)))) for i in range(30)]
    queries += [(100, "w1 W2-w3"), (101, None), (102, "absent"), (103, "rare"), (104, "w5"), (104, "w6 w5")]
    return docs, queries


@pytest.mark.parametrize("block, at_once, per_group", [(8192, 16, 200_000), (37, 1, 100)])
def test_best_documents_match_scoring_all(spark, corpus, monkeypatch, block, at_once, per_group):
    docs, queries = corpus
    monkeypatch.setattr(search, "BLOCK_ROWS", block)
    monkeypatch.setattr(search, "OPENED_AT_ONCE", at_once)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", per_group)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score long, item_id string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = [tuple(r) for r in search.best_documents(table, asked, 10).collect()]
    assert sorted(found, key=repr) == ranked(docs, queries, 10)


def test_nothing_to_search_or_to_ask(spark, corpus):
    table = spark.createDataFrame(corpus[0], "doc_id long, text string")
    asked = spark.createDataFrame(corpus[1], "item_id long, text string")
    assert search.best_documents(table.where("false"), asked).count() == 0
    assert search.best_documents(table, asked.where("false")).count() == 0


def test_few_documents_are_scored(spark, monkeypatch):
    # Made-up block: one query of two terms, where a single document has both.
    import numpy as np

    n = 4096
    rare, common = np.array([1234]), np.arange(n)
    index = search.Postings(
        np.repeat([0, 1], [1, n]), np.concatenate([rare, common]), np.concatenate([[900], 1 + common % 50]).astype(np.int64), n
    )
    scored = []
    best = search.Best(1, 1)
    add = best.add
    monkeypatch.setattr(best, "add", lambda q, s, d: (scored.extend(d), add(q, s, d)))
    search.search_block(index, np.arange(n), np.array([0, 2]), np.array([0, 1]), best)
    assert (best.doc[0], best.score[0]) == (1234, 901 + 1234 % 50) and len(scored) < 5
