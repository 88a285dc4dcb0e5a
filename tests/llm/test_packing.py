"""Packed sequences: every id once and in place, and few gaps."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from campuslens.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(spark, vocabulary, texts, length, parts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    table = spark.createDataFrame([(i, t, 9, "x") for i, t in enumerate(texts)], "doc_id int, text string, length int, ids string")
    rows = packing.packed_pieces(table.repartition(parts), vocabulary, length).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        before = ids.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(before), len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4"))
        before += r.ids
    assert ids == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *[a + n for a, n in sorted(places)]]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= length
    return rows, len(sequences), sum(len(x) for x in ids.values())


def test_every_id_is_packed_once_without_gaps(spark, vocabulary):
    draw = random.Random(1)
    words = ["the", "Straße", "漢字", "x1", "\n", "don't", "  ", "🙂"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(600)]
    texts += [None, "", " ", "the " * 40_000, "a b" * 80_000, "same text", "same text"]
    for parts in (1, 5):
        rows, n, ids = packed(spark, vocabulary, texts, 256, parts)
        assert n <= 1.02 * ids / 256 + 1
        # Only long documents are cut, and only their first piece may be short.
        assert all(r.length == 256 for r in rows if r.piece > 0)
    cut = {r.doc_id for r in rows if r.piece > 0}
    assert all(sum(r.length for r in rows if r.doc_id == i) > 256 for i in cut)


def test_few_rows_per_task_share_sequences(spark, vocabulary):
    _, n, ids = packed(spark, vocabulary, ["one two three four"] * 64, 64, 16)
    assert n == -(-ids // 60)


def test_no_documents(spark, vocabulary):
    assert packing.packed_pieces(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_the_tightest_gap_is_filled_and_the_fullest_sequence_closes():
    open_ones = packing.OpenSequences(10, 2)
    assert [open_ones.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [open_ones.place(n) for n in (9, 6, 8, 1)] == [(2, 0), (3, 0), (4, 0), (4, 8)]
    assert sorted(open_ones.loose(1)) == [(3, 6), (4, 9)]
