"""Document operators against plain Python, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campuslens.llm import (
    decontamination, mixing, near_duplicates, passages, quality_classifier, rules, sharding, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, label string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    letters = str.maketrans("0123456789", "aeioutnrsl")
    rare = [f"{draw.randrange(1000, 9999)}".translate(letters) for _ in range(n)]
    return [draw.choice(["the", "of", "and"]) if draw.random() < 0.3 else word for word in rare]


def docs_of(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", 0, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, a very long text, blank and null ones."""
    base, shared = prose(1, 300), prose(2, 60)
    near = base.copy()
    near[150] = "changed"
    return [
        " ".join(base), " ".join(base), "\n".join(near), " ".join(prose(3, 40) + shared + prose(4, 20)),
        " ".join(prose(5, 30) + shared), "again " * 90, None, "", " \t\n", "one", "Çé ß x 😀", " ".join(prose(6, 30_000)),
        *[" ".join(prose(100 + i, 80)) for i in range(30)],
    ]


def test_repeated_passages_match_brute_force(spark, texts, monkeypatch):
    words = {i: (t or "").encode().split() for i, t in enumerate(texts)}
    seen = collections.Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        expected[i] = (len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode())
    # Places of six bits come round many times in the longest text, as those of 24 bits do in a longer one.
    for hot, place in ((passages.HOT, passages._PLACE), (1, passages._PLACE), (passages.HOT, np.uint64(63))):
        monkeypatch.setattr(passages, "HOT", hot)
        monkeypatch.setattr(passages, "_PLACE", place)
        found = passages.without_repeated_passages(docs_of(spark, texts)).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_near_duplicate_classes(spark, texts, monkeypatch):
    for block in (near_duplicates.BLOCK_TEXTS, 1):
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
        found = dict(near_duplicates.near_duplicate_classes(docs_of(spark, texts)).collect())
        assert found == {i: 0 if i < 3 else i for i in range(len(texts))}
    repeated = docs_of(spark, texts).union(docs_of(spark, texts))
    assert near_duplicates.without_near_duplicates(repeated).count() == len(texts) - 2


def test_near_duplicates_match_comparing_all_pairs(spark):
    # Made-up texts: families of copies with more and more changed words, down to well below the threshold.
    draw, made = random.Random(4), []
    for family in range(25):
        base = prose(900 + family, draw.randrange(40, 200))
        for changes in range(6):
            text = base.copy()
            for _ in range(changes * len(base) // 90):
                text[draw.randrange(len(text))] = draw.choice(["the", "of", "new", f"x{family}"])
            made.append(" ".join(text))
    docs = docs_of(spark, made)
    words, rarity = near_duplicates.common_words(docs.repartition(7))
    again = near_duplicates.common_words(docs.coalesce(1))
    assert len(words) and all((a == b).all() for a, b in zip((words, rarity), again))
    bags = []
    for _, shingles, weights in near_duplicates.Shingler(words, rarity).texts(pa.array(made)):
        bags.append(collections.defaultdict(float))
        for s, w in zip(shingles.tolist(), weights.tolist()):
            bags[-1][s] += w
    classes = dict(near_duplicates.near_duplicate_classes(docs).collect())
    near = apart = 0
    for a in range(len(made)):
        for b in range(a):
            shared = sum(min(w, bags[b][s]) for s, w in list(bags[a].items()) if s in bags[b])
            if shared >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - shared):
                near += 1
                apart += classes[a] != classes[b]
    assert near > 50 and apart <= 0.02 * near
    assert all(a // 6 == c // 6 for a, c in classes.items())


def test_near_copies_meet_in_a_bucket_of_other_texts(spark, monkeypatch):
    # Made-up signatures: all texts share a bucket, and only 2k and 2k + 1 are alike.
    draw = np.random.default_rng(5)
    marks = draw.integers(0, 1 << 16, (40, near_duplicates.BANDS * near_duplicates.ROWS)).astype(np.uint16)
    rows = []
    for i in range(80):
        samples = marks[i // 2].copy()
        samples[: 20 * (i % 2)] += 1
        rows.append((i, samples.tobytes(), [7, 100 + i]))
    signed = spark.createDataFrame(rows, "doc_id long, samples binary, bands array<long>")
    for block in (near_duplicates.BLOCK_SIGNATURES, 7):
        monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", block)
        found = {tuple(r) for r in near_duplicates.candidate_links(signed).collect()}
        assert found == {(i + 1, i) for i in range(0, 80, 2)}


def test_leaks_match_comparing_every_window(spark):
    # Made-up items, and texts that hold them whole, changed in places, or in part.
    items = [prose(40 + i, (12, 30, 60, 60)[i % 4]) for i in range(12)]
    items[5][:20] = items[9][:20] = items[1][:20]  # passages that items share
    draw, texts = random.Random(9), []
    for i in range(40):
        held = items[i % 12].copy()
        for _ in range(i // 12):
            held[draw.randrange(len(held))] = "changed"
        texts.append(prose(500 + i, i % 7) + held[i // 30 :] + prose(600 + i, 9))

    def shingles(words):
        return collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))

    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own = shingles(item)
            for start in range(len(text) - len(item) + 1):
                there = shingles(text[start : start + len(item)])
                similarity = (own & there).total() / (own | there).total()
                if similarity >= 0.8:
                    expected[d, i] = max(similarity, expected.get((d, i), 0))
    docs = docs_of(spark, [" ".join(t) for t in texts])
    bench = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == pytest.approx(expected) and 12 < len(found) < 40


def test_only_pairs_with_a_common_shingle_meet(spark):
    # Made-up fingerprints, all equal, so that only shingles tell the pairs apart.
    windows = spark.createDataFrame([(k, 20, 5, [k % 10, 100 + k]) for k in range(50)], "window_id long, n_words int, print long, shared array<long>")
    items = spark.createDataFrame([(i, 20, 5 if i else 2**40 - 1, [i, i, 200 + i]) for i in range(8)], "item_id long, n_words int, print long, shingles array<long>")
    met = decontamination.meeting_pairs(windows, items, decontamination.RADIUS).collect()
    assert sorted(map(tuple, met)) == [(k, k % 10) for k in range(50) if 0 < k % 10 < 8]


def test_leaks_are_found_and_clean_documents_kept(spark):
    item, other = prose(50, 40), prose(51, 25)
    changed = item.copy()
    changed[-1] = "else"
    texts = [" ".join(prose(1, 50) + item + prose(2, 9)), " ".join(changed), " ".join(item[:15] + prose(3, 99)), None, ""]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None)], "item_id long, text string")
    docs = docs_of(spark, texts)
    found = {(r.doc_id, r.item_id): (r.start_word, round(r.similarity, 2)) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(0, 7): (50, 1.0), (1, 7): (0, 0.95)}
    kept = decontamination.without_leaks(docs, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4] and kept.columns == docs.columns


def test_short_items_are_found_inside_documents(spark):
    texts = ["So the Answer\nis here, the answer is", "the answer is", "answer", "the answer was", None]
    items = [(1, "The answer is"), (2, "answer"), (3, "the answer is"), (4, "is the answer here")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.similarity) for r in decontamination.find_leaks(docs_of(spark, texts), bench).collect()}
    whole = {(d, i): (1 - d, 3, 1.0) for d in (0, 1) for i in (1, 3)}
    assert found == whole | {(0, 2): (2, 1, 1.0), (1, 2): (1, 1, 1.0), (2, 2): (0, 1, 1.0), (3, 2): (1, 1, 1.0)}


def test_mix_meets_targets_and_repeats(spark):
    sources = [None if i % 7 == 0 else "big" if i % 3 else "small" for i in range(600)]
    docs = docs_of(spark, [" ".join(prose(i, 5 + i % 40)) if i % 50 else None for i in range(600)], sources)
    mix = mixing.mix_sources(docs)
    rows = mix.collect()
    assert len(rows) == 600 and all(0 <= r.copies <= 3 for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(sum(r.size for r in rows))
    for found in by_source.values():
        assert abs(sum(r.copies * r.size for r in found) - found[0].target) <= max(r.size for r in found)
    assert sorted(map(repr, mixing.mix_sources(docs).collect())) == sorted(map(repr, rows))
    assert mixing.with_copies(docs, mix).count() == sum(r.copies for r in rows)


def test_shards_are_contiguous_and_even(spark, texts):
    docs = docs_of(spark, texts[:11] + texts[12:])
    rows = sharding.byte_shards(docs, 4).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    placed = {r.doc_id: r.shard for r in sharding.with_shards(docs, 4).collect()}
    assert placed == {r.doc_id: r.shard for r in rows}


def test_rule_counts_match_plain_python(spark, texts):
    for r in rules.apply_rules(docs_of(spark, texts + ["a # b\n\na # b\n$ c"])).collect():
        text = (texts + ["a # b\n\na # b\n$ c"])[r.doc_id] or ""
        w = text.encode().split()
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        times = collections.Counter(windows)
        again = {p for i, x in enumerate(windows) if times[x] > 1 for p in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(again), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.word_chars == sum(len(x.decode()) for x in w)


def test_classifiers_separate_held_out_texts(spark):
    # Made-up insults and junk for the test.
    texts, bad, toxic = [], [], []
    for i in range(400):
        words = prose(i, 60)
        bad.append(i % 5 == 0)
        toxic.append(i % 4 == 1)
        if bad[-1]:
            words = [w.upper() + "!!" for w in words]
        if toxic[-1]:
            words[i % 50] = ["blorgfink", "blorgfinks", "zwakkelhorn"][i % 3]
        texts.append(" ".join(words))
    texts += [None, "", "blorg-fink blorgxfink"]
    docs = docs_of(spark, texts)
    known = docs.where("doc_id < 300").select("doc_id")
    quality = known.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("label"))
    kept = {r.doc_id for r in quality_classifier.good_documents(docs, quality).collect()}
    assert all((i in kept) != bad[i] for i in range(400))
    labels = known.select("doc_id", F.when(F.col("doc_id") % 4 == 1, 1).otherwise(0).alias("label"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert len(scores) == len(texts) and all((scores[i] >= 0.3) == toxic[i] for i in range(300, 400))
    assert scores[402] >= 0.3 > max(scores[400], scores[401])


def test_documents_without_an_id_are_kept(spark):
    docs = docs_of(spark, [" ".join(prose(i, 60)) for i in range(4)]).withColumn("doc_id", F.expr("nullif(doc_id % 3, 0)"))
    texts = sorted(r.text for r in docs.collect())
    bench = spark.createDataFrame([(1, " ".join(prose(9, 30)))], "item_id long, text string")
    every = mixing.mix_sources(docs).withColumn("copies", F.lit(1))
    for kept in (near_duplicates.without_near_duplicates(docs), decontamination.without_leaks(docs, bench), mixing.with_copies(docs, every)):
        assert sorted(r.text for r in kept.collect()) == texts
    found = passages.without_repeated_passages(docs).collect()
    assert sorted(r.kept for r in found) == texts


def test_empty_tables_give_empty_results(spark):
    docs = docs_of(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, label int")
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [
        passages.without_repeated_passages(docs), near_duplicates.near_duplicate_classes(docs), rules.apply_rules(docs),
        decontamination.find_leaks(docs, bench), mixing.mix_sources(docs), sharding.with_shards(docs),
        quality_classifier.good_documents(docs, labels), toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
