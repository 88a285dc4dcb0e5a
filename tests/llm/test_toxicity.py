"""The toxicity machine's string kernel against plain Python, and training on few labels."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from campuslens.llm import toxicity
from campuslens.llm.text import Tokenizer


def runs_of(word):
    """Every run of three or four letters with at most one left out, by letters, scaled to the kernel's norm."""
    marked, runs, norm = f"^{word.lower()}$", Counter(), toxicity.LEAST_NORM
    for more in (2, 3):
        for start in range(len(marked)):
            for gaps in combinations(range(1, more + 2), more):
                if start + gaps[-1] < len(marked):
                    value = toxicity.DECAY ** gaps[-1]
                    runs["".join(marked[start + gap] for gap in (0, *gaps))] += value
                    norm += value**2
    return {run: value / norm**0.5 for run, value in runs.items()}


def likeness(a, b):
    other = runs_of(b)
    return sum(value * other.get(run, 0.0) for run, value in runs_of(a).items())


def test_a_text_scores_as_its_word_most_like_the_learned_one():
    # Made-up texts with a mild insult, also spaced out, with a letter put in, or with signs.
    texts = ["what an idxiot he is", "an i d i o t", "plain words only", None, "", "12 34", "Id-iot!", "idio ideal idiom"]
    _, run, value = toxicity._word_features(["idiot"])
    table = np.zeros(1 << toxicity.RUN_BITS)
    np.add.at(table, run, value)
    expected = [
        max((likeness(w, "idiot"), w) for w in words) if words else (toxicity.LOWEST, None)
        for words in (["what", "an", "idxiot", "he", "is"], ["an", "idiot"], ["plain", "words", "only"], [], [], [], ["idiot"], ["idio", "ideal", "idiom"])
    ]
    (_, _, found, _), = Tokenizer().chunks(pa.array(texts, pa.string()))
    margins, words = toxicity.text_margins(found, toxicity._letter_codes(), table, 0.0)
    for i in (0, 1, 2, 6, 7):
        assert margins[i] == pytest.approx(expected[i][0], abs=1e-3)
    assert [words[i] for i in (0, 1, 6, 7)] == ["idxiot", "i d i o t", "Id-iot!", "idio"]
    assert list(margins[3:5]) == [toxicity.LOWEST] * 2 and words[3:5] == [None, None]


def test_few_labels_still_teach_an_insult(spark):
    """Made-up sentences, of which six are toxic: too few for any test on single words."""
    nouns = ["river", "garden", "window", "market", "teacher", "bridge", "summer", "letter", "morning", "kitchen"]
    clean = [f"the {a} was near the {b} today" for a in nouns for b in nouns if a != b]
    toxic = [f"the {a} was a blorgfink near the {b}" for a, b in zip(nouns[:6], nouns[4:])]
    docs = spark.createDataFrame([*enumerate(clean + toxic), (900, "my blorgxfink"), (901, "my garden"), (902, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(len(clean + toxic))], "doc_id long, label int")
    scores = dict(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect())
    assert len(scores) == len(clean) + len(toxic) + 3
    assert scores[900] >= 0.3 > max(scores[901], scores[902])
    assert all((scores[i] >= 0.3) == (i >= len(clean)) for i in range(len(clean + toxic)))


def test_only_labelled_texts_are_shuffled_for_training(spark, monkeypatch):
    plans, write = {}, toxicity.written

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(toxicity, "written", noted)
    monkeypatch.setattr(toxicity, "TURNS", 1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(1, "a plain text"), (1, "a plain text"), (2, None), (3, "a blorgfink"), (None, "x")], "doc_id long, text string")
        labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (3, 1), (None, 1), (4, 1)], "doc_id long, label int")
        # Text 1 stands twice in the table, and text 3 has its label twice.
        assert toxicity.fit_toxicity(docs, labels).share == 2 / 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans["toxicity-sample"] and "SortMergeJoin" not in plans["toxicity-sample"]


def test_words_are_chosen_with_one_shuffle_by_text(spark):
    rows = [(1, "Red red blue", 0), (1, "Red red blue", 0), (2, "blue blorgfink blorgfink", 1), (3, "a", 0), (4, None, 1)]
    chosen = toxicity._first_choice(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    found = sorted(tuple(r) for r in chosen.collect())
    assert found[-1] == (1, "blorgfink") and [label for label, _ in found] == [0, 0, 1]
    assert chosen._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(doc_id") == 1
