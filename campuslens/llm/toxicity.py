"""A toxicity classifier: a support vector machine on a subsequence string kernel.

The kernel compares two words by the runs of three and four letters they share in order, even with
other letters between them: a run spread over ``s`` letters counts ``DECAY ** s``. So an insult is
still recognised with a letter inserted, left out or appended, and signs inside a word
are skipped. Single letters in a row, as in "i d i o t", are read as one word.

Labels are given to whole texts, while an insult is a word in one of their sentences. So a labelled
text is a bag of words, and the machine learns from bags: a toxic text is as toxic as its most toxic word,
and no word of a clean text may be toxic. Training takes turns. Each labelled text puts forward its most toxic
word, the machine is fitted on these words under the labels of their texts, and then chooses anew. Words of clean
texts that were ever put forward stay. The first choice is by neighbours: an insult has
more different neighbours in toxic texts than its frequency explains. Counting neighbours
instead of texts keeps copies of one toxic text from marking all its words.

The machine works over Nyström landmarks, a fixed number of words that stand for the kernel's space. The kernel
is a sum over runs, so the fitted machine is one weight per run, and a text of any length is scored in one
pass. The document's score is that of its most toxic word, calibrated on labelled documents.

The machine is fitted on at most ``SAMPLE`` labelled documents, taken by a hash of their id, and
scores all texts whole. Null, empty and letterless texts get the lowest score. Labels other than
0 and 1 are left out. Without words in texts of both labels, every score is the share of label 1. Repeated
rows are scored as separate rows. Empty tables give an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.quality_classifier import held_out
from campuslens.llm.scratch import written
from campuslens.llm.text import Tokenizer, Words, words

SAMPLE = 20_000
LANDMARKS = 400
# How often the labelled texts put forward their most toxic words.
TURNS = 4
# Letters of a word by which training knows it. Scoring reads words whole.
LEARNED_LETTERS = 64
DECAY = 0.7
# Places of a run's other letters after the first.
GAPS = ((1, 2), (1, 3), (2, 3), (1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4))
WORD_START, WORD_END = 27, 28
# Added to a word's squared norm, so that a word of two letters can't look like a longer one.
LEAST_NORM = 1.0
# Runs are hashed to this many bits.
RUN_BITS = 22
# Weight of the squared norm against the loss of both classes.
RIDGE = 1e-2
LOWEST = -3.0


class ToxicityModel(NamedTuple):
    """Runs and their weights, the bias, the calibration (slope, shift) and the fallback score."""

    runs: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float
    share: float


def _letter_codes() -> np.ndarray:
    """Letters of either case to 1-26, bytes of other scripts and accents to 64-127, all else to 0."""
    codes = np.zeros(256, dtype=np.int64)
    codes[65:91] = codes[97:123] = np.arange(1, 27)
    codes[128:] = 64 + np.arange(128) % 64
    return codes


def _units(found: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words, the unit of each letter, the text of each unit and the first word of each unit."""
    n_words = len(found.starts)
    lengths = found.ends - found.starts
    letters = codes[np.frombuffer(found.data, dtype=np.uint8)]
    first = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) + np.repeat(found.starts - first, lengths)
    letters, word = letters[places], np.repeat(np.arange(n_words), lengths)
    solid = letters > 0
    letters, word = letters[solid], word[solid]
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    single = np.bincount(word, minlength=n_words) == 1
    joined = np.zeros(n_words, dtype=bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    unit = (np.cumsum(~joined) - 1)[word]
    starts, ends = np.flatnonzero(np.diff(unit, prepend=-1)), np.flatnonzero(np.diff(unit, append=-1)) + 1
    places = np.concatenate([ends, starts])
    marks = np.repeat([WORD_END, WORD_START], len(starts))
    return np.insert(letters, places, marks), np.insert(unit, places, unit[np.concatenate([ends - 1, starts])]), text[~joined], np.flatnonzero(~joined)


def _runs(letters: np.ndarray, unit: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """(value, run, unit) for each gap pattern."""
    for gaps in GAPS:
        last = gaps[-1]
        if len(letters) > last:
            same = np.flatnonzero(unit[:-last] == unit[last:])
            code = letters[same]
            for gap in gaps:
                code = (code << 7) | letters[same + gap]
            yield DECAY**last, (code * 0x9E3779B1 >> 12) & ((1 << RUN_BITS) - 1), unit[same]


def text_margins(found: Words, codes: np.ndarray, table: np.ndarray, bias: float) -> tuple[np.ndarray, list[str | None]]:
    """Each text's most toxic word and its margin; ``table`` has the weight of every run."""
    letters, unit, text, first = _units(found, codes)
    total, norm = np.zeros(len(text)), np.full(len(text), LEAST_NORM)
    for value, code, owner in _runs(letters, unit):
        total += np.bincount(owner, weights=table[code], minlength=len(text)) * value
        norm += np.bincount(owner, minlength=len(text)) * value**2
    margins = total / np.sqrt(norm) + bias
    best, word = np.full(len(found.first) - 1, LOWEST), [None] * (len(found.first) - 1)
    if len(text):
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        best[text[begins]] = np.maximum(np.maximum.reduceat(margins, begins), LOWEST)
        until = np.append(first[1:], len(found.starts))
        for low, high in zip(begins, np.append(begins[1:], len(text)), strict=True):
            top = low + int(margins[low:high].argmax())
            word[text[low]] = found.data[found.starts[first[top]] : found.ends[until[top] - 1]][: 4 * LEARNED_LETTERS].decode(errors="ignore")
    return best, word


def _word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, run, value) of each word's kernel features, scaled to the kernel's norm."""
    tokenizer, codes = Tokenizer(), _letter_codes()
    rows, runs, values = [], [], []
    norm = np.full(len(texts), LEAST_NORM)
    for start, _, found, _ in tokenizer.chunks(pa.array(texts, pa.string())):
        letters, unit, text, _ = _units(found, codes)
        for value, code, owner in _runs(letters, unit):
            rows.append(text[owner] + start)
            runs.append(code)
            values.append(np.full(len(code), value))
            norm += np.bincount(rows[-1], minlength=len(texts)) * value**2
    row = np.concatenate(rows)
    return row, np.concatenate(runs), np.concatenate(values) / np.sqrt(norm[row])


def _first_choice(sample: DataFrame) -> DataFrame:
    """label and word: of each text the word whose neighbours speak most for a toxic one, and of clean texts any other."""
    bare = F.transform(words(F.lower("text")), lambda w: F.substring(F.regexp_replace(w, r"[^\p{L}]", ""), 1, LEARNED_LETTERS))
    placed = sample.select("doc_id", "label", bare.alias("w")).select("doc_id", "label", "w", F.posexplode("w").alias("i", "word"))
    around = F.xxhash64(F.get("w", F.col("i") - 1), F.get("w", F.col("i") + 1))
    placed = placed.where(F.length("word") >= 2)
    seen = placed.select("word", "label", around.alias("around")).distinct()
    counts = written(seen.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")), "toxicity-words")
    share = counts.agg(F.sum("toxic") / F.sum(F.col("toxic") + F.col("clean"))).first()[0] or 0.0
    expected = (F.col("toxic") + F.col("clean")) * share
    evidence = F.when(F.col("toxic") > expected, F.col("toxic") * F.log(F.col("toxic") / expected) - (F.col("toxic") - expected)).otherwise(0.0)
    # A text lists each word once. Choosing the most and the least of a text's words needs no further distinct.
    listed = sample.select("doc_id", "label", F.explode(F.array_distinct(bare)).alias("word")).where(F.length("word") >= 2)
    known = listed.join(counts.select("word", evidence.alias("evidence")), "word")
    chosen = known.groupBy("doc_id", "label").agg(
        F.max_by("word", F.struct("evidence", "word")).alias("word"), F.min_by("word", F.xxhash64("word", "doc_id")).alias("other")
    )
    return chosen.select("label", F.explode(F.when(F.col("label") == 1, F.array("word")).otherwise(F.array("word", "other"))).alias("word"))


def _fit_machine(toxic: list[str], clean: list[str], seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights per run and the bias, by Newton steps on the squared hinge loss.

    ``seen`` has how often each word was seen, toxic ones first; its root is the word's weight.
    """
    texts = toxic + clean
    y = np.where(np.arange(len(texts)) < len(toxic), 1.0, -1.0)
    row, run, value = _word_features(texts)
    half = LANDMARKS // 2
    marks = np.unique(
        np.concatenate([np.linspace(0, len(toxic) - 1, half), np.linspace(len(toxic), len(texts) - 1, half)]).astype(int)
    )
    known, column = np.unique(run[np.isin(row, marks)], return_inverse=True)
    spread = np.zeros((len(marks), len(known)), dtype=np.float32)
    mark_of = np.full(len(texts), -1)
    mark_of[marks] = np.arange(len(marks))
    np.add.at(spread, (mark_of[row[np.isin(row, marks)]], column), value[np.isin(row, marks)])
    levels, axes = np.linalg.eigh((spread @ spread.T).astype(float))
    solid = levels > 1e-5 * levels.max()
    to_features = spread.T @ (axes[:, solid] / np.sqrt(levels[solid])).astype(np.float32)  # runs to Nyström features
    at = np.searchsorted(known, run)
    hit = (at < len(known)) & (known[np.minimum(at, len(known) - 1)] == run)
    x = np.zeros((len(texts), to_features.shape[1] + 1), dtype=np.float32)
    x[:, -1] = 1
    by_row = np.flatnonzero(hit)[np.argsort(row[hit], kind="stable")]
    for low in range(0, len(by_row), 20_000):  # bounds the driver's memory
        part = by_row[low : low + 20_000]
        owner, first = np.unique(row[part], return_index=True)
        x[owner, :-1] += np.add.reduceat(to_features[at[part]] * value[part, None].astype(np.float32), first, axis=0)
    # Both classes weigh the same.
    c = np.sqrt(seen)
    c = 5 * c / np.where(y > 0, c[y > 0].sum(), c[y < 0].sum())
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), RIDGE)
    ridge[-1] = 1e-6
    for _ in range(30):
        short = y * (x @ w.astype(np.float32)) < 1
        xs, cs = x[short], c[short].astype(np.float32)
        new = np.linalg.solve((xs * cs[:, None]).T @ xs + np.diag(ridge), xs.T @ (cs * y[short]))
        done = np.abs(new - w).max() < 1e-6
        w = w + (new - w) * (1.0 if done else 0.7)
        if done:
            break
    return known, to_features @ w[:-1], float(w[-1])


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic function from margins to chances."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-3])
        step = np.linalg.solve(curve, x.T @ (labels - p) - np.array([1e-2, 1e-3]) * w)
        w = w + step / max(1.0, float(np.abs(step).max()) / 2)
    return float(w[0]), float(w[1])


def with_margins(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns ``keep``, the most toxic word and its margin."""
    columns = ["doc_id", *keep]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    runs, weights, bias = model.runs, model.weights, model.bias

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, codes = Tokenizer(), _letter_codes()
        table = np.zeros(1 << RUN_BITS)
        table[runs] = weights
        for batch in batches:
            for start, end, found, _ in tokenizer.chunks(batch.column(0)):
                margins, word = text_margins(found, codes, table, bias)
                kept = [batch.column(k + 1).slice(start, end - start) for k in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(margins), pa.array(word, pa.string())], [*columns, "margin", "word"])

    return docs.select(F.col("text").cast("string"), *columns).mapInArrow(measure, f"{kinds}, margin double, word string")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """The machine for ``labels`` (doc_id, label) over the texts of ``docs``."""
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` ids and labels, however many texts there are, so only the texts they name are moved.
    # These are spread evenly, as labelled texts may all come from a few files.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labelled = written(texts.repartition(parts, "doc_id"), "toxicity-sample")
    share = labelled.agg(F.avg("label")).first()[0]
    model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), LOWEST, 0.0, 0.0, 0.5 if share is None else float(share))
    chosen = Counter((r.label, r.word) for r in _first_choice(labelled).collect())  # at most two per labelled text
    clean = Counter()
    for _ in range(TURNS):
        toxic = {word: n for (label, word), n in chosen.items() if label}
        clean.update({word: n for (label, word), n in chosen.items() if not label})
        if not toxic or not clean:
            return model
        seen = np.array([*(toxic[w] for w in sorted(toxic)), *(clean[w] for w in sorted(clean))], dtype=float)
        runs, weights, bias = _fit_machine(sorted(toxic), sorted(clean), seen)
        model = model._replace(runs=runs, weights=weights, bias=bias)
        scored = with_margins(labelled, model, ("label",)).select("margin", "label", "word").collect()
        chosen = Counter((r.label, r.word.lower()) for r in scored if r.word)
    slope, shift = _calibrate(np.array([r.margin for r in scored]), np.array([r.label for r in scored], dtype=float))
    return model._replace(slope=slope, shift=shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the chance that the document is toxic."""
    if not len(model.runs):
        return docs.select("doc_id", F.lit(model.share).alias("score"))
    return with_margins(docs, model).select(
        "doc_id", (1 / (1 + F.exp(-(F.col("margin") * model.slope + model.shift)))).alias("score")
    )


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out(4, 2))))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
