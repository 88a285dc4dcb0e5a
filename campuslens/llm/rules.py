"""Quality rules: a threshold table compiled into one projection over the texts.

Each rule bounds one ratio of a text: its length, word length, symbols, stop words or repeated
lines. ``RULES`` states them as rows, and ``verdict`` turns the rows into one expression, so a
table of any length costs one pass. Nothing is shuffled and no Python runs on the texts.

Null and blank texts have no words and fail the length rule. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.llm.text import WHITE_SPACE, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "with", "this", "be", "at", "by",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "ein", "eine", "für", "auf", "im", "dem", "nicht",
    "le", "la", "les", "et", "des", "un", "une", "du", "que", "qui", "dans", "pour", "est", "au", "sur", "avec", "pas",
    "el", "los", "las", "de", "y", "en", "se", "del", "con", "no", "para", "una", "su", "al", "lo", "por",
)


class Rule(NamedTuple):
    """A text passes while ``low <= measure <= high``; None leaves a side open."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("length", "n_words", 10, None),
    Rule("word_length", "chars_per_word", 1.5, 25),
    Rule("symbols", "symbols_per_word", None, 0.3),
    Rule("stop_words", "stop_word_share", 0.01, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(tokens: Column, n: int = WINDOW) -> Column:
    """How many words lie in ``n``-word windows that the text has twice or more.

    Equal windows stand side by side once the window hashes are sorted. The places of those
    windows, in order, each cover the words up to the next place, ``n`` at most.
    """
    spots = F.sequence(F.lit(0), F.size(tokens) - n)
    windows = F.transform(spots, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(n)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def cover(ordered: Column) -> Column:
            again = F.filter(
                ordered,
                lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]),
            )
            places = F.sort_array(F.transform(again, lambda x: x["i"]))

            def total(at: Column) -> Column:
                steps = F.transform(at, lambda p, k: F.least(F.lit(n), F.coalesce(F.get(at, k + 1) - p, F.lit(n))))
                return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

            return let(places, total)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, cover))

    return F.when(F.size(tokens) < n, 0).otherwise(let(windows, covered)).cast("long")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and the counts and ratios that the rules refer to."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: _without(x, WHITE_SPACE) != "")

    def counts(tokens: Column) -> Column:
        lowered = F.transform(tokens, lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?"))))
        stops = F.filter(lowered, lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            repeated_words(tokens).alias("n_repeat_words"),
            F.size(stops).cast("long").alias("n_stop_words"),
        )

    def line_counts(kept: Column) -> Column:
        repeats = F.size(kept) - F.size(F.array_distinct(kept))
        return F.struct(F.size(kept).cast("long").alias("n_lines"), repeats.cast("long").alias("n_dup_lines"))

    counted = docs.select(
        "doc_id",
        let(words(body), counts).alias("w"),
        let(lines, line_counts).alias("l"),
        F.length(_without(body, WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols")
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return counted.select(
        "*",
        (F.col("word_chars") / per_word).alias("chars_per_word"),
        (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        (F.col("n_stop_words") / per_word).alias("stop_word_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("repeated_line_share"),
    )


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a row of measures breaks."""
    broken = []
    for rule in rules:
        outside = [F.lit(False)]
        if rule.low is not None:
            outside.append(F.col(rule.measure) < rule.low)
        if rule.high is not None:
            outside.append(F.col(rule.measure) > rule.high)
        broken.append(F.when(reduce(lambda a, b: a | b, outside), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The measures of every document, ``base_failed``, the broken rules and ``kept``.

    A document that has under 10 words, or over a fifth of its words in repeated windows, has
    failed before the table is asked.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measures(docs).withColumn("base_failed", base_failed).withColumn("failed_rules", failed_rules(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def rule_verdicts(spark, sf_dir: str) -> DataFrame:
    """The rules' verdict on every document, with the counts behind it."""
    judged = apply_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
