r"""Format conversations as training windows that fit a token budget.

A conversation longer than the budget becomes several windows. Prefix sums over the turns'
tokens choose where to cut, always between turns. Every window repeats the system turn and a
limited part of the history before it, as far as they fit, so that its first answers have context. Only the
assistant texts that are new in a window are learned; repeated ones are masked.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Control strings inside a role or a text, of this
template and of others in wide use, get a backslash after their first character, and
backslashes are doubled. So nothing a user typed can end a turn, and ``read_turns`` gives back the
very turns.

Tokens are counted as words plus the turn's markers. No window passes the budget but that of a single turn
over it, which is not cut and stands alone. Turns are ordered by number, null first, then by role and text; null roles
and texts are empty. Repeated rows are repeated turns. An empty table gives an empty result.

A conversation is formatted in stretches of ``STRETCH`` budgets, so no row holds more of it. A new
stretch starts a new window, with the same system turn and history as any other. One task still
reads a conversation in order, to sum its tokens, but it keeps no more than a stretch in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.text import let, word_count

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKERS = 3
STRETCH = 64
# Strings that this or another chat template reads as control: <|...|>, <s>, </s>, [INST], [/INST],
# <<SYS>>, <</SYS>>, <start_of_turn> and <end_of_turn>.
CONTROL_START = r"(<)(?=\||/?s>|</?SYS>>|start_of_turn>|end_of_turn>)|(\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL_START, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _has_system(turns: Column) -> Column:
    """Whether the conversation's first turn is here and is a system turn."""
    return (turns[0]["upto"] == turns[0]["tokens"]) & (turns[0]["role"] == "system")


def _starts(turns: Column, first: Column, room: Column) -> Column:
    """The places, from ``first``, at which windows start: the next turn would pass ``room`` tokens."""
    empty = F.struct((turns[first]["upto"] - turns[first]["tokens"]).alias("from_tokens"), F.array(first).alias("starts"))

    def step(state: Column, i: Column) -> Column:
        fits = (turns[i]["upto"] - state["from_tokens"] <= room) | (i == first)
        cut = F.struct(
            (turns[i]["upto"] - turns[i]["tokens"]).alias("from_tokens"), F.concat(state["starts"], F.array(i)).alias("starts")
        )
        return F.when(fits, state).otherwise(cut)

    return F.aggregate(F.sequence(first, F.size(turns) - 1), empty, step, lambda s: s["starts"])


def _window(turns: Column, start: Column, end: Column, budget: int, history: int) -> Column:
    """text, loss_spans and n_repeated of the window that adds the turns ``start`` to ``end``."""
    spent = turns[start]["upto"] - turns[start]["tokens"]
    room = F.lit(budget) - (turns[end]["upto"] - spent)
    has_system = _has_system(turns) & (start > 0) & (turns[0]["tokens"] <= room)
    left = F.least(F.lit(history), room - F.when(has_system, turns[0]["tokens"]).otherwise(0))

    def kept(i: Column) -> Column:
        recent = spent - turns[i]["upto"] + turns[i]["tokens"] <= left
        return (i >= start) | recent | ((i == 0) & has_system)

    # A turn has at least its markers as tokens, so no earlier one than this can be recent.
    earliest = F.greatest(start - history // MARKERS, F.lit(1))
    places = F.concat(F.array(F.lit(0)), F.when(end >= earliest, F.sequence(earliest, end)).otherwise(F.array().cast("array<int>")))
    chosen = F.filter(places, kept)
    pieces = F.transform(
        chosen,
        lambda i: F.struct(
            F.concat(F.lit(TURN), escape(turns[i]["role"]), F.lit(TEXT)).alias("head"),
            escape(turns[i]["text"]).alias("body"),
            ((i >= start) & (turns[i]["role"] == "assistant")).alias("learn"),
        ),
    )

    def rendered(parts: Column) -> Column:
        text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
        none = F.array().cast("array<struct<start:int,length:int>>")
        first = F.struct(F.lit(0).alias("at"), none.alias("spans"))

        def place(state: Column, p: Column) -> Column:
            body_at = state["at"] + F.length(p["head"])
            span = F.struct(body_at.alias("start"), F.length(p["body"]).alias("length"))
            return F.struct(
                (body_at + F.length(p["body"]) + len(END)).alias("at"),
                F.when(p["learn"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
            )

        return F.struct(text.alias("text"), F.aggregate(parts, first, place, lambda s: s["spans"]).alias("loss_spans"))

    return F.struct(let(pieces, rendered).alias("out"), F.size(F.filter(chosen, lambda i: i < start)).alias("n_repeated"))


def stretches(conversations: DataFrame, tokens: int, history: int) -> DataFrame:
    """conv_id, stretch, turns and ``first``, the place of the first turn that starts in the stretch.

    The turns before it are the system turn and those that may be repeated as history.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    counted = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), (word_count(text) + MARKERS).alias("tokens")
    )
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    # Only a system turn is carried along, as other first turns may be long.
    opening = F.when(F.col("role") == "system", F.struct(F.col("tokens").alias("upto"), "role", "text", "tokens"))
    begins = F.col("upto") - F.col("tokens")
    # A turn is history of the next stretch if that starts within ``history`` tokens.
    where = F.sequence(F.floor(begins / tokens), F.floor((begins + history) / tokens))
    dealt = (
        counted.withColumn("upto", F.sum("tokens").over(so_far))
        .withColumn("opening", F.first(opening).over(so_far))
        .select("conv_id", F.struct("upto", "role", "text", "tokens").alias("turn"), "opening", F.explode(where).alias("stretch"))
    )
    system = F.when(F.col("stretch") > 0, F.col("opening"))
    grouped = dealt.groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.first(system).alias("system")
    )
    apart = F.col("system").isNotNull() & (F.col("turns")[0]["upto"] > F.col("system.upto"))
    turns = F.when(apart, F.concat(F.array("system"), "turns")).otherwise(F.col("turns"))
    earlier = F.filter("turns", lambda t: t["upto"] - t["tokens"] < F.col("stretch") * tokens)
    return (
        grouped.select("conv_id", "stretch", turns.alias("turns"))
        .withColumn("first", F.size(earlier))
        .where(F.col("first") < F.size("turns"))
    )


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """conv_id, window, text, loss_spans (start and length in characters) and n_repeated turns.

    Windows are numbered in order from 0; numbers are left out where a new stretch begins.
    """
    tokens = STRETCH * max(budget, history)

    def windows(turns: Column) -> Column:
        system = F.when(_has_system(turns), turns[0]["tokens"]).otherwise(0)
        room = F.greatest(F.lit(budget - history) - system, F.lit(1))
        return let(
            _starts(turns, F.col("first"), room),
            lambda starts: F.transform(
                starts,
                lambda s, k: _window(turns, s, F.coalesce(F.get(starts, k + 1), F.size(turns)) - 1, budget, history),
            ),
        )

    made = stretches(conversations, tokens, history).select("conv_id", "stretch", let(F.col("turns"), windows).alias("windows"))
    # A stretch has no more windows than turns, and a turn has its markers at least.
    number = F.col("stretch") * (tokens // MARKERS + 1) + F.col("place")
    return made.select("conv_id", "stretch", F.posexplode("windows").alias("place", "w")).select(
        "conv_id", number.alias("window"), "w.out.*", "w.n_repeated"
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The windows with their new ``turns`` (role and text), read back from the text."""
    turns = F.slice(F.split("text", r"<\|turn\|>"), F.col("n_repeated") + 2, F.lit(2**30))
    parts = F.transform(turns, lambda t: F.split(t, r"<\|text\|>|<\|end\|>"))
    read = F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))
    return windows.withColumn("turns", read)


def window_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its learned text, read back from the windows."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = read_turns(windows).select(
        "conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.struct("window", F.array_join(turns, "").alias("said"), F.array_join(learned, "").alias("learned")).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts")
    )
    said = F.array_join(F.transform("parts", lambda x: x["said"]), "")
    learned_text = F.array_join(F.transform("parts", lambda x: x["learned"]), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned_text).cast("long").alias("loss_chars"), F.sha2(learned_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
