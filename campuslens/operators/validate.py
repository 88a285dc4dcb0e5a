"""Row validation: each row gets the list of rules it breaks, in a fixed order.

A clean row has an empty list, never null. Values are never trimmed or changed, so clean and
quarantined rows together are exactly the input. Checks are plain column expressions and run
inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space removed before a name counts as blank: the Unicode White_Space characters and the
# four information separators U+001C-U+001F, the same set Python's str.strip() removes.
WHITE_SPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_BLANK = "^[" + WHITE_SPACE_CLASS + "]*$"


def blank(c: Column) -> Column:
    """True when ``c`` is null or holds only white space (any Unicode white space)."""
    return c.isNull() | F.regexp_like(c, F.lit(_BLANK))


def problems(rules: list[tuple[str, Column]]) -> Column:
    """The names of the rules whose condition is true, in the given order."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def annotate(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """``df`` with a ``problems`` column listing the broken rules."""
    return df.select(*df.columns, problems(rules).alias("problems"))


def split_clean(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with no problems, without the column, and rows with problems, with it."""
    clean = annotated.where(F.size("problems") == 0).drop("problems")
    quarantine = annotated.where(F.size("problems") > 0)
    return clean, quarantine


def exam_rules(score_min: int, score_max: int) -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("stdid_missing", c("stdid").isNull()),
        ("name_missing", blank(c("name"))),
        ("examclass_missing", c("examclass").isNull()),
        ("score_missing", c("score").isNull()),
        ("score_out_of_range", (c("score") < score_min) | (c("score") > score_max)),
        ("academy_missing", c("academy").isNull()),
    ]


def activity_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("stdid_missing", c("stdid").isNull()),
        ("name_missing", blank(c("name"))),
        ("actvname_missing", c("actvname").isNull()),
        ("attempt_missing", c("attempt").isNull()),
        ("attempt_negative", c("attempt") < 0),
    ]


def feed_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("name_missing", c("name").isNull()),
        ("age_missing", c("age").isNull()),
        ("ts_missing", c("ts").isNull()),
    ]
