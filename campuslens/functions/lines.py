"""Rows to comma-separated text lines, and lines back to fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"  # how a missing value is printed in a text line


def row_line(*cols: str | Column, sep: str = ",") -> Column:
    """Join the columns' text with ``sep``, printing null as ``null``.

    ``concat_ws`` alone would silently skip nulls, so every field is wrapped first.
    Text is copied unchanged, including separators inside a value.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TEXT)) for c in cols]
    return F.concat_ws(sep, *parts)


def line_fields(line: Column, sep: str = ",") -> Column:
    """Split a line at every separator, keeping empty pieces (``limit = -1``)."""
    return F.split(line, _regex_literal(sep), -1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
