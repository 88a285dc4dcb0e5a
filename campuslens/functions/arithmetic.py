"""Integer arithmetic that truncates toward zero, as Java integer division does."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_div(numerator: Column, denominator: Column | int) -> Column:
    """Integer quotient truncated toward zero (``-7 div 2`` is ``-3``, ``floor`` would give ``-4``).

    Spark's ``div`` stays in integer arithmetic, so large sums keep every digit. The
    result is ``bigint``; a null operand gives null.
    """
    if not isinstance(denominator, Column):
        denominator = F.lit(denominator)
    return F.call_function("div", numerator, denominator)


def truncated_mean(total: Column, count: Column) -> Column:
    """Mean of a group as an ``int``: ``total div count``, null when ``count`` is 0."""
    return F.when(count > 0, truncated_div(total, count).cast("int"))
