"""Verdict labels of the student reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslens.schemas import FAIL_LABEL, PASS_LABEL, PASS_MARK


def pass_label(mean: Column, mark: int = PASS_MARK) -> Column:
    """'Pass' at ``mark`` or more, 'Fail' below it, null for an unknown mean."""
    return F.when(mean >= mark, F.lit(PASS_LABEL)).when(mean < mark, F.lit(FAIL_LABEL))


def quota_flag(count: Column, quota: Column, inclusive: bool = False) -> Column:
    """1 when ``count`` exceeds ``quota`` (or meets it, with ``inclusive``), 0 otherwise.

    1 means enough attendances; 0 is the alarm. An unknown quota gives null.
    """
    enough = count >= quota if inclusive else count > quota
    return enough.cast("int")
