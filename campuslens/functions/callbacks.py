"""User callbacks over rows, for logic the built-in functions cannot express.

Prefer ``select``, ``where`` and ``explode`` with built-in functions: they stay in the JVM and
in whole-stage code generation. These helpers run a pandas function per Arrow batch, never per
row, and keep Spark's partitioning (no shuffle).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from campuslens._shipping import ship_by_value

ship_by_value(__name__)


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """One output row per input row: ``fn`` maps a batch to a batch of the same length."""

    def apply(batches):
        for pdf in batches:
            out = fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("map_rows: the function must return one row per input row")
            yield out

    return df.mapInPandas(apply, schema)


def filter_rows(df: DataFrame, predicate: Column | Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Rows for which ``predicate`` holds: a Column (preferred) or a vectorised pandas test."""
    if isinstance(predicate, Column):
        return df.where(predicate)

    def apply(batches):
        for pdf in batches:
            yield pdf[predicate(pdf).fillna(False).astype(bool).to_numpy()]

    return df.mapInPandas(apply, df.schema)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Any number of output rows per input row: ``fn`` maps a batch to the rows it produces."""

    def apply(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(apply, schema)
