"""Intermediate tables in the folder that all executors share.

Reading a written table back cuts the lineage: a lost executor costs its running tasks, not the
steps before the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from campuslens.sources.targets import materialize
from campuslens.sources.workspace import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of its own and read back."""
    return materialize(df, run_folder(df.sparkSession, name))
