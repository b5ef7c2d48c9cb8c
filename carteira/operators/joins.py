"""How large tables meet: by a shuffle, never through the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for its next join, which shuffles both sides whatever size the planner expects.

    Spark judges a table by its compressed files and counts exploded rows once, so tables of many million
    short rows pass for small ones and would be gathered whole on the driver to be broadcast.
    """
    return df.hint("merge")
