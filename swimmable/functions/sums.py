"""Helper for rolling up additive columns to a coarser grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in col_names]
