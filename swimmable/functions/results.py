"""Predicates on measurement values and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swimmable.functions.text import equals_ignore_case
from swimmable.rules import Rules

# Spark orders NaN above infinity, so a comparison with infinity excludes both. Using plain
# comparisons also lets these predicates be pushed down to the Parquet scan.
INFINITY = "double('infinity')"


def is_finite(value_col: str = "result_value") -> Column:
    return F.expr(f"{value_col} > -{INFINITY} AND {value_col} < {INFINITY}")


def is_valid(value_col: str = "result_value") -> Column:
    """Check whether a result is a valid organism count. Negative values are error codes."""
    return F.expr(f"{value_col} >= 0D AND {value_col} < {INFINITY}")


def is_positive(value_col: str = "result_value") -> Column:
    """Check whether a result is positive and finite, and so has a finite logarithm."""
    return F.expr(f"{value_col} > 0D AND {value_col} < {INFINITY}")


def nan_to_null(col_name: str) -> Column:
    return F.expr(f"nanvl({col_name}, NULL) AS {col_name}")


def is_usable(rules: Rules) -> Column:
    return equals_ignore_case("usability", rules.usable_flag)


def is_analyte(rules: Rules) -> Column:
    return equals_ignore_case("parameter_name", rules.parameter)


def all_true(condition: Column) -> Column:
    """Aggregate with three-valued AND: false if any is false, else null if any is null, or true."""
    return F.when(F.bool_or(~condition), False).when(
        F.count(condition) == F.count("*"), True
    )
