"""Geometric means built from additive terms that support partial aggregation in any order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swimmable.functions.results import INFINITY

LOG_TERMS = ("n_valid", "n_zero", "log_coarse", "log_fine")

_GRID = 2**16


def log_terms(value_col: str = "result_value") -> dict[str, Column]:
    """Return a row's contribution to each of ``LOG_TERMS``. Invalid results contribute zero.

    The logarithm is split in two for numerical stability. The coarse part is a multiple of 2^-16,
    so it sums exactly, and the fine remainder has negligible rounding error. A million results
    equal to a limit therefore still average to that limit, regardless of partitioning.
    """
    log_sql = f"ln(if({value_col} > 0 AND {value_col} < {INFINITY}, {value_col}, 1))"
    coarse_sql = f"rint({log_sql} * {_GRID}) / {_GRID}"
    return {
        "n_valid": F.expr(f"if({value_col} >= 0 AND {value_col} < {INFINITY}, 1, 0)"),
        "n_zero": F.expr(f"if({value_col} = 0, 1, 0)"),
        "log_coarse": F.expr(coarse_sql),
        "log_fine": F.expr(f"{log_sql} - {coarse_sql}"),
    }


def geomean_from_log_terms(prefix: str = "") -> Column:
    """Compute the geometric mean from summed ``LOG_TERMS``.

    Returns 0 if any result is 0, and null if there are no valid results.
    """
    n_valid, n_zero, coarse, fine = (prefix + term for term in LOG_TERMS)
    return F.expr(
        f"if({n_zero} > 0, 0D, exp(try_divide({coarse} + {fine}, {n_valid})))"
    )
