"""Column expressions that compare statistics against limits to produce verdicts."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from swimmable.functions.text import quoted
from swimmable.labels import ATTAIN, FAIL, NONE, UNASSESSED
from swimmable.rules import Limit, Rules

# Round means before comparing them to a limit, so that floating-point error cannot put the mean
# below the limit when every result equals it.
MEAN_DECIMALS = 9


def sample_limit(rules: Rules) -> Column:
    """Look up the single-sample limit by season and water type. Returns null if none applies."""
    return F.expr(_limit_lookup_sql(rules.sample_limits))


def rate_verdict(rate: str, rules: Rules, without_rate: str = UNASSESSED) -> Column:
    """Return the verdict for an exceedance rate. A rate at or above the failing rate fails."""
    return F.expr(
        f"coalesce({_verdict_sql(f'{rate} >= {rules.failing_rate}D')}, '{without_rate}')"
    )


def mean_verdict(mean: str, rules: Rules) -> Column:
    """Return the verdict for a geometric mean. A mean at or above the season's limit fails."""
    limit_sql = _limit_lookup_sql(rules.geomean_limits)
    return F.expr(_verdict_sql(f"round({mean}, {MEAN_DECIMALS}) >= {limit_sql}"))


def worst_verdict(verdict_col: str = "assessment", among: str = "true") -> Column:
    """Aggregate rows matching ``among``: FAIL if any fail, else ATTAIN if any attain, else NONE."""
    cases = (
        f"WHEN bool_or({among} AND {verdict_col} = '{v}') THEN '{v}'"
        for v in (FAIL, ATTAIN)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE '{NONE}' END")


def _verdict_sql(fail_condition: str) -> str:
    return f"elt(int({fail_condition}) + 1, '{ATTAIN}', '{FAIL}')"


def _limit_lookup_sql(limits: Sequence[Limit]) -> str:
    """Build SQL that looks up a row's limit in an array covering every label combination.

    A chain of conditions would grow with the number of limits until Spark's generated code for the
    scan was too large for the JVM to compile. None represents any label not used in ``limits``.
    """
    dimensions, index_sql = [], "0"
    for name in ("season", "site_type", "orw"):
        labels = sorted({getattr(limit, name) for limit in limits} - {None})
        dimensions.append([None, *labels])
        if labels:
            position_sql = (
                f"array_position(array({', '.join(map(quoted, labels))}), {name})"
            )
            index_sql = (
                f"({index_sql}) * {len(labels) + 1} + coalesce({position_sql}, 0)"
            )
    lookup_values = (
        next(
            (f"{limit.value}D" for limit in limits if limit.covers(*combination)),
            "NULL",
        )
        for combination in itertools.product(*dimensions)
    )
    return f"get(array({', '.join(lookup_values)}), int({index_sql}))"
