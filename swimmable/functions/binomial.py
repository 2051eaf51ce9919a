"""The upper tail of the binomial distribution as a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def binomial_tail_probability(
    successes: Column, trials: Column, prob: Column
) -> Column:
    """Return P(X >= ``successes``) for X ~ Binomial(``trials``, ``prob``).

    Requires 1 <= ``successes`` <= ``trials``. Terms are scaled relative to the term at the mode and
    summed outwards from it until the remainder is below double precision. This takes
    O(sqrt(trials)) steps, and the accuracy does not depend on the number of trials.
    """
    odds = prob / (1 - prob)
    mode = F.floor(trials * prob)
    n_terms = F.ceil(9 * F.sqrt(trials * prob * (1 - prob))) + 20

    def add_terms(
        initial: Column, counts: Column, ratio: Callable[[Column], Column]
    ) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * ratio(count)
            return _sums(
                term, acc["total"] + term, acc["tail"] + term * tail_indicator(count)
            )

        return F.aggregate(
            counts, initial, add_term, lambda acc: acc.withField("term", F.lit(1.0))
        )

    def tail_indicator(count: Column) -> Column:
        return (count >= successes).cast("double")

    sums = _sums(F.lit(1.0), F.lit(1.0), tail_indicator(mode))
    # The ratio is 0 at the first count outside [0, trials], so all subsequent terms are 0.
    above = F.sequence(mode + 1, mode + n_terms)
    below = F.sequence(mode - 1, mode - n_terms)
    sums = add_terms(sums, above, lambda count: (trials - count + 1) / count * odds)
    sums = add_terms(sums, below, lambda count: (count + 1) / (trials - count) / odds)
    tail_prob = F.transform(F.array(sums), lambda acc: acc["tail"] / acc["total"])[0]
    return F.when(prob.isin(0.0, 1.0), prob).otherwise(tail_prob)


def _sums(term: Column, total: Column, tail: Column) -> Column:
    return F.struct(term.alias("term"), total.alias("total"), tail.alias("tail"))
