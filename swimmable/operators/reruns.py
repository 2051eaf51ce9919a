"""Rerun the cycle under different combinations of quirks, reusing shared intermediate results.

Most samples are unaffected by any quirk, so they are aggregated once. Each run applies its quirks
to the remaining samples and adds them in. Runs with the same quirks for a method share its results.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.seasons import calendar_season
from swimmable.labels import GEOMETRIC_MEAN, INDIVIDUAL_SAMPLE, PAIRING, SMALL_WATERSHED
from swimmable.operators import geometric_mean, individual_sample, network_windows
from swimmable.operators.assessment import (
    VERDICT_COLUMNS,
    aggregate_daily_sums,
    sample_sums,
)
from swimmable.operators.individual_sample import COUNTS, INSTANCE_KEY
from swimmable.operators.joins import null_safe_join
from swimmable.operators.samples import is_altered_by, prepare_assessable_samples
from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.workspace import materialize

_RATE_QUIRKS = Quirk.ALL & ~(Quirk.WINTER | Quirk.WATERSHED | Quirk.WINDOW)
_GEOMEAN_QUIRKS = Quirk.ALL & ~(Quirk.WINTER | Quirk.WATERSHED | Quirk.UNIT_MINIMUM)


class ScenarioRunner:
    """Compute verdicts for a materialized sample extract under any combination of quirks."""

    def __init__(self, extracted: DataFrame, rules: Rules) -> None:
        self._extracted, self._rules = extracted, rules
        self._alterable = materialize(extracted.filter(is_altered_by(Quirk.ALL)))
        unaffected = prepare_assessable_samples(
            extracted.filter(~is_altered_by(Quirk.ALL)), rules
        )
        self._plain_sums = materialize(sample_sums(unaffected, rules))
        self._plain_counts = materialize(
            individual_sample.aggregate_counts(self._plain_sums, INSTANCE_KEY)
        )
        self._rates = functools.cache(
            lambda quirks: materialize(self._pooled_counts(quirks))
        )
        self._means = functools.cache(
            lambda quirks: materialize(self._highest_means(quirks))
        )

    def verdicts(self, quirks: Quirk) -> DataFrame:
        """Return the cycle's verdict for each pairing and method under the given quirks."""
        rate_verdicts = self._rate_verdicts(quirks).withColumn(
            "method", F.lit(INDIVIDUAL_SAMPLE)
        )
        verdict_expr = geometric_mean.verdict("max_geomean", self._rules, quirks)
        mean_verdicts = self._means(quirks & _GEOMEAN_QUIRKS).withColumns(
            {"assessment": verdict_expr, "method": F.lit(GEOMETRIC_MEAN)}
        )
        return rate_verdicts.unionByName(
            mean_verdicts.select(*VERDICT_COLUMNS).dropna(subset="assessment")
        )

    def _rate_verdicts(self, quirks: Quirk) -> DataFrame:
        counts = self._rates(quirks & _RATE_QUIRKS)
        if Quirk.WATERSHED in quirks:
            # This quirk removes the limit from entire pairings, so pooling is unaffected.
            has_limit = F.col("season") != SMALL_WATERSHED
            counts = counts.withColumn("n_exceed", F.when(has_limit, F.col("n_exceed")))
        rates = individual_sample.with_verdict(counts, self._rules, quirks)
        return rates.select(*PAIRING, "assessment")

    def _pooled_counts(self, quirks: Quirk) -> DataFrame:
        rules = self._rules
        base_counts = self._plain_counts
        classified = individual_sample.classify(
            prepare_assessable_samples(self._alterable, rules, quirks), rules, quirks
        )
        combined_counts = base_counts.union(classified.select(base_counts.columns))
        rates = individual_sample.summarize(combined_counts, rules, quirks=quirks)
        return rates.select(*PAIRING, *COUNTS)

    def _highest_means(self, quirks: Quirk) -> DataFrame:
        rules = self._rules
        in_scope = geometric_mean.in_scope(quirks)
        scenario_sums = sample_sums(
            prepare_assessable_samples(self._alterable, rules, quirks),
            rules,
            quirks=quirks,
        )
        missing_terms = {
            term: F.lit(0)
            for term in scenario_sums.columns
            if term not in self._plain_sums.columns
        }
        sums = scenario_sums.unionByName(
            self._plain_sums.withColumns(missing_terms)
        ).filter(in_scope)
        if Quirk.WINDOW in quirks:
            samples = prepare_assessable_samples(self._extracted, rules, quirks)
            means = network_windows.assess(
                samples, rules, quirks, aggregate_daily_sums(sums, quirks)
            )
            return means.select(*PAIRING, "max_geomean")
        if not quirks:
            return _compute_max_geomeans(sums, rules, quirks)
        # Windows never span units, so only units with an altered sample need to be recomputed.
        affected_units = materialize(
            self._alterable.filter(is_altered_by(quirks)).select("au").distinct()
        )
        unaffected_means = null_safe_join(
            self._means(Quirk.NONE).filter(in_scope), affected_units, ["au"], "anti"
        )
        affected_sums = null_safe_join(sums, affected_units, ["au"], "semi")
        return unaffected_means.unionByName(
            _compute_max_geomeans(affected_sums, rules, quirks)
        )


def _compute_max_geomeans(sums: DataFrame, rules: Rules, quirks: Quirk) -> DataFrame:
    days = sums.withColumn("season", calendar_season())
    days = days.withColumn("hash", geometric_mean.pairing_hash())
    windows = geometric_mean.with_windows(days, rules, ["hash"], quirks)
    return (
        windows.groupBy("hash", *PAIRING)
        .agg(F.max("geomean").alias("max_geomean"))
        .drop("hash")
    )
