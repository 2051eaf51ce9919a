"""Assessment methods with quirks enabled, for auditing the verdicts they produced.

These functions take extracted samples because quirks also determine which samples are assessable.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.verdicts import worst_verdict
from swimmable.labels import VERDICT_KEY
from swimmable.operators import assessment, individual_sample, network_windows
from swimmable.operators.reruns import ScenarioRunner
from swimmable.operators.samples import prepare_assessable_samples
from swimmable.quirks import Quirk
from swimmable.rules import Rules


def compute_exceedance_rates(extracted: DataFrame, rules: Rules) -> DataFrame:
    """Compute individual-sample counts, rate and verdict for each pairing with pooled samples."""
    samples = prepare_assessable_samples(extracted, rules, Quirk.ALL)
    return individual_sample.assess(samples, rules, quirks=Quirk.ALL)


def compute_geometric_means(extracted: DataFrame, rules: Rules) -> DataFrame:
    """Compute geometric-mean results for each pairing that has a sample with a full window."""
    return network_windows.assess(
        prepare_assessable_samples(extracted, rules, Quirk.ALL), rules, Quirk.ALL
    )


def build_geomean_detail(extracted: DataFrame, rules: Rules) -> DataFrame:
    """Return sample-level detail for the pairings in ``compute_geometric_means``.

    Every sample has its span; dense samples also have their window width and mean.
    """
    return network_windows.build_detail(
        prepare_assessable_samples(extracted, rules, Quirk.ALL), rules, Quirk.ALL
    )


def results(extracted: DataFrame, rules: Rules, quirks: Quirk = Quirk.ALL) -> DataFrame:
    """Return one row per pairing and ``method`` that has a verdict, with the method's statistics."""
    return assessment.results(
        prepare_assessable_samples(extracted, rules, quirks), rules, quirks=quirks
    )


def diff_unit_statuses(as_written: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the units and methods whose overall status differs between two sets of verdicts."""
    combined = as_written.withColumnRenamed("assessment", "as_written").unionByName(
        corrected.withColumnRenamed("assessment", "corrected"), allowMissingColumns=True
    )
    status_aggs = (
        worst_verdict(name).alias(name) for name in ("as_written", "corrected")
    )
    return (
        combined.groupBy("au", "method")
        .agg(*status_aggs)
        .filter("as_written != corrected")
    )


def attribute_changes_to_quirks(
    extracted: DataFrame, rules: Rules, scenarios: Sequence[Quirk]
) -> DataFrame:
    """Return the verdicts changed, added or removed by each ``quirk`` in ``scenarios``."""
    runner = ScenarioRunner(extracted, rules)
    runs = {quirks.name: runner.verdicts(quirks) for quirks in (Quirk.NONE, *scenarios)}
    labelled_runs = (
        verdicts.withColumn("run", F.lit(name)) for name, verdicts in runs.items()
    )
    by_run = F.map_from_entries(F.collect_list(F.struct("run", "assessment"))).alias(
        "by_run"
    )
    verdicts = (
        functools.reduce(DataFrame.union, labelled_runs)
        .groupBy(*VERDICT_KEY)
        .agg(by_run)
    )
    comparison = verdicts.withColumn("quirk", F.explode(F.lit(list(runs)))).selectExpr(
        "quirk",
        *VERDICT_KEY,
        f"by_run['{Quirk.NONE.name}'] AS corrected",
        "by_run[quirk] AS with_quirk",
    )
    return comparison.filter("NOT corrected <=> with_quirk")
