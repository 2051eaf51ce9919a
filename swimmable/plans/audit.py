"""Audit jobs for the verdicts issued under the original ("as written") rules.

``swimmable.Quirk`` lists how those rules deviate from the standard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swimmable.operators import as_written, assessment
from swimmable.operators.samples import prepare_assessable_samples
from swimmable.plans.cycle import assess_cycle, extract_cycle_samples
from swimmable.quirks import Quirk
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.workspace import materialize


def individual_sample_as_written(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reproduce the individual-sample results under the original rules, including known defects."""
    return as_written.compute_exceedance_rates(
        extract_cycle_samples(spark, data_dir, rules=rules), rules
    )


def geometric_mean_as_written(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reproduce the original geometric means, whose window sizes count other units' samples."""
    return as_written.compute_geometric_means(
        extract_cycle_samples(spark, data_dir, rules=rules), rules
    )


def geometric_mean_detail_as_written(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reproduce each sample's original day span and rolling mean, to verify a published report."""
    return as_written.build_geomean_detail(
        extract_cycle_samples(spark, data_dir, rules=rules), rules
    )


def assess_cycle_as_written(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the verdict and rate files under the original rules, for comparison."""
    return assess_cycle(
        spark, data_dir, output_dir=output_dir, rules=rules, quirks=Quirk.ALL
    )


def rule_profile_differences(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the units whose per-method status differs between the original and corrected rules."""
    samples = _extract_once(spark, data_dir, rules)
    corrected = assessment.verdicts(prepare_assessable_samples(samples, rules), rules)
    return as_written.diff_unit_statuses(as_written.results(samples, rules), corrected)


def quirk_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    scenarios: Sequence[str] = tuple(quirk.name for quirk in (*Quirk, Quirk.ALL)),
) -> DataFrame:
    """Return the verdicts that each quirk of the original rules changes, adds or removes.

    The cycle is rerun for each scenario: by default, each quirk alone and all quirks together.
    Combine quirks with ``|``, as in ``WINTER|MISSING``. The measurements are read only once.
    """
    scenario_quirks = [Quirk.named(scenario.split("|")) for scenario in scenarios]
    return as_written.attribute_changes_to_quirks(
        _extract_once(spark, data_dir, rules), rules, scenario_quirks
    )


def _extract_once(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Extract the samples, drop unused columns and materialize the result for reuse."""
    samples = extract_cycle_samples(spark, data_dir, rules=rules)
    return materialize(samples.drop("site_id", "parameter_name", "usability"))
