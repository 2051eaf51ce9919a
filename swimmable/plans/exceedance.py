"""Reports for the individual-sample method, which assesses the rate of samples exceeding a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.functions.results import is_usable
from swimmable.functions.seasons import in_period, instance_label
from swimmable.labels import PAIRING
from swimmable.operators import individual_sample, statistics, what_if
from swimmable.operators.samples import (
    prepare_assessable_samples,
    locate,
    get_reusable_samples,
)
from swimmable.plans.inputs import read_samples
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.tables import DRAFT_CRITERIA, MonitoringTables


def individual_sample_assessment(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assess each pairing by the exceedance rate of its pooled samples.

    Only summers or winters with at least eight samples are pooled. An exceedance rate of 25% or
    more fails; a pairing with no applicable limit is UNASSESSED.
    """
    return individual_sample.assess(read_samples(spark, data_dir, rules), rules)


def individual_sample_detail(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the samples pooled by the individual-sample method, with their season labels."""
    samples = get_reusable_samples(MonitoringTables.read(spark, data_dir), rules)
    return individual_sample.build_detail(samples, rules)


def individual_sample_by_year(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assess each calendar year separately, to identify failing years that pooling would mask."""
    classified = individual_sample.classify(read_samples(spark, data_dir, rules), rules)
    with_year = classified.withColumn("sample_year", F.year("collection_date"))
    yearly_counts = individual_sample.aggregate_counts(
        with_year, [*PAIRING, "sample_year"]
    )
    eligible_years = yearly_counts.filter(individual_sample.has_enough_samples(rules))
    return individual_sample.with_verdict(eligible_years, rules)


def season_sample_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count samples, stations and dates per pairing and season instance, and check the sample minimum."""
    classified = individual_sample.classify(read_samples(spark, data_dir, rules), rules)
    counts = classified.groupBy(*individual_sample.INSTANCE_KEY).agg(
        F.count("*").alias("n_sample"),
        F.count_distinct("site_id").alias("n_stations"),
        # A season instance spans at most a year, so the collected set of dates stays small.
        F.size(F.collect_set("collection_date")).cast("bigint").alias("n_dates"),
    )
    return counts.select(
        *PAIRING,
        instance_label(rules).alias("season_instance"),
        "n_sample",
        "n_stations",
        "n_dates",
        individual_sample.has_enough_samples(rules).alias("eligible"),
    )


def exceedance_follow_up(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the time from an exceedance to the station's next sample and next compliant sample."""
    return statistics.compute_follow_up_intervals(
        read_samples(spark, data_dir, rules), rules
    )


def station_influence(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each station's contribution to its pairing's verdict, and the leave-one-out result."""
    return what_if.assess_leave_one_station_out(
        read_samples(spark, data_dir, rules), rules
    )


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    min_samples: tuple[int, ...] = (5, 8, 10),
    fail_percent: tuple[int, ...] = (10, 25, 40),
    limit_percent: tuple[int, ...] = (50, 100, 200),
) -> DataFrame:
    """Count failures for each combination of minimum sample count, failure threshold and limit scale."""
    grid = what_if.SettingsGrid(min_samples, fail_percent, limit_percent)
    return what_if.run_sensitivity_analysis(
        read_samples(spark, data_dir, rules), grid, rules
    )


def assess_draft_criteria(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assess every analyte under each proposed rule set in the draft criteria table."""
    sample_filter = in_period("date_sampled", rules.period) & is_usable(rules)
    samples = prepare_assessable_samples(
        locate(MonitoringTables.read(spark, data_dir), sample_filter), rules
    )
    return what_if.assess_under_criteria(
        samples, DRAFT_CRITERIA.read(spark, data_dir), rules
    )


def bootstrap_failure_probability(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure each verdict's robustness using the probability that a bootstrap resample fails."""
    rates = individual_sample_assessment(spark, data_dir, rules=rules)
    return what_if.with_failure_probability(rates, rules)
