"""Geometric-mean method reports, which assess lakes and outstanding waters over rolling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.labels import PAIRING
from swimmable.operators import geometric_mean, rolling
from swimmable.operators.samples import get_reusable_samples
from swimmable.plans.inputs import read_samples
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.tables import MonitoringTables


def geometric_mean_assessment(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assess lakes and outstanding waters using the rolling geometric mean at each sampling date.

    A window covers a sampling date and the preceding 30 days, and needs at least five samples.
    A pairing fails if any window's mean is at or above the seasonal limit.
    """
    return geometric_mean.assess(read_samples(spark, data_dir, rules), rules)


def geometric_mean_detail(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each sample of the assessed waters with its span in days and rolling geometric mean."""
    samples = get_reusable_samples(
        MonitoringTables.read(spark, data_dir), rules, geometric_mean.in_scope()
    )
    return rolling.build_detail(samples, rules)


def geometric_mean_windows(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List every valid window with its geometric mean and verdict, before aggregation."""
    daily_totals = geometric_mean.aggregate_daily_totals(
        read_samples(spark, data_dir, rules)
    )
    return geometric_mean.list_valid_windows(
        geometric_mean.with_windows(daily_totals, rules), rules
    )


def gm_data_sufficiency(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each lake or outstanding water was sampled often enough to be assessed."""
    return rolling.check_data_sufficiency(read_samples(spark, data_dir, rules), rules)


def undersampled_groups(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find out-of-scope pairings with fewer samples across all years than one window requires."""
    out_of_scope_samples = read_samples(spark, data_dir, rules).filter(
        ~geometric_mean.in_scope()
    )
    counts = out_of_scope_samples.groupBy(*PAIRING).agg(F.count("*").alias("n_sample"))
    return counts.filter(F.col("n_sample") < rules.min_window_samples)


def trailing_sample_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the samples in each window, within its pairing and across all pairings."""
    return rolling.count_trailing_samples(read_samples(spark, data_dir, rules), rules)


def rolling_geomean_by_width(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each sample's geometric mean over a variable-width row frame.

    The frame ends at the current row and has as many rows as the sample's date window. When a day
    has multiple samples, the frame can extend further back than the date window.
    """
    return rolling.compute_variable_window_means(
        read_samples(spark, data_dir, rules), rules
    )


def rolling_geomean_last5(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a trailing five-sample geometric mean to cross-check the date-window means."""
    return rolling.compute_fixed_window_means(
        read_samples(spark, data_dir, rules), rules
    )


def gm_every_window_comparison(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show how ending a window on every calendar day inflates counts and changes verdicts."""
    daily_totals = geometric_mean.aggregate_daily_totals(
        read_samples(spark, data_dir, rules)
    )
    return geometric_mean.compare_with_every_window(daily_totals, rules)


def gm_failure_episodes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the periods when a pairing's rolling geometric mean stayed at or above the limit."""
    daily_totals = geometric_mean.aggregate_daily_totals(
        read_samples(spark, data_dir, rules)
    )
    return geometric_mean.find_failure_episodes(daily_totals, rules)


def gm_worst_window_samples(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the measurements in each failing pairing's highest-mean window as verdict evidence."""
    return geometric_mean.get_worst_window_samples(
        read_samples(spark, data_dir, rules), rules
    )
