"""Run both assessment methods with a single scan of the samples and two shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.seasons import calendar_season, in_period
from swimmable.functions.sums import sum_columns
from swimmable.labels import FAIL, GEOMETRIC_MEAN, INDIVIDUAL_SAMPLE, PAIRING
from swimmable.operators import geometric_mean, individual_sample, network_windows
from swimmable.operators.individual_sample import INSTANCE_KEY, build_count_aggregates
from swimmable.operators.samples import get_cycle_samples
from swimmable.quirks import Quirk
from swimmable.rules import Period, Rules
from swimmable.sources.tables import MonitoringTables

# The pairing key without season. No group in either method spans more than one water body.
WATER_BODY_KEY = ("au", "site_type", "orw")
SUM_KEY = (*INSTANCE_KEY, "collection_date")
VERDICT_COLUMNS = (*PAIRING, "assessment", "method")


def sample_sums(
    samples: DataFrame, rules: Rules, by: Sequence[str] = (), quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Aggregate assessable samples by ``SUM_KEY`` into the counts and log terms both methods need.

    ``by`` lists extra grouping columns that identify independent assessments.
    """
    # Daily granularity is only needed where the geometric mean applies.
    day = F.when(geometric_mean.in_scope(quirks), F.col("collection_date"))
    log_terms = geometric_mean.build_log_terms(quirks)
    return (
        individual_sample.classify(samples, rules, quirks)
        .withColumns({"collection_date": day, **log_terms})
        .groupBy(*by, *SUM_KEY)
        .agg(*build_count_aggregates(quirks), *sum_columns(*log_terms))
    )


def aggregate_daily_sums(summed: DataFrame, quirks: Quirk = Quirk.NONE) -> DataFrame:
    """Roll up ``sample_sums`` to match the output of ``geometric_mean.aggregate_daily_totals``."""
    scoped_sums = summed.filter(geometric_mean.in_scope(quirks)).withColumn(
        "season", calendar_season()
    )
    # Repartition by pairing so the downstream window functions need no further shuffle.
    grouped_by_day = scoped_sums.repartition(*PAIRING).groupBy(*geometric_mean.DAY_KEY)
    return grouped_by_day.agg(
        *sum_columns(*geometric_mean.build_log_terms(quirks)),
        F.sum("n_sample").alias("n_day"),
    )


def summarize_instances(
    summed: DataFrame,
    rules: Rules,
    by: Sequence[str] = (),
    quirks: Quirk = Quirk.NONE,
    signed: bool = False,
) -> DataFrame:
    """Roll up ``sample_sums`` into each instance's counts and statistics for windows ending in it.

    If ``signed`` is set, a key may have multiple rows, some of which are retractions.
    """
    # Rows per water body are now bounded by the calendar, so one shuffle serves all later steps.
    partition_cols = ("au",) if Quirk.UNIT_MINIMUM in quirks else WATER_BODY_KEY
    daily_sums = summed.repartition(*by, *partition_cols).withColumns(
        {"season": calendar_season(), "own_season": F.col("season")}
    )
    daily_sums = daily_sums.withColumn("hash", geometric_mean.pairing_hash(by))
    window_keys = ["hash", *by]
    date_window = geometric_mean.date_ordered_window(window_keys)
    # A stream with stations in small and large watersheds has two rows per day but one window.
    extra_cols = {"day_before": F.lag("collection_date").over(date_window)}
    is_window_end = F.expr(
        "collection_date IS NOT NULL AND NOT day_before <=> collection_date"
    )
    if signed:
        # Skip windows ending on a day whose samples were all retracted.
        extra_cols["n_day"] = F.sum("n_sample").over(date_window.rangeBetween(0, 0))
        is_window_end &= F.col("n_day") > 0
    return (
        geometric_mean.with_windows(
            daily_sums, rules, window_keys, quirks, **extra_cols
        )
        .withColumn("geomean", F.when(is_window_end, F.col("geomean")))
        .withColumn("fails", geometric_mean.verdict("geomean", rules, quirks) == FAIL)
        .withColumn("season", F.col("own_season"))
        .groupBy(*by, *INSTANCE_KEY)
        .agg(
            *build_count_aggregates(quirks),
            F.count("geomean").alias("n_windows"),
            F.count_if("fails").alias("n_failing"),
            F.max("geomean").alias("max_geomean"),
        )
    )


def compute_results_from_sums(
    summed: DataFrame,
    rules: Rules,
    by: Sequence[str] = (),
    quirks: Quirk = Quirk.NONE,
    signed: bool = False,
) -> DataFrame:
    """Compute ``results`` from ``sample_sums`` rows, with windows partitioned by pairing."""
    methods = F.array(
        F.when(
            individual_sample.has_enough_samples(rules, by, quirks), INDIVIDUAL_SAMPLE
        ),
        F.when(F.isnotnull("max_geomean"), GEOMETRIC_MEAN),
    )
    is_geomean = F.col("method") == GEOMETRIC_MEAN
    max_geomean = F.max("max_geomean").alias("max_geomean")
    pooled = (
        summarize_instances(summed, rules, by, quirks, signed)
        .withColumn("methods", methods)
        .withColumn("method", F.explode("methods"))
        .filter(F.isnotnull("method"))
        .withColumn(
            "season", F.when(is_geomean, calendar_season()).otherwise(F.col("season"))
        )
        .groupBy(*by, *PAIRING, "method")
        .agg(
            *build_count_aggregates(quirks),
            *sum_columns("n_windows", "n_failing"),
            max_geomean,
        )
    )
    geomean_verdict = geometric_mean.verdict("max_geomean", rules, quirks)
    assessed = individual_sample.with_verdict(pooled, rules, quirks).withColumn(
        "assessment", F.when(is_geomean, geomean_verdict).otherwise(F.col("assessment"))
    )
    return assessed.dropna(subset="assessment") if quirks else assessed


def results(
    samples: DataFrame,
    rules: Rules,
    by: Sequence[str] = (),
    quirks: Quirk = Quirk.NONE,
    summed: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pairing and ``method`` that has a verdict, with its counts and statistic.

    ``samples`` must have been prepared with the same ``quirks``. Pass their precomputed
    ``sample_sums`` as ``summed`` to save a scan.
    """
    if Quirk.WINDOW not in quirks:
        summed = sample_sums(samples, rules, by, quirks) if summed is None else summed
        return compute_results_from_sums(summed, rules, by, quirks)
    if by:
        raise ValueError(
            "windows that count the whole network allow only one assessment at a time"
        )
    sample_counts = (
        individual_sample.classify(samples, rules, quirks) if summed is None else summed
    )
    rate_results = individual_sample.summarize(sample_counts, rules, quirks=quirks)
    geomean_results = network_windows.assess(samples, rules, quirks).dropna(
        subset="assessment"
    )
    return rate_results.withColumn("method", F.lit(INDIVIDUAL_SAMPLE)).unionByName(
        geomean_results.withColumn("method", F.lit(GEOMETRIC_MEAN)),
        allowMissingColumns=True,
    )


def verdicts(samples: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Return one verdict per pairing and method. The methods are not merged and may disagree."""
    return results(samples, rules, by).select(*by, *VERDICT_COLUMNS)


def compute_cycle_verdicts(monitoring: MonitoringTables, rules: Rules) -> DataFrame:
    return verdicts(get_cycle_samples(monitoring, rules), rules)


def get_rules_covering_periods(rules: Rules, periods: dict[int, Period]) -> Rules:
    """Return a copy of ``rules`` with the shortest period of record covering all ``periods``."""
    start = min(period.start for period in periods.values())
    end = max(period.end for period in periods.values())
    return replace(rules, period=Period(start, end))


def explode_by_cycle(samples: DataFrame, periods: dict[int, Period]) -> DataFrame:
    """Explode samples to one row per matching ``cycle_year``, to assess all cycles in one pass."""
    years = [
        F.when(in_period("collection_date", period), year)
        for year, period in periods.items()
    ]
    return samples.withColumn("cycle_year", F.explode(F.array(*years))).dropna(
        subset="cycle_year"
    )
