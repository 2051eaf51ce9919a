"""What-if analysis of individual-sample verdicts under different limits, settings or samples."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimmable.functions.binomial import binomial_tail_probability
from swimmable.functions.verdicts import rate_verdict
from swimmable.labels import NONE, PAIRING
from swimmable.operators import individual_sample
from swimmable.operators.individual_sample import INSTANCE_KEY
from swimmable.operators.joins import lookup_join
from swimmable.operators.periods import with_instance
from swimmable.operators.skew import find_hot_keys
from swimmable.operators.windows import with_group_totals
from swimmable.rules import Rules
from swimmable.workspace import materialize


@dataclass(frozen=True)
class SettingsGrid:
    """Parameter grid of minimum sample counts, failing rates and limit scaling percentages."""

    min_samples: tuple[int, ...]
    fail_percent: tuple[int, ...]
    limit_percent: tuple[int, ...]

    def rows(self) -> Column:
        """Return an expression that generates one row per combination, one column per setting."""
        settings = vars(self)
        combinations = sorted(set(itertools.product(*settings.values())))
        structs = ", ".join(f"struct{combination}" for combination in combinations)
        return F.expr(f"inline(array({structs}))").alias(*settings)


def run_sensitivity_analysis(
    samples: DataFrame, grid: SettingsGrid, rules: Rules
) -> DataFrame:
    """Count the assessed and failing pairings for each combination in ``grid``.

    Samples are aggregated once against all scaled limits; only the counts are exploded.
    """
    value = F.col("result_value")
    limit = F.col("limit")
    exceedance_entries = [
        entry
        for percent in set(grid.limit_percent)
        for entry in (F.lit(percent), F.count_if(value > limit * percent / 100))
    ]
    instances = (
        individual_sample.classify(samples, rules)
        .filter(limit.isNotNull())
        .groupBy(*INSTANCE_KEY)
        .agg(
            F.count("*").alias("n_sample"),
            F.create_map(*exceedance_entries).alias("n_above"),
        )
    )
    settings = list(vars(grid))
    is_failing = F.expr(
        "100 * sum(n_above[limit_percent]) >= fail_percent * sum(n_sample)"
    )
    units = (
        instances.filter(F.col("n_sample") >= min(grid.min_samples))
        .repartition("au")
        .select("*", grid.rows())
        .filter("n_sample >= min_samples")
        .groupBy(*settings, *PAIRING)
        .agg(is_failing.alias("fails"))
        .groupBy(*settings, "au")
        .agg(F.count("*").alias("n_assessed"), F.count_if("fails").alias("n_fail"))
    )
    totals = units.groupBy(*settings).agg(
        F.sum("n_assessed").alias("n_assessed"),
        F.sum("n_fail").alias("n_fail"),
        F.expr("count_if(n_fail > 0 AND au IS NOT NULL)").alias("n_units_failing"),
    )
    combinations = samples.sparkSession.range(1).select(grid.rows())
    return combinations.join(totals, settings, "left").fillna(0)


def assess_under_criteria(
    samples: DataFrame, criteria: DataFrame, rules: Rules
) -> DataFrame:
    """Assess samples of any analyte against each rule set in the ``criteria`` table.

    Samples are counted against every matching rule. The lowest ``rule_id`` in each rule set
    is selected afterwards, once per pairing instead of once per sample.
    """
    scope_columns = ("season", "site_type", "orw")
    criteria_lookup = criteria.selectExpr(
        "rule_set",
        "rule_id",
        "criterion",
        "lower(parameter_name) AS analyte",
        *(f"{name} AS for_{name}" for name in scope_columns),
    )
    instance_samples = with_instance(samples, "collection_date", rules)
    keyed_samples = instance_samples.withColumn("analyte", F.lower("parameter_name"))
    counts = (
        lookup_join(
            keyed_samples, criteria_lookup, ["analyte"], spread_by=["measurement_id"]
        )
        .filter(
            " AND ".join(
                f"(for_{name} IS NULL OR for_{name} = {name})" for name in scope_columns
            )
        )
        .selectExpr("*", "1 AS n_sample", "int(result_value > criterion) AS n_exceed")
    )
    verdicts = individual_sample.summarize(
        counts, rules, by=["rule_set", "analyte", "rule_id"]
    )
    precedence_window = Window.partitionBy("rule_set", "analyte", *PAIRING).orderBy(
        "rule_id"
    )
    return (
        verdicts.withColumn("place", F.row_number().over(precedence_window))
        .filter("place = 1")
        .select(
            "rule_set",
            "analyte",
            *PAIRING,
            "rule_id",
            "n_sample",
            "n_exceed",
            "assessment",
        )
    )


def assess_leave_one_station_out(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return each station's contribution to its pairing's counts, and the verdict without it.

    Excluding a station removes its counts from each instance, or the whole instance if the
    remaining samples fall below the minimum. These counts are subtracted from the pairing's
    totals, which avoids a self-join of the stations.
    """
    classified = individual_sample.classify(samples, rules).dropna(subset="limit")
    counts = materialize(
        individual_sample.aggregate_counts(classified, [*INSTANCE_KEY, "site_id"])
    )
    pooled = with_group_totals(
        counts,
        find_hot_keys(counts, INSTANCE_KEY),
        {"instance_samples": F.sum("n_sample"), "instance_exceed": F.sum("n_exceed")},
    ).filter(F.col("instance_samples") >= rules.min_season_samples)
    has_enough_remaining = (
        F.col("instance_samples") - F.col("n_sample") >= rules.min_season_samples
    )
    stations = materialize(
        pooled.withColumn("survives", has_enough_remaining)
        .groupBy(*PAIRING, F.col("site_id").alias("station_id"))
        .agg(
            F.sum("n_sample").alias("n_sample"),
            F.sum("n_exceed").alias("n_exceed"),
            F.expr("sum(if(survives, n_sample, instance_samples))").alias(
                "lost_samples"
            ),
            F.expr("sum(if(survives, n_exceed, instance_exceed))").alias("lost_exceed"),
        )
    )
    ranked = lookup_join(
        stations,
        _rank_exceedance_counts(stations),
        [*PAIRING, "n_exceed"],
        spread_by=["station_id"],
        n_facts="n_stations",
    )
    leave_one_out_rate = (
        "try_divide(all_exceed - lost_exceed, all_samples - lost_samples)"
    )
    return ranked.select(
        *PAIRING,
        "station_id",
        "n_sample",
        "n_exceed",
        "exceed_rank",
        rate_verdict("all_exceed / all_samples", rules).alias("assessment"),
        rate_verdict(leave_one_out_rate, rules, without_rate=NONE).alias(
            "assessment_without"
        ),
    )


def with_failure_probability(rates: DataFrame, rules: Rules) -> DataFrame:
    """Add the probability that a resample of each pairing's pooled samples would fail.

    A draw either exceeds the limit or does not, so the bootstrap distribution is binomial. It is
    evaluated directly, without random sampling or a second pass over the samples.
    """
    n_sample = F.col("n_sample")
    rounded = F.round(n_sample * rules.failing_rate).cast("bigint")
    failing_count = F.when(rounded / n_sample >= rules.failing_rate, rounded).otherwise(
        rounded + 1
    )
    probability = binomial_tail_probability(
        F.col("failing_count"), n_sample, F.col("exceed_rate")
    )
    return (
        rates.dropna(subset="exceed_rate")
        .withColumn("failing_count", failing_count)
        .select(
            *PAIRING,
            "n_sample",
            "n_exceed",
            "assessment",
            probability.alias("fail_probability"),
        )
    )


def _rank_exceedance_counts(stations: DataFrame) -> DataFrame:
    """Rank the distinct exceedance counts within each pairing and add the pairing's totals.

    Ranking distinct counts instead of stations keeps window partitions small for large units.
    """
    pairing_window = Window.partitionBy(*PAIRING)
    n_stations = F.count("*")
    n_preceding = (
        F.sum(n_stations).over(pairing_window.orderBy(F.desc("n_exceed"))) - n_stations
    )
    return stations.groupBy(*PAIRING, "n_exceed").agg(
        n_stations.alias("n_stations"),
        (n_preceding + 1).cast("int").alias("exceed_rank"),
        F.sum(F.sum("n_sample")).over(pairing_window).alias("all_samples"),
        F.sum(F.sum("n_exceed")).over(pairing_window).alias("all_exceed"),
    )
