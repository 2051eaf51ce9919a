"""Detect quality-check (QC) failures, parse their labels and exclude the affected units."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.text import split_label
from swimmable.labels import NONE
from swimmable.operators.joins import lookup_join
from swimmable.rules import Rules


@dataclass(frozen=True)
class TemporalCoverage:
    """Coverage thresholds that a unit's samples must meet to represent the whole period.

    A unit needs ``min_dates`` sampling dates in ``min_years`` calendar years, and no single month
    may contain more than ``max_month_share`` of its samples.
    """

    min_dates: int = 5
    min_years: int = 2
    max_month_share: float = 0.5


def parse_qc_failures(qc_failures: DataFrame, rules: Rules) -> DataFrame:
    """Split each ``<unit>-<pollutant>`` entry and flag those that exclude their unit."""
    fields = split_label("pollutant_pairs", ["au", "pollutant", "surplus"])
    excludes_unit = fields["pollutant"].eqNullSafe(rules.qc_pollutant)
    return qc_failures.withColumns({**fields, "excludes_unit": excludes_unit})


def count_failures(qc_failures: DataFrame, rules: Rules) -> DataFrame:
    """Count entries per unit and pollutant; ``n_cut`` counts those truncated at a second hyphen."""
    return (
        parse_qc_failures(qc_failures, rules)
        .groupBy("au", "pollutant")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("surplus").alias("n_cut"),
            F.bool_or("excludes_unit").alias("excludes_unit"),
        )
    )


def get_failed_units(qc_failures: DataFrame, rules: Rules) -> DataFrame:
    """Return the units that failed QC for the assessed pollutant, one row per entry."""
    return parse_qc_failures(qc_failures, rules).filter("excludes_unit").select("au")


def exclude_units(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Return the rows whose ``au`` is null or not in ``units``."""
    return lookup_join(rows, units.dropna().distinct(), ["au"], "anti")


def with_exclusions(
    results: DataFrame, screening_failures: DataFrame, external_failures: DataFrame
) -> DataFrame:
    """Add ``excluded_by``, indicating which of the two failure lists contain each ``au``."""
    failures = screening_failures.selectExpr("au", "'SCREEN' AS list").union(
        external_failures.selectExpr("au", "'OUTSIDE'")
    )
    excluded_by = F.when(F.min("list") == F.max("list"), F.min("list")).otherwise(
        "BOTH"
    )
    exclusions = failures.groupBy("au").agg(excluded_by.alias("excluded_by"))
    return results.join(exclusions, "au", "left").fillna({"excluded_by": NONE})


def check_temporal_coverage(
    samples: DataFrame, thresholds: TemporalCoverage, rules: Rules
) -> DataFrame:
    """Flag whether each unit's coverage is ``adequate``, with a failure entry and reason if not."""
    monthly_counts = (
        samples.dropna(subset="au")
        .groupBy("au", F.trunc("collection_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_sample"),
            F.expr("bit_count(bit_or(shiftleft(1L, day(collection_date))))").alias(
                "n_dates"
            ),
        )
    )
    unit_coverage = monthly_counts.groupBy("au").agg(
        F.sum("n_sample").alias("n_sample"),
        F.sum("n_dates").alias("n_dates"),
        F.count_distinct(F.year("month")).alias("n_years"),
        (F.max("n_sample") / F.sum("n_sample")).alias("top_month_share"),
    )
    reason = (
        F.when(F.col("n_dates") < thresholds.min_dates, "too few dates")
        .when(
            F.col("top_month_share") > thresholds.max_month_share,
            "bunched in one month",
        )
        .when(F.col("n_years") < thresholds.min_years, "too few years")
    )
    failure_label = F.when(
        reason.isNotNull(), F.concat("au", F.lit(f"-{rules.qc_pollutant}"))
    )
    return unit_coverage.withColumns(
        {
            "adequate": reason.isNull(),
            "pollutant_pairs": failure_label,
            "qc_reason": reason,
        }
    )
