"""Compare assessments across cycles, corrections or a data cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimmable.labels import ATTAIN, FAIL, PAIRING, VERDICT_KEY
from swimmable.operators import assessment
from swimmable.operators.joins import null_safe_join
from swimmable.rules import Rules


def compare_cycle_rates(
    rates: DataFrame, previous_year: int, current_year: int
) -> DataFrame:
    """Compare each pairing's individual-sample result across two cycles and classify the change."""
    cycle_aggs = []
    for prefix, year in (("previous", previous_year), ("current", current_year)):
        is_cycle_year = F.col("cycle_year") == year
        cycle_aggs.append(
            F.max(F.when(is_cycle_year, F.col("exceed_rate"))).alias(f"{prefix}_rate")
        )
        cycle_aggs.append(
            F.max(F.when(is_cycle_year, F.col("assessment"))).alias(
                f"{prefix}_assessment"
            )
        )
    previous = F.col("previous_assessment")
    current = F.col("current_assessment")
    outcome = (
        F.when(previous.isNull(), "NEW")
        .when(current.isNull(), "LAPSED")
        .when(previous == current, "SAME")
        .when(current == FAIL, "DEGRADED")
        .otherwise("IMPROVED")
    )
    conclusive_rates = rates.filter(F.col("assessment").isin(ATTAIN, FAIL))
    return (
        conclusive_rates.groupBy(*PAIRING)
        .agg(*cycle_aggs)
        .withColumn("outcome", outcome)
    )


def diff_verdicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two sets of verdicts and label each row ADDED, REMOVED, CHANGED or SAME."""
    joined = null_safe_join(
        old.select(*VERDICT_KEY, F.col("assessment").alias("old_assessment")),
        new.select(*VERDICT_KEY, F.col("assessment").alias("new_assessment")),
        VERDICT_KEY,
        "full",
    )
    outcome = (
        F.when(F.isnull("old_assessment"), "ADDED")
        .when(F.isnull("new_assessment"), "REMOVED")
        .when(F.col("old_assessment") != F.col("new_assessment"), "CHANGED")
        .otherwise("SAME")
    )
    return joined.withColumn("outcome", outcome)


def rebuild_history(
    history: DataFrame, verdicts: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Rebuild the given units' SCD Type 2 ``history`` from their verdicts ``as_of`` each date.

    History before the first of ``as_of_dates`` is preserved. Contiguous intervals with the same
    assessment are merged into one version.
    """
    cutoff = F.lit(as_of_dates[0])
    date_array = F.lit(list(as_of_dates))
    prior_history = history.filter(
        F.isnull("valid_from") | (F.col("valid_from") < cutoff)
    ).select(
        *VERDICT_KEY,
        "assessment",
        "valid_from",
        F.least("valid_to", cutoff).alias("valid_to"),
    )
    next_date = F.get(
        date_array, F.array_position(date_array, F.col("as_of")).cast("int")
    )
    intervals = prior_history.union(
        verdicts.select(*VERDICT_KEY, "assessment", "as_of", next_date)
    )

    history_window = Window.partitionBy(*VERDICT_KEY).orderBy("valid_from")
    interval_end = F.struct("assessment", F.col("valid_to").alias("valid_from"))
    extends_previous = F.lag(interval_end).over(history_window) == F.struct(
        "assessment", "valid_from"
    )
    valid_range = F.struct("valid_from", "valid_to")
    return (
        intervals.withColumn("opens", F.when(extends_previous, 0).otherwise(1))
        .withColumn("version_num", F.sum("opens").over(history_window).cast("int"))
        .groupBy(*VERDICT_KEY, "version_num", "assessment")
        .agg(F.min(valid_range).alias("first"), F.max(valid_range).alias("last"))
        .select(
            *VERDICT_KEY,
            "version_num",
            "assessment",
            "first.valid_from",
            "last.valid_to",
        )
    )


def diff_late_arrival_verdicts(
    samples: DataFrame, cutoff: date, rules: Rules
) -> DataFrame:
    """Compare verdicts from samples loaded before ``cutoff`` with verdicts from all samples."""
    is_on_time = f"loaded_at < TIMESTAMP_NTZ '{cutoff}'"
    views = F.explode(
        F.expr(f"if({is_on_time}, array('cutoff', 'final'), array('final'))")
    )
    verdicts = assessment.verdicts(
        samples.withColumn("view", views), rules, by=["view"]
    )
    comparison = verdicts.groupBy(*VERDICT_KEY).agg(
        F.expr("max(assessment) FILTER (WHERE view = 'cutoff')").alias(
            "cutoff_assessment"
        ),
        F.expr("max(assessment) FILTER (WHERE view = 'final')").alias(
            "final_assessment"
        ),
    )
    return comparison.withColumn(
        "differs", F.expr("NOT cutoff_assessment <=> final_assessment")
    )
