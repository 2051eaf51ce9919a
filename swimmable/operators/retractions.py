"""Apply corrections as incremental additions and retractions to the sums both methods use.

A *reading* is a measurement's contribution to the cycle: a station, a date and a result, or null if
it contributes nothing. Readings and sums apply from their ``effective`` date, which is null for
those that apply from the start. The sums as of a date include all rows effective on or before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.functions.geomean import LOG_TERMS
from swimmable.functions.results import is_valid
from swimmable.operators import assessment, deliveries
from swimmable.operators.assessment import SUM_KEY, VERDICT_COLUMNS
from swimmable.operators.individual_sample import COUNTS
from swimmable.operators.joins import lookup_join
from swimmable.operators.samples import prepare_assessable_samples, in_cycle
from swimmable.rules import Rules
from swimmable.sources.tables import MonitoringTables

TERMS = (*COUNTS, *LOG_TERMS)
STATION_KEY = ("station_id", "site_type", "au", "ws_sqmi", "orw")

_READING_COLUMNS = ("station_id", "date_sampled", "result_value")


def extract_readings(measurements: DataFrame, rules: Rules) -> DataFrame:
    """Return the ``reading`` struct for each valid measurement in the cycle."""
    valid_measurements = measurements.filter(in_cycle(rules) & is_valid())
    return valid_measurements.select(
        "measurement_id", F.struct(*_READING_COLUMNS).alias("reading")
    )


def build_station_links(monitoring: MonitoringTables) -> DataFrame:
    """Map each known station to its units, with the samples produced per reading as ``n_links``."""
    sites = monitoring.sites.withColumnRenamed("station_type", "site_type")
    station_units = monitoring.station_units.withColumn("tied", F.lit(True))
    links = sites.dropna(subset="station_id").join(station_units, "station_id", "left")
    return links.groupBy(*STATION_KEY).agg(F.count("tied").alias("n_links"))


def align_changes_with_history(
    changes: DataFrame, history: DataFrame, effective_date: date, rules: Rules
) -> DataFrame:
    """Align each change from ``get_net_changes`` with its measurement's reading ``history``.

    Adds ``reading`` (the new reading), ``held`` (the stored row in effect on ``effective_date``)
    and ``until`` (the effective date of the next stored reading, or null if there is none).
    """
    version = F.struct("effective", "sent_at", "delivery_id", "batch", "reading")
    adjacent_versions = history.groupBy("measurement_id").agg(
        F.max(F.when(_is_effective_on(F.lit(effective_date)), version)).alias("held"),
        F.min(F.when(F.col("effective") > effective_date, F.col("effective"))).alias(
            "until"
        ),
    )
    has_reading = (
        (F.col("change_kind") == deliveries.UPSERT) & in_cycle(rules) & is_valid()
    )
    return changes.join(adjacent_versions, "measurement_id", "left").select(
        "measurement_id",
        F.lit(effective_date).alias("effective"),
        F.when(has_reading, F.struct(*_READING_COLUMNS)).alias("reading"),
        "sent_at",
        "delivery_id",
        "held",
        "until",
    )


def to_signed_readings(changes: DataFrame) -> DataFrame:
    """Expand each change into signed rows that add ``reading`` and retract ``displaced``.

    Both rows are reversed on the ``until`` date, if there is one.
    """
    boundaries = "(effective AS day, 1 AS turn), (until AS day, -1 AS turn)"
    signed_values = "(reading AS own, 1 AS side), (displaced AS own, -1 AS side)"
    return (
        changes.selectExpr("reading", "displaced", f"inline(array({boundaries}))")
        .selectExpr("day", "turn", f"inline(array({signed_values}))")
        .dropna(subset=["day", "own"])
        .selectExpr("day AS effective", "own.*", "turn * side AS sign")
    )


def compute_sum_deltas(signed: DataFrame, links: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate the output of ``to_signed_readings`` into deltas for each linked unit's sums."""
    linked_readings = lookup_join(
        signed, links.filter("n_links > 0"), ["station_id"]
    ).withColumns(
        {"collection_date": F.col("date_sampled"), "weight": F.expr("sign * n_links")}
    )
    sums_by_weight = assessment.sample_sums(
        prepare_assessable_samples(linked_readings, rules),
        rules,
        ["effective", "weight"],
    )
    weighted_sums = (F.expr(f"sum(weight * {term}) AS {term}") for term in TERMS)
    return sums_by_weight.groupBy(*SUM_KEY, "effective").agg(*weighted_sums)


def verdicts_on(dated_sums: DataFrame, days: Sequence[date], rules: Rules) -> DataFrame:
    """Return point-in-time verdicts, with each of ``days`` as an ``as_of`` date.

    ``dated_sums`` must contain all the sums for the units being assessed.
    """
    exploded = dated_sums.withColumn("as_of", F.explode(F.lit(list(days))))
    effective_sums = exploded.filter(_is_effective_on(F.col("as_of")))
    results = assessment.compute_results_from_sums(
        effective_sums, rules, by=["as_of"], signed=True
    )
    return results.select("as_of", *VERDICT_COLUMNS)


def _is_effective_on(day: Column) -> Column:
    return F.isnull("effective") | (F.col("effective") <= day)
