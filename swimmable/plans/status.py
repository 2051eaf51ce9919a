"""Reports built on cycle verdicts: unit and basin status, data gaps, listings and changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swimmable.operators import changes, individual_sample, status
from swimmable.operators.assessment import (
    compute_cycle_verdicts,
    explode_by_cycle,
    get_rules_covering_periods,
)
from swimmable.operators.register import (
    REGISTER_SCHEMA,
    initialize_register,
    apply_cycle_to_register,
)
from swimmable.operators.samples import get_cycle_samples
from swimmable.plans.inputs import read_samples
from swimmable.rules import DEFAULT_RULES, Period, Rules
from swimmable.sources.csv_files import write_csv
from swimmable.sources.stored import KeyedTable
from swimmable.sources.tables import (
    DATED_PRIOR_LISTINGS,
    LOADED_MEASUREMENTS,
    MonitoringTables,
)
from swimmable.workspace import materialize, resolve_output_folder


def unit_status(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute an overall status for every known unit and flag where the two methods disagree."""
    monitoring = MonitoringTables.read(spark, data_dir)
    verdicts = compute_cycle_verdicts(monitoring, rules)
    return status.unit_status(verdicts, monitoring.station_units)


def basin_attainment_rollup(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count failing, attaining and unassessed units by basin, by region and in total."""
    monitoring = MonitoringTables.read(spark, data_dir)
    verdicts = compute_cycle_verdicts(monitoring, rules)
    return status.roll_up_by_basin(verdicts, monitoring.station_units)


def data_gap_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List the units and seasons that have no verdict, with the reason, to plan future sampling.

    The unit and season columns are also written as CSV to the ``gaps`` folder.
    """
    monitoring = MonitoringTables.read(spark, data_dir)
    samples = get_cycle_samples(monitoring, rules)
    gaps = materialize(status.find_data_gaps(samples, monitoring.station_units, rules))
    folder = resolve_output_folder(spark, output_dir, "gaps")
    write_csv(gaps.select("au", "season"), folder / "gaps", ["AU", "Season"])
    return gaps


def update_listing_register(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the cycle's verdicts into the register of failing units, and return the register.

    The first run initializes it from the prior listings. A unit is NEW or RETAINED if it fails, a
    DELIST_CANDIDATE if it was listed and now attains, and CARRIED if it has no verdict.
    """
    folder = resolve_output_folder(spark, output_dir, "register")
    register = KeyedTable(folder / "register", REGISTER_SCHEMA, ["au"])
    if not register.versions.is_finished(0):
        register.upsert(
            0, initialize_register(DATED_PRIOR_LISTINGS.read(spark, data_dir))
        )
    verdicts = compute_cycle_verdicts(MonitoringTables.read(spark, data_dir), rules)
    updated = apply_cycle_to_register(register.read(), verdicts, rules.cycle_year)
    register.update_to(materialize(updated))
    return register.read().drop("added_in")


def cycle_verdict_changes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each pairing's exceedance rate and verdict with those of the previous cycle."""
    previous_year = rules.previous_cycle_year
    current_year = rules.cycle_year
    periods = {
        previous_year: Period.of_cycle(previous_year),
        current_year: rules.period,
    }
    rules = get_rules_covering_periods(rules, periods)
    samples = explode_by_cycle(read_samples(spark, data_dir, rules), periods)
    rates = individual_sample.assess(samples, rules, by=["cycle_year"])
    return changes.compare_cycle_rates(rates, previous_year, current_year)


def late_data_verdict_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    cutoff: date = date(2023, 5, 1),
) -> DataFrame:
    """Flag the verdicts changed by late-arriving results, loaded on or after ``cutoff``."""
    samples = get_cycle_samples(
        MonitoringTables.read(spark, data_dir, LOADED_MEASUREMENTS), rules
    )
    return changes.diff_late_arrival_verdicts(samples, cutoff, rules)
