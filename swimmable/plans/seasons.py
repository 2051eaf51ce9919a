"""Daily and seasonal reports on sampling effort and results over the period of record."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.calendars import SeasonCalendar
from swimmable.labels import GEOMETRIC_MEAN, VERDICT_KEY
from swimmable.operators import assessment, calendar, statistics
from swimmable.plans.cycle import extract_cycle_samples
from swimmable.plans.inputs import read_samples
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder
from swimmable.sources.season_periods import with_season_periods
from swimmable.sources.tables import MEASUREMENTS
from swimmable.workspace import materialize, resolve_output_folder

# Overrides for the "listed" trial calendar: two summers start late and one ends early.
SEASON_BOUND_OVERRIDES = {
    "Secondary2": {"end": date(2019, 5, 19)},
    "Primary2": {"start": date(2019, 5, 20)},
    "Primary3": {"start": date(2020, 6, 15)},
    "Primary4": {"end": date(2021, 7, 31)},
}


def assess_season_calendars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    first_primary_day: str = "",
    last_primary_day: str = "",
    periods_table: str | None = None,
) -> DataFrame:
    """Run the cycle with alternative season calendars and write verdict and rate files for each.

    Given a first or last PRIMARY day (e.g. ``05-15``), a table of season periods, or rules with a
    non-default calendar, the cycle runs with that calendar, named ``own``. Otherwise three trial
    calendars are compared: ``mid_month``, ``winter`` and ``listed``. Returns every verdict with the
    number of samples or windows assessed and the number over the limit.
    """
    if periods_table:
        rules = with_season_periods(spark, rules, periods_table)
    primary_bounds = {
        "first_primary_day": first_primary_day,
        "last_primary_day": last_primary_day,
    }
    overrides = {bound: day for bound, day in primary_bounds.items() if day}
    if overrides or rules.calendar != DEFAULT_RULES.calendar:
        calendars = {"own": replace(rules.calendar, **overrides)}
    else:
        calendars = build_trial_calendars(spark)
    folder = resolve_output_folder(spark, output_dir, "calendars")
    return publish_calendars(
        read_samples(spark, data_dir, rules), rules, calendars, folder
    )


def publish_calendars(
    samples: DataFrame,
    rules: Rules,
    calendars: Mapping[str, SeasonCalendar],
    folder: Folder,
) -> DataFrame:
    """Assess the given calendars in one pass over the samples and publish each to a subfolder."""
    projected = samples.select(
        *assessment.WATER_BODY_KEY, "ws_sqmi", "collection_date", "result_value"
    )
    calendar_samples = calendar.explode_by_calendar(projected, rules, calendars)
    results = materialize(
        assessment.results(calendar_samples, rules, by=["calendar_name"])
    )
    for name, definition in calendars.items():
        calendar_results = results.filter(F.col("calendar_name") == name)
        CycleFiles(folder / name).publish(
            calendar_results, replace(rules, calendar=definition)
        )
    return results.selectExpr(
        "calendar_name",
        *VERDICT_KEY,
        f"if(method = '{GEOMETRIC_MEAN}', n_windows, n_sample) AS n_judged",
        f"if(method = '{GEOMETRIC_MEAN}', n_failing, n_exceed) AS n_over",
        "assessment",
    )


def build_trial_calendars(spark: SparkSession) -> dict[str, SeasonCalendar]:
    """Build three calendars: mid-month bounds, a season spanning year end, and explicit periods."""
    default_periods = calendar.get_season_periods(spark, DEFAULT_RULES)
    adjusted_periods = (
        replace(period, **SEASON_BOUND_OVERRIDES.get(period.name, {}))
        for period in default_periods
    )
    return {
        "mid_month": SeasonCalendar("05-15", "09-15"),
        "winter": SeasonCalendar("11-01", "03-31"),
        "listed": SeasonCalendar(periods=tuple(adjusted_periods)),
    }


def season_calendar(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per day in the period of record, with its season and sampling effort."""
    return calendar.summarize_daily_effort(MEASUREMENTS.read(spark, data_dir), rules)


def season_periods(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the period's season instances with their date ranges, sample counts and unit counts."""
    return calendar.summarize_instance_effort(
        extract_cycle_samples(spark, data_dir, rules=rules), rules
    )


def season_geometric_means(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each unit's geometric mean for every season instance in which it was sampled."""
    return statistics.compute_instance_geomeans(
        extract_cycle_samples(spark, data_dir, rules=rules), rules
    )
