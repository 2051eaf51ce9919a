"""Load season periods with explicit start and end dates from a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from swimmable.calendars import CalendarError, SeasonPeriod
from swimmable.functions.text import year_first_date
from swimmable.rules import Rules
from swimmable.sources.csv_files import read_text_columns
from swimmable.sources.folders import Folder
from swimmable.sources.tables import CATALOG_PREFIX, SEASON_PERIODS

# Periods are collected into the rules. This limit allows one period per day for a century.
MAX_PERIODS = 36_525


def with_season_periods(spark: SparkSession, rules: Rules, path: str) -> Rules:
    """Return ``rules`` with periods loaded from CSV, Parquet or ``catalog:<table>``.

    The required columns are ``season_instance``, ``start_date`` and ``end_date``, so the output of
    the ``season_periods`` job can be edited and read back. Rows are deduplicated. Periods from all
    years are kept, since some jobs also apply the rules to other cycles. Raises ``CalendarError``
    on missing values, overlapping periods or more than ``MAX_PERIODS`` periods.
    """
    periods_df = SEASON_PERIODS.conform(_read_periods(spark, path))
    rows = periods_df.distinct().orderBy("start_date").take(MAX_PERIODS + 1)
    if len(rows) > MAX_PERIODS:
        raise CalendarError(f"{path} lists more than {MAX_PERIODS} periods")
    periods = tuple(SeasonPeriod(*row) for row in rows)
    return replace(rules, calendar=replace(rules.calendar, periods=periods))


def _read_periods(spark: SparkSession, path: str) -> DataFrame:
    if path.startswith(CATALOG_PREFIX):
        return spark.table(path.removeprefix(CATALOG_PREFIX))
    if not any(name.lower().endswith(".csv") for name in Folder(spark, path).sizes()):
        return spark.read.parquet(path)
    raw_df = read_text_columns(spark, path)
    date_cols = (
        name
        for name in raw_df.columns
        if SEASON_PERIODS.columns.get(name.lower()) == "date"
    )
    return raw_df.withColumns({name: year_first_date(name) for name in date_cols})
