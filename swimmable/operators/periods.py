"""Assign dates to season instances, which either recur yearly or are listed explicitly."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.functions.seasons import in_period, season_instance_id
from swimmable.rules import Rules

log = logging.getLogger(__name__)

_PERIODS_SCHEMA = "array<struct<instance: int, first_day: date, last_day: date>>"


def with_instance(rows: DataFrame, date_col: str, rules: Rules) -> DataFrame:
    """Add the id of the season ``instance`` that contains each row's ``date_col``.

    Dates outside the period of record, or outside every calendar period, share a null instance.
    """
    if rules.calendar.periods is None:
        instance = F.when(
            in_period(date_col, rules.period), season_instance_id(date_col, rules)
        )
        return rows.withColumn("instance", instance)
    return rows.join(
        F.broadcast(_explode_periods_to_days(rows.sparkSession, date_col, rules)),
        date_col,
        "left",
    )


def _explode_periods_to_days(
    spark: SparkSession, date_col: str, rules: Rules
) -> DataFrame:
    """Explode the listed periods to one row per day, turning the range join into a hash join.

    Periods never overlap, so there is at most one row for each day of the period of record.
    """
    record_period = rules.period
    for gap_start, gap_end in rules.calendar.gaps(
        record_period.start, record_period.end
    ):
        log.warning(
            "%s to %s is in no season period, and counts with all such days",
            gap_start,
            gap_end,
        )
    clipped = (
        (
            instance_id,
            max(period.start, record_period.start),
            min(period.end, record_period.end),
        )
        for instance_id, period in enumerate(rules.calendar.periods)
    )
    literals = (
        f"({n}, DATE '{start}', DATE '{end}')"
        for n, start, end in clipped
        if start <= end
    )
    periods = spark.sql(
        f"SELECT inline(cast(array({', '.join(literals)}) AS {_PERIODS_SCHEMA}))"
    )
    return periods.select(
        F.explode(F.sequence("first_day", "last_day")).alias(date_col), "instance"
    )
