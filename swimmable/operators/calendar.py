"""Calendar tables for the period of record, with sampling effort by day and season instance."""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.calendars import SeasonCalendar, SeasonPeriod
from swimmable.functions.seasons import instance_label, month_labels, season_of
from swimmable.operators.joins import null_safe_join
from swimmable.operators.periods import with_instance
from swimmable.operators.samples import in_cycle
from swimmable.operators.skew import find_hot_keys
from swimmable.rules import Rules
from swimmable.workspace import materialize

# Target number of rows per aggregation task, after samples are exploded by calendar.
ROWS_PER_TASK = 1_000_000


def build_calendar(spark: SparkSession, rules: Rules) -> DataFrame:
    """Build one row per ``calendar_date`` in the period of record, with its labels and season."""
    day = F.date_add(F.lit(rules.period.start), F.col("id").cast("int")).alias(
        "calendar_date"
    )
    labels = {
        **month_labels("calendar_date"),
        "season": season_of("calendar_date", rules),
    }
    days = (
        spark.range(0, rules.period.n_days, numPartitions=1)
        .select(day)
        .withColumns(labels)
    )
    days_with_instance = with_instance(days, "calendar_date", rules)
    return days_with_instance.withColumn("season_instance", instance_label(rules))


def get_season_periods(spark: SparkSession, rules: Rules) -> list[SeasonPeriod]:
    """Return season instances as periods clipped to the period of record, for editing or listing."""
    days = build_calendar(spark, rules).dropna(subset="instance")
    bounds = days.groupBy("season_instance").agg(
        F.min("calendar_date"), F.max("calendar_date")
    )
    return sorted(
        (SeasonPeriod(*row) for row in bounds.collect()),
        key=lambda period: period.start,
    )


def explode_by_calendar(
    samples: DataFrame, rules: Rules, calendars: Mapping[str, SeasonCalendar]
) -> DataFrame:
    """Explode samples to one row per ``calendar_name``, with its ``season`` and ``instance``.

    Samples are first repartitioned by unit, with the partition count based on the exploded row
    count. This keeps per-task aggregation state bounded as samples or calendars are added.
    """
    calendar_dfs = (
        build_calendar(samples.sparkSession, replace(rules, calendar=calendar))
        .selectExpr("calendar_date AS collection_date", "season", "instance")
        .withColumn("calendar_name", F.lit(name))
        for name, calendar in calendars.items()
    )
    # Safe to broadcast: one row per calendar and day of the period.
    days = F.broadcast(functools.reduce(DataFrame.union, calendar_dfs))
    samples = materialize(samples.drop("season"))
    required_partitions = math.ceil(samples.count() * len(calendars) / ROWS_PER_TASK)
    n_partitions = max(
        required_partitions, samples.sparkSession.sparkContext.defaultParallelism
    )
    hot_key_salt = F.when(
        find_hot_keys(samples, ["au"]).matches, F.col("collection_date")
    )
    return samples.repartition(n_partitions, "au", hot_key_salt).join(
        days, "collection_date"
    )


def summarize_daily_effort(measurements: DataFrame, rules: Rules) -> DataFrame:
    """Return the calendar with daily counts of usable analyte measurements and their stations."""
    effort = (
        measurements.filter(in_cycle(rules))
        .groupBy(F.col("date_sampled").alias("calendar_date"))
        .agg(
            F.count("*").alias("n_measurements"),
            F.count_distinct("station_id").alias("n_stations"),
        )
    )
    days = build_calendar(measurements.sparkSession, rules).drop("instance")
    # Safe to broadcast: both sides have at most one row per day of the period.
    return days.join(F.broadcast(effort), "calendar_date", "left").fillna(0)


def summarize_instance_effort(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return each season instance's date range within the period, with sample and unit counts.

    An explicitly listed period that spans both seasons gets one row per season.
    """
    instances = (
        build_calendar(samples.sparkSession, rules)
        .groupBy("instance", "season_instance", "season")
        .agg(
            F.min("calendar_date").alias("start_date"),
            F.max("calendar_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
        )
    )
    effort = (
        with_instance(samples, "collection_date", rules)
        .groupBy("instance", season_of("collection_date", rules).alias("season"))
        .agg(F.count("*").alias("n_sample"), F.count_distinct("au").alias("n_units"))
    )
    # Safe to broadcast: both sides have at most one row per day of the period.
    joined = null_safe_join(
        instances, F.broadcast(effort), ["instance", "season"], "left"
    )
    return joined.drop("instance").fillna(0)
