"""Validate laboratory deliveries and merge them into the measurement table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimmable.functions.text import (
    censored_side,
    plain_number,
    seconds_to_days,
    year_first_date,
)
from swimmable.operators.joins import lookup_join
from swimmable.sources.tables import LAB_DELIVERIES, MEASUREMENTS

UPSERT = "UPSERT"
DELETE = "DELETE"
OK = "OK"

ACCEPTED_COLUMNS = (
    "delivery_id",
    "sent_at",
    "lab_code",
    "change_kind",
    *MEASUREMENTS.columns,
)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries and count them in ``n_copies``. Redeliveries are exact duplicates."""
    return deliveries.groupBy(*LAB_DELIVERIES.columns).agg(
        F.count("*").alias("n_copies")
    )


def validate(deliveries: DataFrame, sites: DataFrame) -> DataFrame:
    """Parse ``date_sampled`` and ``result_value``; ``status`` is the first failed check, or OK."""
    stations = sites.dropna(subset="station_id").selectExpr(
        "station_id", "true AS known"
    )
    joined = lookup_join(
        deliveries,
        stations.distinct(),
        ["station_id"],
        "left",
        spread_by=["delivery_id"],
    )
    parsed = joined.withColumns(
        {
            "date_sampled": year_first_date("date_text"),
            "result_value": plain_number("result_text"),
        }
    )
    change_kind = F.col("change_kind")
    status = (
        F.when(change_kind.isNull() | ~change_kind.isin(UPSERT, DELETE), "BAD_KIND")
        .when(F.isnull("measurement_id"), "NO_ID")
        .when(change_kind == DELETE, OK)
        .when(F.isnull("known"), "UNKNOWN_STATION")
        .when(F.isnull("date_sampled"), "BAD_DATE")
        .when(censored_side("result_text") != 0, "CENSORED")
        .when(F.isnull("result_value"), "BAD_RESULT")
        .otherwise(OK)
    )
    return parsed.withColumn("status", status).drop("known")


def latest(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each measurement, breaking ties by highest ``delivery_id``.

    Spark keeps only one row per measurement from each task before the shuffle.
    """
    latest_first_window = Window.partitionBy("measurement_id").orderBy(
        F.desc("sent_at"), F.desc("delivery_id")
    )
    ranked = deliveries.withColumn("age", F.row_number().over(latest_first_window))
    return ranked.filter("age = 1").drop("age")


def get_net_changes(deliveries: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each measurement, which determines its final state."""
    accepted = validate(deduplicate_deliveries(deliveries), sites).filter(
        F.col("status") == OK
    )
    return latest(accepted.select(*ACCEPTED_COLUMNS))


def get_replaced_rows(measurements: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the existing measurements that ``changes`` update or delete."""
    return measurements.join(changes, "measurement_id", "semi")


def apply_changes(measurements: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes from ``get_net_changes``, adding ``origin`` and ``delivery_id``.

    The large table is filtered by the changed ids rather than outer-joined, which avoids shuffling
    it as long as those ids fit in a broadcast.
    """
    unchanged = measurements.join(changes, "measurement_id", "anti").selectExpr(
        *MEASUREMENTS.columns, "'KEPT' AS origin", "cast(NULL AS bigint) AS delivery_id"
    )
    existing = get_replaced_rows(measurements, changes).selectExpr(
        "measurement_id", "true AS stored"
    )
    origin = F.when(F.col("stored"), "UPDATED").otherwise("INSERTED")
    upserts = (
        changes.filter(F.col("change_kind") == UPSERT)
        .join(existing, "measurement_id", "left")
        .select(*MEASUREMENTS.columns, origin.alias("origin"), "delivery_id")
    )
    return unchanged.unionByName(upserts)


def month_sent() -> Column:
    """Return the first day of the month in which a delivery was sent."""
    return F.trunc(F.to_date("sent_at"), "month")


def sent_in(month: date) -> Column:
    """Return a filter for ``month_sent() == month`` that supports predicate pushdown."""
    start = f"TIMESTAMP_NTZ '{month}'"
    return F.expr(f"sent_at >= {start} AND sent_at < {start} + INTERVAL 1 MONTH")


def summarize_hold_times(deliveries: DataFrame) -> DataFrame:
    """Summarize days from sampling to analysis per laboratory, over deduplicated deliveries."""
    deduplicated = deliveries.select("delivery_id", "lab_code", "hold_time").distinct()
    return (
        deduplicated.withColumn("days", seconds_to_days("hold_time"))
        .groupBy("lab_code")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count("days").alias("n_readable"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )
