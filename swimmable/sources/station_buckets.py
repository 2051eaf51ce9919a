"""Bucket the monitoring tables by station so that they can be joined without a shuffle."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.text import quoted
from swimmable.operators.skew import find_hot_keys
from swimmable.sources.tables import (
    BUSY_STATIONS_PROPERTY,
    MEASUREMENTS,
    SITES,
    STATION_UNITS,
    MonitoringTables,
)


def store_by_station(
    monitoring: MonitoringTables, database: str, n_buckets: int
) -> None:
    """Create the three tables in a catalog ``database``, identically bucketed by ``station_id``.

    Jobs that read ``catalog:<database>`` then use bucketed joins for any number of stations.
    Measurements of skewed stations (hot keys) go to separate files, which the bucket's task skips
    and which are joined separately. These station IDs are recorded in a table property.
    """
    measurements = monitoring.measurements
    spark = monitoring.measurements.sparkSession
    hot_keys = find_hot_keys(measurements, ["station_id"])
    skewed_df = measurements.filter(hot_keys.matches)

    def repartition_by_station(df: DataFrame) -> DataFrame:
        return df.repartition(n_buckets, "station_id")

    tables = {
        SITES.name: repartition_by_station(monitoring.sites),
        STATION_UNITS.name: repartition_by_station(monitoring.station_units),
        MEASUREMENTS.name: repartition_by_station(
            measurements.filter(~hot_keys.matches)
        ).union(skewed_df),
    }
    for name, df in tables.items():
        writer = (
            df.write.format("parquet")
            .bucketBy(n_buckets, "station_id")
            .sortBy("station_id")
        )
        writer.saveAsTable(f"{database}.{name}")
    station_ids_literal = quoted(
        json.dumps(skewed_df.agg(F.sort_array(F.collect_set("station_id"))).first()[0])
    )
    set_clause = (
        f"SET TBLPROPERTIES ('{BUSY_STATIONS_PROPERTY}' = {station_ids_literal})"
    )
    spark.sql(f"ALTER TABLE {database}.{MEASUREMENTS.name} {set_clause}")
