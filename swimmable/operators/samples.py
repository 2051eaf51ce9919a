"""Build samples by joining raw measurements to their site type and assessment unit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.functions.results import is_analyte, is_usable, is_valid, nan_to_null
from swimmable.functions.seasons import in_period, season_of
from swimmable.functions.text import quoted
from swimmable.labels import LAKE, OLD_LAKE
from swimmable.operators.joins import (
    fits_broadcast,
    lookup_join,
    null_safe_join,
    salted_join,
)
from swimmable.operators.key_filter import apply_bloom_filter
from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.sources.tables import MonitoringTables
from swimmable.workspace import materialize

SAMPLE_COLUMNS = (
    "au",
    "site_id",
    "site_type",
    "collection_date",
    "parameter_name",
    "result_value",
    "ws_sqmi",
    "orw",
    "measurement_id",
    "usability",
)

_SAMPLE_COLUMN_RENAMES = {
    "station_id": "site_id",
    "station_type": "site_type",
    "date_sampled": "collection_date",
}


def in_cycle(rules: Rules) -> Column:
    """Return a predicate for usable measurements of the analyte within the period of record."""
    return (
        in_period("date_sampled", rules.period) & is_analyte(rules) & is_usable(rules)
    )


def locate(monitoring: MonitoringTables, condition: Column) -> DataFrame:
    """Join the measurements matching ``condition`` to each site row and unit of their station.

    Measurements from unknown stations are dropped, and a border station contributes to both of
    its units. The station tables grow with the network, so they are broadcast only while small.
    Otherwise the measurements are shuffled once, with hot stations salted, unless the tables
    are bucketed by station.
    """
    measurements = monitoring.measurements.filter(condition & F.isnotnull("station_id"))
    sites = monitoring.sites
    units = monitoring.station_units
    if _can_broadcast_stations(monitoring):
        joined = measurements.join(F.broadcast(sites), "station_id")
        joined = joined.join(F.broadcast(units), "station_id")
    elif monitoring.busy_stations is not None:
        joined = _bucketed_join(measurements, sites, units, monitoring.busy_stations)
    else:
        stations = sites.join(units, "station_id")
        joined = salted_join(
            measurements, stations, ["station_id"], spread_by=["measurement_id"]
        )
    return joined.withColumnsRenamed(_SAMPLE_COLUMN_RENAMES)


def extract_samples(monitoring: MonitoringTables, rules: Rules) -> DataFrame:
    """Return the cycle's samples as recorded, including those with invalid results."""
    samples = locate(monitoring, in_cycle(rules))
    cleaned = samples.withColumns(
        {name: nan_to_null(name) for name in ("result_value", "ws_sqmi")}
    )
    return cleaned.select(*SAMPLE_COLUMNS)


def get_cycle_samples(
    monitoring: MonitoringTables, rules: Rules, quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Return the cycle's assessable samples with a ``season`` column."""
    return prepare_assessable_samples(
        locate(monitoring, in_cycle(rules)), rules, quirks
    )


def get_reusable_samples(
    monitoring: MonitoringTables,
    rules: Rules,
    condition: Column | str = "true",
    quirks: Quirk = Quirk.NONE,
) -> DataFrame:
    """Filter ``get_cycle_samples`` by ``condition``, materializing if the join needs a shuffle."""
    samples = get_cycle_samples(monitoring, rules, quirks).filter(condition)
    return samples if _can_broadcast_stations(monitoring) else materialize(samples)


def materialize_if_rescanned(
    monitoring: MonitoringTables, rules: Rules
) -> MonitoringTables:
    """Materialize the cycle's measurements if ``locate`` would scan them twice."""
    if _can_broadcast_stations(monitoring) or monitoring.busy_stations is not None:
        return monitoring
    materialized = materialize(monitoring.measurements.filter(in_cycle(rules)))
    return replace(monitoring, measurements=materialized)


def prepare_assessable_samples(
    samples: DataFrame, rules: Rules, quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Keep dated samples with a valid result, standardize the lake label and add ``season``."""
    filtered = samples.filter(F.isnotnull("collection_date"))
    columns = {
        "ws_sqmi": nan_to_null("ws_sqmi"),
        "season": season_of("collection_date", rules),
    }
    if Quirk.MISSING in quirks:
        columns["result_value"] = nan_to_null("result_value")
    else:
        filtered = filtered.filter(is_valid())
    if Quirk.LAKE_LABEL not in quirks:
        columns["site_type"] = standard_site_type("site_type")
    if Quirk.LEAP_DAY in quirks:
        columns["season"] = F.when(~_is_leap_day(), columns["season"])
    return filtered.withColumns(columns)


def is_altered_by(quirks: Quirk) -> Column:
    """Return whether any quirk affects a sample in ``prepare_assessable_samples``; never null."""
    altered = F.lit(False)
    if Quirk.MISSING in quirks:
        altered |= F.isnull("result_value") | ~is_valid()
    if Quirk.LAKE_LABEL in quirks:
        altered |= F.col("site_type") == OLD_LAKE
    if Quirk.LEAP_DAY in quirks:
        altered |= _is_leap_day()
    return F.coalesce(altered, F.lit(False))


def standard_site_type(column: str) -> Column:
    """The site type with the older label for lakes brought up to date."""
    return F.expr(f"if({column} = '{OLD_LAKE}', '{LAKE}', {column})")


def recode_site_types(sites: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``site_type`` from the alias lookup table, falling back to ``station_type``."""
    alias_lookup = aliases.select(
        F.col("alias_text").alias("station_type"), "site_type"
    )
    joined = lookup_join(
        sites, alias_lookup, ["station_type"], "left", spread_by=["station_id"]
    )
    return joined.withColumn("site_type", F.coalesce("site_type", "station_type"))


def filter_to_units(monitoring: MonitoringTables, units: DataFrame) -> MonitoringTables:
    """Filter the station-unit mappings to the distinct ``units``, and the sites to their stations.

    The mappings are materialized so that their actual size is known. A few units can then be
    selected from any number of measurements with a broadcast join. If there are too many units
    to broadcast, a Bloom filter drops most measurements from other stations before the shuffle.
    """
    station_units = materialize(
        null_safe_join(monitoring.station_units, units, ["au"], "semi")
    )
    sites = monitoring.sites
    if not fits_broadcast(sites):
        sites = materialize(sites.join(station_units, "station_id", "semi"))
    filtered = replace(monitoring, sites=sites, station_units=station_units)
    if _can_broadcast_stations(filtered):
        return filtered
    return replace(
        filtered,
        measurements=apply_bloom_filter(
            filtered.measurements, station_units, "station_id"
        ),
    )


def _bucketed_join(
    measurements: DataFrame,
    sites: DataFrame,
    units: DataFrame,
    hot_station_ids: Sequence[str],
) -> DataFrame:
    """Join the bucketed tables, using a broadcast join for the few hot stations."""
    # Each of these predicates lets the scan skip whole files.
    non_hot_filter = " AND ".join(
        [
            "true",
            *(f"station_id != {quoted(station_id)}" for station_id in hot_station_ids),
        ]
    )
    stations = sites.join(units, "station_id")
    joined = measurements.filter(non_hot_filter).join(
        stations.hint("shuffle_hash"), "station_id"
    )
    if not hot_station_ids:
        return joined
    hot_stations = F.broadcast(
        stations.filter(F.col("station_id").isin(*hot_station_ids))
    )
    return joined.union(measurements.join(hot_stations, "station_id"))


def _is_leap_day() -> Column:
    return F.expr("month(collection_date) = 2 AND day(collection_date) = 29")


def _can_broadcast_stations(monitoring: MonitoringTables) -> bool:
    return fits_broadcast(monitoring.sites) and fits_broadcast(monitoring.station_units)
