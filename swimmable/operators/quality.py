"""Data quality checks on the input tables that explain dropped or double-counted samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.results import (
    all_true,
    is_analyte,
    is_finite,
    is_usable,
    is_valid,
)
from swimmable.functions.seasons import (
    calendar_season,
    in_period,
    season_of,
    watershed_season,
)
from swimmable.labels import LAKE, OUTSTANDING, STREAM
from swimmable.operators.individual_sample import INSTANCE_KEY
from swimmable.operators.joins import lookup_join
from swimmable.operators.joins import null_safe_join
from swimmable.operators.periods import with_instance
from swimmable.operators.samples import standard_site_type
from swimmable.operators.skew import find_hot_keys
from swimmable.operators.windows import with_group_totals
from swimmable.rules import Rules
from swimmable.sources.tables import MonitoringTables
from swimmable.workspace import materialize

# Stages at which a measurement can exit the individual-sample method, in evaluation order.
FUNNEL_STAGES = (
    "OTHER_PARAMETER",
    "NOT_USABLE",
    "NO_SITE",
    "NO_UNIT",
    "OUT_OF_PERIOD",
    "BAD_RESULT",
    "THIN_SEASON",
    "POOLED",
)


def profile_measurements(measurements: DataFrame, rules: Rules) -> DataFrame:
    """Count suspect values and compute the result range for each raw parameter name."""
    finite_result = F.when(is_finite(), F.col("result_value"))
    return measurements.groupBy("parameter_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_usable(rules)).alias("n_usable"),
        F.count_if(finite_result.isNull()).alias("n_no_result"),
        F.count_if(finite_result < 0).alias("n_negative"),
        F.count_if(finite_result == 0).alias("n_zero"),
        F.count_if(F.isnull("date_sampled")).alias("n_no_date"),
        F.count_if(F.col("date_sampled") > F.to_date("loaded_at")).alias("n_future"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min(finite_result).alias("min_result"),
        F.max(finite_result).alias("max_result"),
    )


def find_duplicates(measurements: DataFrame) -> DataFrame:
    """Return measurements that duplicate an earlier one on station, parameter, date and result."""
    dedup_keys = ["station_id", "parameter_name", "date_sampled", "result_value"]
    normalized = measurements.dropna(subset=dedup_keys).withColumns(
        {name: F.lower(F.trim(name)) for name in ("station_id", "parameter_name")}
    )
    first_loaded = F.min(F.struct("loaded_at", "measurement_id"))
    grouped = with_group_totals(
        normalized,
        find_hot_keys(normalized, dedup_keys),
        {"original": first_loaded, "group_size": F.count("*")},
    )
    duplicates = grouped.filter("measurement_id != original.measurement_id")
    return duplicates.selectExpr(
        "measurement_id", "original.measurement_id AS original_id", "group_size"
    )


def audit_stations(monitoring: MonitoringTables) -> DataFrame:
    """Count each station's rows in the three tables and flag missing matches or join fan-out."""
    n_units = F.count_distinct(F.struct("au")).alias("n_units")
    counts = [
        monitoring.measurements.groupBy("station_id").agg(
            F.count("*").alias("n_measurements")
        ),
        monitoring.sites.groupBy("station_id").agg(F.count("*").alias("n_site_rows")),
        monitoring.station_units.groupBy("station_id").agg(
            F.count("*").alias("n_unit_rows"), n_units
        ),
    ]
    stations = reduce(
        lambda left, right: left.join(right, "station_id", "full"), counts
    )
    finding = (
        F.when(F.expr("n_site_rows = 0"), "NO_SITE")
        .when(F.expr("n_unit_rows = 0"), "NO_UNIT")
        .when(F.expr("n_site_rows > 1 OR n_unit_rows > n_units"), "REPEATED")
        .when(F.expr("n_units > 1"), "SHARED")
        .when(F.expr("n_measurements = 0"), "UNSAMPLED")
        .otherwise("OK")
    )
    n_joined = F.expr("n_measurements * n_site_rows * n_unit_rows")
    stations_with_id = stations.dropna(subset="station_id").fillna(0)
    return stations_with_id.withColumns({"n_joined": n_joined, "finding": finding})


def check_unit_attributes(
    sites: DataFrame, station_units: DataFrame, rules: Rules
) -> DataFrame:
    """Check whether each unit's stations agree on the attributes that determine its limit."""
    site_type_counts = (
        sites.dropna(subset="station_id")
        .groupBy("station_id", standard_site_type("station_type").alias("site_type"))
        .agg(F.count("*").alias("n_rows"))
    )
    joined = lookup_join(station_units, site_type_counts, ["station_id"])
    is_small_watershed = F.nanvl("ws_sqmi", F.lit(None)) < rules.small_watershed_sqmi
    return joined.groupBy("au").agg(
        F.sum("n_rows").alias("n_rows"),
        all_true(F.col("site_type") == STREAM).alias("all_stream"),
        all_true(F.col("site_type") == LAKE).alias("all_lake"),
        all_true(F.col("orw") == OUTSTANDING).alias("all_orw"),
        all_true(is_small_watershed).alias("all_small"),
        F.count_distinct(F.struct("site_type", "orw")).alias("n_kinds"),
    )


def compute_attrition_funnel(monitoring: MonitoringTables, rules: Rules) -> DataFrame:
    """Count the measurements that exit the individual-sample method at each of ``FUNNEL_STAGES``.

    Measurements with the same station, season instance and row-level check results exit at the
    same stage, so they are pre-aggregated into cohorts before the joins to the station tables.
    """
    cohorts = materialize(_count_cohorts(monitoring.measurements, rules))
    lookup_tables = {"has_site": monitoring.sites, "has_unit": monitoring.station_units}
    pooled = _get_pooled_cohorts(cohorts, monitoring, rules)
    flagged = null_safe_join(
        cohorts, pooled, ["station_id", "season", "instance"], "left"
    )
    for flag, table in lookup_tables.items():
        stations = table.select("station_id", F.lit(True).alias(flag)).distinct()
        flagged = flagged.join(stations, "station_id", "left")

    failed_check = F.col("fault")
    stage = (
        F.when(failed_check.isin("OTHER_PARAMETER", "NOT_USABLE"), failed_check)
        .when(F.isnull("has_site"), "NO_SITE")
        .when(F.isnull("has_unit"), "NO_UNIT")
        .when(failed_check.isNotNull(), failed_check)
        .when(F.isnull("pooled"), "THIN_SEASON")
        .otherwise("POOLED")
    )
    sizes = [
        f"coalesce(sum(size) FILTER (WHERE stage = '{name}'), 0)"
        for name in FUNNEL_STAGES
    ]
    totals = flagged.withColumn("stage", stage).selectExpr(
        f"array({', '.join(sizes)}) AS sizes"
    )
    stages = totals.select("sizes", F.posexplode(F.lit(list(FUNNEL_STAGES))))
    return stages.selectExpr(
        "pos + 1 AS stage_num",
        "col AS stage",
        "sizes[pos] AS n_measurements",
        "aggregate(slice(sizes, pos + 2, size(sizes)), 0L, (a, b) -> a + b) AS n_remaining",
    )


def _count_cohorts(measurements: DataFrame, rules: Rules) -> DataFrame:
    """Count measurements by station and first failed check (``fault``).

    Measurements that pass every check are also grouped by season and instance.
    """
    checks = {
        "OTHER_PARAMETER": is_analyte(rules),
        "NOT_USABLE": is_usable(rules),
        "OUT_OF_PERIOD": in_period("date_sampled", rules.period),
        "BAD_RESULT": is_valid(),
    }
    failed_check = F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    passes_checks = F.isnull("fault")
    return (
        with_instance(measurements, "date_sampled", rules)
        .withColumn("fault", failed_check)
        .groupBy(
            "station_id",
            "fault",
            F.when(passes_checks, season_of("date_sampled", rules)).alias("season"),
            F.when(passes_checks, F.col("instance")).alias("instance"),
        )
        .agg(F.count("*").alias("size"))
    )


def _get_pooled_cohorts(
    cohorts: DataFrame, monitoring: MonitoringTables, rules: Rules
) -> DataFrame:
    """Return the stations and instances whose valid cohort is pooled by at least one pairing."""
    sites = monitoring.sites.withColumn("site_type", standard_site_type("station_type"))
    unit_cohorts = materialize(
        cohorts.filter(F.isnull("fault"))
        .join(sites, "station_id")
        .join(monitoring.station_units, "station_id")
        .withColumn("season", watershed_season(rules))
        .select(*INSTANCE_KEY, "station_id", "size")
    )
    hot_keys = find_hot_keys(unit_cohorts, INSTANCE_KEY)
    return (
        with_group_totals(unit_cohorts, hot_keys, {"n_sample": F.sum("size")})
        .filter(F.col("n_sample") >= rules.min_season_samples)
        .select("station_id", calendar_season().alias("season"), "instance")
        .distinct()
        .withColumn("pooled", F.lit(True))
    )
