"""Input readers shared by multiple jobs."""

from __future__ import annotations

import functools
import posixpath
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.functions.results import is_usable
from swimmable.operators.samples import get_cycle_samples, recode_site_types
from swimmable.operators.screening import get_failed_units, exclude_units
from swimmable.rules import Rules
from swimmable.sources.csv_files import read_prior_listings_csv, read_qc_failures_csv
from swimmable.sources.folders import Folder
from swimmable.sources.publication import Publication
from swimmable.sources.tables import (
    FAILURE_LIST,
    MEASUREMENTS,
    QC_FAILURES,
    SITE_TYPE_ALIASES,
    MonitoringTables,
    Table,
)
from swimmable.workspace import materialize


@dataclass(frozen=True)
class CleanupOptions:
    """Optional cleanup steps for a cycle's input.

    Attributes:
        recode_aliases: Map site type aliases to their canonical values.
        exclude_qc_failures: Exclude the failed units in the ``qc_failures`` table.
        failures_csv: Path to a CSV file of ``qc_failures`` records whose failed units are excluded.
        failure_list: Path to a list of units to exclude, written by ``distribution_qc_screen``.
    """

    recode_aliases: bool = False
    exclude_qc_failures: bool = False
    failures_csv: str | None = None
    failure_list: str | None = None

    @property
    def names(self) -> frozenset[str]:
        """The names of the enabled cleanup options."""
        return frozenset(name for name, setting in vars(self).items() if setting)


FULL_CLEANUP = CleanupOptions(recode_aliases=True, exclude_qc_failures=True)


def read_monitoring(
    spark: SparkSession, data_dir: str, rules: Rules, cleanup: CleanupOptions
) -> MonitoringTables:
    """Read a cycle's three monitoring tables and apply the requested cleanup steps."""
    monitoring = MonitoringTables.read(spark, data_dir)
    if cleanup.recode_aliases:
        sites = recode_site_types(
            monitoring.sites, SITE_TYPE_ALIASES.read(spark, data_dir)
        )
        sites = materialize(sites.selectExpr("station_id", "site_type AS station_type"))
        monitoring = replace(monitoring, sites=sites)

    exclusion_dfs = []
    if cleanup.exclude_qc_failures:
        exclusion_dfs.append(read_failed_units(spark, data_dir, rules))
    if cleanup.failures_csv:
        exclusion_dfs.append(
            read_failed_units(spark, data_dir, rules, cleanup.failures_csv)
        )
    if cleanup.failure_list:
        parent, name = posixpath.split(cleanup.failure_list.rstrip("/"))
        published_folder = Publication(Folder(spark, parent or ".")).locate(name)
        exclusion_dfs.append(
            FAILURE_LIST.conform(spark.read.parquet(published_folder.path))
        )
    if not exclusion_dfs:
        return monitoring
    filtered_station_units = exclude_units(
        monitoring.station_units, functools.reduce(DataFrame.union, exclusion_dfs)
    )
    return replace(monitoring, station_units=filtered_station_units)


def read_failed_units(
    spark: SparkSession, data_dir: str, rules: Rules, failures_csv: str | None = None
) -> DataFrame:
    """Read the units that failed external QC from ``failures_csv`` if set, or the stored table."""
    if failures_csv:
        return get_failed_units(read_qc_failures_csv(spark, failures_csv), rules)
    return get_failed_units(QC_FAILURES.read(spark, data_dir), rules)


def read_listings(
    spark: SparkSession, data_dir: str, table: Table, listings_csv: str | None
) -> DataFrame:
    """Read the units previously listed as failing from ``listings_csv`` if set, or ``table``."""
    if listings_csv:
        return read_prior_listings_csv(spark, listings_csv)
    return table.read(spark, data_dir)


def read_samples(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Read the assessable samples in the period of record."""
    return get_cycle_samples(MonitoringTables.read(spark, data_dir), rules)


def read_station_results(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Read usable measurements with a non-null station ID, for any parameter, date or result."""
    return MEASUREMENTS.read(spark, data_dir).filter(
        is_usable(rules) & F.isnotnull("station_id")
    )
