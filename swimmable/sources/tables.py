"""The input tables and their declared schemas.

A ``data_dir`` is a folder containing one ``<table>.parquet`` per table, or ``catalog:<database>``
for tables registered in the session's catalog.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CATALOG_PREFIX = "catalog:"

# Table property that marks the measurements as bucketed by station and lists the skewed stations.
BUSY_STATIONS_PROPERTY = "swimmable.busy_stations"


class SchemaError(ValueError):
    """A required input column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table's name and the data types of its required columns."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def with_columns(self, **columns: str) -> Table:
        """Return a copy of this table definition with additional required columns."""
        return Table(self.name, self.columns | columns)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns, validating the schema before any rows are scanned."""
        return self.conform(self.read_unchecked(spark, data_dir))

    def read_unchecked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if data_dir.startswith(CATALOG_PREFIX):
            return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{self.name}")
        return spark.read.parquet(f"{data_dir.rstrip('/')}/{self.name}.parquet")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns, or raise ``SchemaError`` listing every mismatch.

        Passing the schema to the reader is not enough: a missing column would be read as nulls,
        and every unit would silently lose its verdict.
        """
        actual_types = {name.lower(): dtype for name, dtype in rows.dtypes}
        mismatches = [
            (
                f"{name} is {actual_types[name]}, not {dtype}"
                if name in actual_types
                else f"{name} is missing"
            )
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")
        return rows.selectExpr(*self.columns)


MEASUREMENTS = Table(
    "measurements",
    {
        "measurement_id": "bigint",
        "station_id": "string",
        "date_sampled": "date",
        "parameter_name": "string",
        "result_value": "double",
        "usability": "string",
    },
)
LOADED_MEASUREMENTS = MEASUREMENTS.with_columns(loaded_at="timestamp_ntz")
FULL_MEASUREMENTS = LOADED_MEASUREMENTS.with_columns(remark="string")

SITES = Table("sites", {"station_id": "string", "station_type": "string"})

STATION_UNITS = Table(
    "station_units",
    {"station_id": "string", "au": "string", "ws_sqmi": "double", "orw": "string"},
)

LAB_DELIVERIES = Table(
    "lab_deliveries",
    {
        "delivery_id": "bigint",
        "sent_at": "timestamp_ntz",
        "lab_code": "string",
        "change_kind": "string",
        "measurement_id": "bigint",
        "station_id": "string",
        "date_text": "string",
        "parameter_name": "string",
        "result_text": "string",
        "usability": "string",
        "hold_time": "string",
    },
)

LEGACY_SAMPLES = Table(
    "legacy_samples",
    {
        "au": "string",
        "site_id": "string",
        "date_text": "string",
        "parameter_name": "string",
        "result_value": "double",
        "site_type": "string",
        "orw": "string",
        "ws_sqmi": "double",
    },
)

# These flat table columns are matched by position because their headers vary between exports.
LEGACY_POSITIONS = {1: "au", 3: "date_text", 7: "orw"}

QC_FAILURES = Table("qc_failures", {"pollutant_pairs": "string"})
QC_FAILURES_WITH_REASON = QC_FAILURES.with_columns(qc_reason="string")
FAILURE_LIST = Table("failure_list", {"au": "string"})

PRIOR_LISTINGS = Table("prior_listings", {"au": "string"})
DATED_PRIOR_LISTINGS = PRIOR_LISTINGS.with_columns(first_listed="int")
LEGACY_LISTINGS = Table("legacy_listings", {"au": "string"})

SITE_TYPE_ALIASES = Table(
    "site_type_aliases", {"alias_text": "string", "site_type": "string"}
)

SEASON_PERIODS = Table(
    "season_periods",
    {"season_instance": "string", "start_date": "date", "end_date": "date"},
)

DRAFT_CRITERIA = Table(
    "draft_criteria",
    {
        "rule_id": "bigint",
        "rule_set": "string",
        "parameter_name": "string",
        "season": "string",
        "site_type": "string",
        "orw": "string",
        "criterion": "double",
    },
)


@dataclass(frozen=True)
class MonitoringTables:
    """The three input tables of an assessment.

    If they are bucketed by station, ``busy_stations`` lists the skewed stations with too many rows
    for one task. It affects only the join strategy.
    """

    measurements: DataFrame
    sites: DataFrame
    station_units: DataFrame
    busy_stations: tuple[str, ...] | None = None

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, DataFrame)
        }

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, measurements: Table = MEASUREMENTS
    ) -> MonitoringTables:
        """Load the three tables concurrently, since file listing is slow."""
        tables = (measurements, SITES, STATION_UNITS)
        readers = [inheritable_thread_target(spark)(table.read) for table in tables]
        with ThreadPoolExecutor() as pool:
            dfs = list(pool.map(lambda read: read(spark, data_dir), readers))
        return cls(*dfs, _read_busy_stations(spark, data_dir))


def conform_legacy_samples(legacy_df: DataFrame) -> DataFrame:
    """Rename the positional columns of an earlier cycle's flat table and validate its schema."""
    names = [
        LEGACY_POSITIONS.get(position, name)
        for position, name in enumerate(legacy_df.columns, start=1)
    ]
    return LEGACY_SAMPLES.conform(legacy_df.toDF(*names))


def read_legacy_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_legacy_samples(LEGACY_SAMPLES.read_unchecked(spark, data_dir))


def _read_busy_stations(spark: SparkSession, data_dir: str) -> tuple[str, ...] | None:
    if not data_dir.startswith(CATALOG_PREFIX):
        return None
    table = f"{data_dir.removeprefix(CATALOG_PREFIX)}.{MEASUREMENTS.name}"
    stations_json = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
        BUSY_STATIONS_PROPERTY
    )
    return None if stations_json is None else tuple(json.loads(stations_json))
