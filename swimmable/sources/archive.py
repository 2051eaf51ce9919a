"""Measurement archive partitioned by sample year and analyte, so cycle reads prune partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.rules import Rules
from swimmable.sources.folders import Folder, CompletionMarker
from swimmable.sources.tables import FULL_MEASUREMENTS
from swimmable.workspace import materialize

UNKNOWN_ANALYTE = "unknown"
UNKNOWN_YEAR = -1

_YEAR_MARKER_PREFIX = "year_"


def normalize_analyte(parameter_name: Column) -> Column:
    name = F.lower(F.trim(parameter_name))
    return F.when(name != "", name).otherwise(UNKNOWN_ANALYTE)


def sample_year() -> Column:
    return F.coalesce(F.year("date_sampled"), F.lit(UNKNOWN_YEAR))


@dataclass(frozen=True)
class MeasurementArchive:
    """A Parquet table partitioned as ``sample_year=<year>/analyte=<name>``.

    Year is the top-level partition, so reloading a year overwrites one folder and drops any analyte
    that the year no longer has. A year is marked incomplete while it is being overwritten, and
    reading an archive or a year whose load has not completed raises an error.
    """

    folder: Folder

    def is_loaded(self) -> bool:
        """Return whether a full load has completed."""
        return self._whole.is_finished()

    def unfinished_years(self) -> list[int]:
        """Return the years whose reload did not complete."""
        incomplete = (
            marker.output
            for marker in CompletionMarker.all_in(self.folder)
            if not marker.is_finished()
        )
        return [
            int(name[len(_YEAR_MARKER_PREFIX) :])
            for name in incomplete
            if name.startswith(_YEAR_MARKER_PREFIX)
        ]

    def load_all(self, measurements: DataFrame) -> None:
        """Overwrite the entire archive."""
        self._whole.withdraw()
        rows = measurements.withColumn("sample_year", sample_year())
        _write(rows, self.folder, ["sample_year", "analyte"])
        self._whole.finish()

    def load_year(self, measurements: DataFrame, year: int) -> None:
        """Overwrite only the given year's partition with its rows from ``measurements``.

        The rows are staged first, so the existing partition stays readable if the source read fails.
        """
        if year == UNKNOWN_YEAR:
            year_filter = "date_sampled IS NULL"
        else:
            year_filter = f"date_sampled BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)"
        staged = materialize(measurements.filter(year_filter))
        self._year(year).withdraw()
        _write(staged, self.folder / f"sample_year={year}", ["analyte"])
        self._year(year).finish()

    def read(self) -> DataFrame:
        """Read all stored measurements, with ``sample_year`` and the full ``analyte`` name."""
        return self._scan().withColumn(
            "analyte", normalize_analyte(F.col("parameter_name"))
        )

    def read_cycle(self, rules: Rules) -> DataFrame:
        """Read only the partitions for the cycle's analyte and the years in its period."""
        first_year = rules.period.start.year
        last_year = rules.period.end.year
        year_filter = F.col("sample_year").between(first_year, last_year)
        analyte_filter = F.col("analyte") == _analyte_partition_value(
            F.lit(rules.parameter)
        )
        measurements = self._scan(range(first_year, last_year + 1)).filter(
            year_filter & analyte_filter
        )
        return measurements.drop("sample_year", "analyte")

    def _scan(self, years: range | None = None) -> DataFrame:
        self._whole.require()
        for year in self.unfinished_years():
            if years is None or year in years:
                self._year(year).require()
        schema = f"{FULL_MEASUREMENTS.schema}, sample_year int, analyte string"
        return self.folder.spark.read.schema(schema).parquet(self.folder.path)

    @property
    def _whole(self) -> CompletionMarker:
        return CompletionMarker(self.folder, "archive")

    def _year(self, year: int) -> CompletionMarker:
        return CompletionMarker(self.folder, f"{_YEAR_MARKER_PREFIX}{year}")


def _analyte_partition_value(parameter_name: Column) -> Column:
    """Return the analyte name if it is filesystem-safe, otherwise a sanitized prefix and a hash."""
    analyte = normalize_analyte(parameter_name)
    sanitized = F.substring(F.regexp_replace(analyte, "[^a-z0-9 ]", "_"), 1, 60)
    return F.when(sanitized == analyte, sanitized).otherwise(
        F.concat_ws("-", sanitized, F.sha2(analyte, 256))
    )


def _write(rows: DataFrame, folder: Folder, partition_cols: list[str]) -> None:
    # Range partitioning compacts a small partition into one file and splits a large one over tasks.
    with_analyte = rows.withColumn(
        "analyte", _analyte_partition_value(F.col("parameter_name"))
    )
    writer = with_analyte.repartitionByRange(
        *partition_cols, "measurement_id"
    ).write.partitionBy(*partition_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        folder.path
    )
