"""Jobs that write and read the measurement archive, partitioned by year and analyte."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.operators import assessment
from swimmable.operators.samples import get_cycle_samples
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.archive import MeasurementArchive, normalize_analyte, sample_year
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder
from swimmable.sources.tables import (
    SITES,
    STATION_UNITS,
    FULL_MEASUREMENTS,
    MonitoringTables,
)
from swimmable.workspace import materialize, resolve_output_folder


class ArchiveMismatchError(RuntimeError):
    """Raised when the archive's row counts do not match the source."""


def publish_measurements_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reload_years: Sequence[int] = (2022,),
) -> DataFrame:
    """Write all measurements partitioned by year and analyte, and return per-partition statistics.

    The first run does a full load. Every run reloads ``reload_years`` (the years still receiving
    corrections) and any year whose last reload was interrupted. Other years are left untouched.
    Raises ``ArchiveMismatchError`` if any partition's row count differs from the source.
    """
    measurements = FULL_MEASUREMENTS.read(spark, data_dir)
    archive = MeasurementArchive(
        resolve_output_folder(spark, output_dir, "archive") / "archive"
    )
    if not archive.is_loaded():
        archive.load_all(measurements)
    for year in sorted({*reload_years, *archive.unfinished_years()}):
        archive.load_year(measurements, year)
    partition_stats = materialize(_summarize_partitions(archive.read()))
    _validate_row_counts(partition_stats, measurements)
    return partition_stats


def assess_archived_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    archive_dir: str | None = None,
) -> DataFrame:
    """Assess the cycle from the archive, reading only the partitions for its analyte and years.

    ``archive_dir`` is the output of ``publish_measurements_by_year``. If omitted, the
    measurements are archived first. The station tables come from ``data_dir``. The job fails if
    the archive's full load, or the load of any year in the period, is incomplete.
    """
    folder = resolve_output_folder(spark, output_dir, "archived-cycle")
    archive = MeasurementArchive(Folder(spark, archive_dir or folder.path) / "archive")
    if not archive_dir:
        archive.load_all(FULL_MEASUREMENTS.read(spark, data_dir))
    monitoring = MonitoringTables(
        archive.read_cycle(rules),
        SITES.read(spark, data_dir),
        STATION_UNITS.read(spark, data_dir),
    )
    results = assessment.results(get_cycle_samples(monitoring, rules), rules)
    return CycleFiles(folder).publish(results, rules)


def _summarize_partitions(archive_df: DataFrame) -> DataFrame:
    return archive_df.groupBy("analyte", "sample_year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min("measurement_id").alias("min_id"),
        F.max("measurement_id").alias("max_id"),
        F.coalesce(F.sum(F.length("remark")), F.lit(0)).alias("remark_chars"),
    )


def _validate_row_counts(partition_stats: DataFrame, measurements: DataFrame) -> None:
    expected = measurements.groupBy(
        normalize_analyte(F.col("parameter_name")).alias("analyte"),
        sample_year().alias("sample_year"),
    ).agg(F.count("*").alias("n_expected"))
    joined = partition_stats.join(expected, ["analyte", "sample_year"], "full")
    mismatches = joined.filter("NOT n_rows <=> n_expected")
    years = mismatches.agg(F.sort_array(F.collect_set("sample_year"))).first()[0]
    if years:
        raise ArchiveMismatchError(
            f"stored row counts differ from the input's; reload {years}"
        )
