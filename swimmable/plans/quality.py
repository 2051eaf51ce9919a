"""Data quality checks to run on the input tables before relying on a cycle's verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.labels import NONE, PAIRING, VERDICT_KEY
from swimmable.operators import assessment, components, quality, screening
from swimmable.operators.screening import TemporalCoverage
from swimmable.plans.inputs import read_failed_units, read_samples
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.csv_files import read_qc_failures_csv, write_csv
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder
from swimmable.sources.publication import Publication
from swimmable.sources.rule_files import CycleFlags
from swimmable.sources.tables import (
    QC_FAILURES_WITH_REASON,
    FAILURE_LIST,
    LOADED_MEASUREMENTS,
    SITES,
    STATION_UNITS,
    MonitoringTables,
)
from swimmable.workspace import materialize, resolve_output_folder


def measurement_profile(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile the raw measurements by unnormalized parameter name."""
    return quality.profile_measurements(
        LOADED_MEASUREMENTS.read(spark, data_dir), rules
    )


def duplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate measurements with different IDs, which inflate sample counts."""
    return quality.find_duplicates(LOADED_MEASUREMENTS.read(spark, data_dir))


def station_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose missing or duplicate rows silently drop or fan out samples in joins."""
    return quality.audit_stations(MonitoringTables.read(spark, data_dir))


def unit_attribute_checks(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether the attributes that determine a unit's limit are consistent across stations."""
    sites = SITES.read(spark, data_dir)
    station_units = STATION_UNITS.read(spark, data_dir)
    return quality.check_unit_attributes(sites, station_units, rules)


def linked_unit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of units that share stations, so they can be checked together."""
    return components.group_linked_units(STATION_UNITS.read(spark, data_dir))


def sample_attrition_funnel(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count measurements dropped and remaining at each stage of the individual-sample method."""
    return quality.compute_attrition_funnel(
        MonitoringTables.read(spark, data_dir), rules
    )


def distribution_qc_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    spread: TemporalCoverage = TemporalCoverage(),
) -> DataFrame:
    """Check whether each unit has enough temporal coverage to represent the period of record.

    A unit needs ``min_dates`` sampling dates in ``min_years`` calendar years, and no single month
    may contain more than ``max_month_share`` of its samples. Failed units are written to the
    ``failure_list`` subfolder, which can be passed to a cycle as its ``failure_list`` option.
    """
    folder = resolve_output_folder(spark, output_dir, "distribution-screen")
    return _run_distribution_screen(
        read_samples(spark, data_dir, rules), spread, rules, folder
    )[0]


def qc_gated_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    spread: TemporalCoverage = TemporalCoverage(),
    failures_csv: str | None = None,
) -> DataFrame:
    """Screen the units, publish verdicts for those that pass QC, and report those withheld.

    A unit is withheld if it fails ``distribution_qc_screen`` or external QC, read from
    ``failures_csv`` or the stored table by default. Returns every verdict in the cycle, marked as
    published or withheld, along with which of the two checks excluded it.
    """
    external_failures = read_failed_units(spark, data_dir, rules, failures_csv)
    samples = read_samples(spark, data_dir, rules)
    samples = materialize(
        samples.select(*PAIRING, "ws_sqmi", "collection_date", "result_value")
    )
    folder = resolve_output_folder(spark, output_dir, "gated-cycle")
    _, screen_failures = _run_distribution_screen(samples, spread, rules, folder)

    results = assessment.results(samples, rules)
    flagged_results = materialize(
        screening.with_exclusions(results, screen_failures, external_failures)
    )
    passed_qc = F.col("excluded_by") == NONE
    external_qc_option = "failures_csv" if failures_csv else "exclude_qc_failures"
    cleanup_names = frozenset({"failure_list", external_qc_option})
    CycleFiles(folder).publish(
        flagged_results.filter(passed_qc), rules, CycleFlags(clean_ups=cleanup_names)
    )
    return flagged_results.select(
        *VERDICT_KEY,
        "excluded_by",
        F.when(passed_qc, F.col("assessment")).alias("published_assessment"),
        F.when(~passed_qc, F.col("assessment")).alias("withheld_assessment"),
    )


def load_qc_failures_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    failures_csv: str | None = None,
) -> DataFrame:
    """Load QC failures from CSV, count them, and flag those that exclude their unit.

    Without ``failures_csv``, the stored table is exported as CSV and that file is checked.
    """
    if not failures_csv:
        export_folder = (
            resolve_output_folder(spark, output_dir, "qc-failures") / "qc_failures_csv"
        )
        write_csv(QC_FAILURES_WITH_REASON.read(spark, data_dir), export_folder)
        failures_csv = export_folder.path
    return screening.count_failures(read_qc_failures_csv(spark, failures_csv), rules)


def _run_distribution_screen(
    samples: DataFrame, spread: TemporalCoverage, rules: Rules, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return per-unit coverage results and the failed units, writing the latter to ``folder``."""
    unit_coverage = materialize(
        screening.check_temporal_coverage(samples, spread, rules)
    )
    failed_units = unit_coverage.filter("NOT adequate").select(
        "au", "pollutant_pairs", "qc_reason"
    )
    Publication(folder).replace(
        {FAILURE_LIST.name: lambda target: target.store(failed_units)}
    )
    return unit_coverage, failed_units
