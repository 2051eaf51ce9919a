"""End-to-end assessment cycle jobs: extract the samples, assess them and publish the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.labels import LAKE, PAIRING, STREAM
from swimmable.operators import assessment, individual_sample, samples
from swimmable.plans.inputs import FULL_CLEANUP, CleanupOptions, read_monitoring
from swimmable.quirks import Quirk
from swimmable.rules import DEFAULT_RULES, Period, Rules
from swimmable.sources.cycle_files import VERDICT_SCHEMA, CycleFiles
from swimmable.sources.database import Database
from swimmable.sources.rule_files import CycleFlags, bind_rules
from swimmable.sources.stored import NumberedParts
from swimmable.sources.tables import SITE_TYPE_ALIASES, SITES, MonitoringTables
from swimmable.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def assess_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    clean_up: CleanupOptions = CleanupOptions(),
    quirks: Quirk = Quirk.NONE,
) -> DataFrame:
    """Assess every unit and season with both methods, and write the verdict and rate files.

    Returns one verdict per pairing and method with enough samples. ``rules`` defines the period of
    record. In ``clean_up``, ``recode_aliases`` maps site-type aliases to their standard values. The
    other options exclude units that failed a quality check, as listed in the stored table, an
    equivalent CSV file, or the ``failure_list`` of ``distribution_qc_screen``. ``quirks`` re-enables
    selected defects of the original rules.
    """
    monitoring = read_monitoring(spark, data_dir, rules, clean_up)
    cycle_samples = samples.get_cycle_samples(monitoring, rules, quirks)
    results = assessment.results(cycle_samples, rules, quirks=quirks)
    files = CycleFiles(resolve_output_folder(spark, output_dir, "cycle"))
    return files.publish(results, rules, CycleFlags(quirks, clean_up.names))


def assess_cycle_screened(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assess the cycle with site-type aliases recoded and quality-check failures excluded."""
    return assess_cycle(
        spark, data_dir, output_dir=output_dir, rules=rules, clean_up=FULL_CLEANUP
    )


def backfill_cycles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cycle_years: Sequence[int] = (2020, 2022, 2024),
) -> DataFrame:
    """Backfill several cycles, each over its own five-year period, in one resumable run.

    Each cycle is written to its own partition and then marked complete. A restart skips completed
    cycles, and pending cycles share one scan of the measurements. The job fails if the output was
    initialized with different rules. Returns the stored verdicts.
    """
    cycle_years = sorted(set(cycle_years))
    folder = resolve_output_folder(spark, output_dir, "backfill")
    table = NumberedParts(folder / "cycles", "cycle_year", VERDICT_SCHEMA)
    bind_rules(table.folder, rules, free=("cycle_year", "period", "history"))
    pending = {
        year: Period.of_cycle(year)
        for year in cycle_years
        if not table.is_finished(year)
    }
    log.info(
        "of the cycles %s, %s are still to be assessed", cycle_years, list(pending)
    )
    if pending:
        rules = assessment.get_rules_covering_periods(rules, pending)
        all_samples = samples.get_cycle_samples(
            MonitoringTables.read(spark, data_dir), rules
        )
        samples_by_cycle = assessment.explode_by_cycle(all_samples, pending)
        verdicts = materialize(
            assessment.verdicts(samples_by_cycle, rules, by=["cycle_year"])
        )
        for year in pending:
            table.write(
                year, verdicts.filter(F.col("cycle_year") == year).drop("cycle_year")
            )
    return table.read(cycle_years).select(
        "cycle_year", *PAIRING, "assessment", "method"
    )


def extract_cycle_samples(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the usable samples for the analyte and period, with their site type and unit."""
    return samples.extract_samples(MonitoringTables.read(spark, data_dir), rules)


def snapshot_database(
    spark: SparkSession,
    database: Database,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Snapshot a cycle's data from the monitoring database, then write and return its samples.

    The database is read once. The snapshot includes the extracts of all three source tables, so it
    can serve as the cycle's ``data_dir`` to reproduce the verdicts after the source data changes.
    """
    folder = resolve_output_folder(spark, output_dir, "snapshot")
    tables = database.read_monitoring(spark, rules).tables
    snapshots = {
        name: (folder / f"{name}.parquet").store(df) for name, df in tables.items()
    }
    return (folder / "samples.parquet").store(
        samples.extract_samples(MonitoringTables(**snapshots), rules)
    )


def export_is_summary_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write only the exceedance-rate CSV, and read it back to return what reviewers will see."""
    files = CycleFiles(resolve_output_folder(spark, output_dir, "rates"))
    cycle_samples = samples.get_cycle_samples(
        MonitoringTables.read(spark, data_dir), rules
    )
    files.write_rates(individual_sample.assess(cycle_samples, rules))
    return files.read_rates()


def recode_site_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's type after recoding aliases, and whether a limit exists for that type."""
    aliases = SITE_TYPE_ALIASES.read(spark, data_dir)
    recoded = samples.recode_site_types(SITES.read(spark, data_dir), aliases)
    is_standard = F.col("site_type").isin(STREAM, LAKE).eqNullSafe(True)
    return recoded.withColumn("is_standard", is_standard)
