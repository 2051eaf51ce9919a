"""Lab delivery ingestion jobs: validate deliveries, merge them and update the verdicts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.labels import VERDICT_KEY
from swimmable.operators import deliveries
from swimmable.operators.changes import diff_verdicts
from swimmable.plans.corrections import Ledger, VerdictHistory
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.cycle_files import VERDICT_SCHEMA
from swimmable.sources.stored import KeyedTable, NumberedParts
from swimmable.sources.tables import (
    LAB_DELIVERIES,
    MEASUREMENTS,
    SITES,
    MonitoringTables,
)
from swimmable.workspace import cached, materialize, resolve_output_folder

MERGED_SCHEMA = f"{MEASUREMENTS.schema}, origin string, delivery_id bigint"


def validate_lab_deliveries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, parse and validate the deliveries, and return the status of each.

    Valid deliveries are written to ``accepted``. Invalid ones go to ``quarantine`` with their raw
    text and first validation error, so malformed values do not fail the job.
    """
    folder = resolve_output_folder(spark, output_dir, "deliveries")
    deduplicated = deliveries.deduplicate_deliveries(
        LAB_DELIVERIES.read(spark, data_dir)
    )
    is_valid = F.col("status") == deliveries.OK
    with cached(
        deliveries.validate(deduplicated, SITES.read(spark, data_dir))
    ) as validated:
        valid_deliveries = validated.filter(is_valid).select(
            *deliveries.ACCEPTED_COLUMNS, "status", "n_copies"
        )
        accepted = (folder / "accepted").store(valid_deliveries)
        quarantined = (folder / "quarantine").store(validated.filter(~is_valid))
    return accepted.unionByName(quarantined, allowMissingColumns=True).select(
        "delivery_id",
        "measurement_id",
        "change_kind",
        "date_sampled",
        "result_value",
        "status",
        "n_copies",
    )


def merge_lab_deliveries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid delivery for each measurement, and return the merged table as stored.

    The table is written as a new version; previous versions remain readable.
    """
    changes = deliveries.get_net_changes(
        LAB_DELIVERIES.read(spark, data_dir), SITES.read(spark, data_dir)
    )
    merged = deliveries.apply_changes(
        MEASUREMENTS.read(spark, data_dir), materialize(changes)
    )
    folder = resolve_output_folder(spark, output_dir, "merge")
    table = NumberedParts(folder / "merged_measurements", "version", MERGED_SCHEMA)
    version = table.latest() + 1
    table.write(version, merged)
    return table.read([version]).drop("version")


def reassess_changed_units(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the stored verdicts from the deliveries, and return the diff.

    The first run writes the baseline verdicts and a ledger of their underlying sums. Each run then
    applies any unprocessed deliveries and reassesses only the units that gain or lose a sample,
    without rescanning the measurements. Repeating the last run is idempotent and returns the same
    diff. Changing the rules or stations requires a new output folder.
    """
    folder = resolve_output_folder(spark, output_dir, "reassessment")
    ledger = Ledger(
        folder / "verdict_ledger", MonitoringTables.read(spark, data_dir), rules
    )
    table = KeyedTable(folder / "verdict_table", VERDICT_SCHEMA, VERDICT_KEY)
    if table.versions.latest() < 0:
        table.upsert(0, ledger.opening_verdicts())

    current_batch = ledger.record(LAB_DELIVERIES.read(spark, data_dir))
    for batch in ledger.batches_missing_from(table):
        revision = ledger.reassess(batch)
        table.update_to(revision.verdicts, table.read(matching=revision.units))
    return diff_verdicts(
        table.read(current_batch - 1 if current_batch else None), table.read()
    )


def verdict_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    through: date = date.max,
) -> DataFrame:
    """Apply the deliveries in monthly batches, and return every verdict with its validity interval.

    Months up to and including that of ``through`` are applied in order; reapplying one is a no-op.
    ``valid_from`` is the first day of the month that produced the verdict (null for the baseline),
    and ``valid_to`` is the first day of the month that changed or removed it. A late-arriving delivery
    takes effect in the month it was sent, and restates its units' history from that month onward.
    """
    folder = resolve_output_folder(spark, output_dir, "history")
    history = VerdictHistory(folder, MonitoringTables.read(spark, data_dir), rules)
    raw_deliveries = LAB_DELIVERIES.read(spark, data_dir)
    month = deliveries.month_sent()
    for month_start in sorted(
        raw_deliveries.filter(month <= through).agg(F.collect_set(month)).first()[0]
    ):
        history.apply(raw_deliveries, month_start)
    return history.read()


def hold_time_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each laboratory's time from sampling to analysis, in days."""
    return deliveries.summarize_hold_times(LAB_DELIVERIES.read(spark, data_dir))
