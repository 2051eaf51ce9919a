"""A ledger that applies lab corrections incrementally, at a cost that scales with their number."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.results import is_valid
from swimmable.functions.sums import sum_columns
from swimmable.labels import VERDICT_KEY
from swimmable.operators import assessment, deliveries, retractions
from swimmable.operators.assessment import SUM_KEY, VERDICT_COLUMNS
from swimmable.operators.changes import rebuild_history
from swimmable.operators.joins import null_safe_join
from swimmable.operators.retractions import STATION_KEY, TERMS
from swimmable.operators.samples import get_cycle_samples, in_cycle
from swimmable.rules import Rules
from swimmable.sources.folders import Folder, StaleStateError, compute_files_digest
from swimmable.sources.stored import KeyedTable
from swimmable.sources.tables import MonitoringTables
from swimmable.workspace import materialize, scratch_scope

_PAIRING_SCHEMA = "au string, season string, site_type string, orw string"
_READING_TYPE = "struct<station_id: string, date_sampled: date, result_value: double>"
_BASIS_FILE = "_basis.json"

STATION_SCHEMA = "station_id string, site_type string, au string, ws_sqmi double, orw string, n_links bigint"
READING_KEY = ("measurement_id", "effective")
READING_SCHEMA = (
    f"measurement_id bigint, effective date, reading {_READING_TYPE}, sent_at timestamp_ntz,"
    f" delivery_id bigint, batch int, displaced {_READING_TYPE}, until date"
)
SUM_SCHEMA = (
    f"{_PAIRING_SCHEMA}, instance int, collection_date date, effective date, n_sample bigint,"
    " n_exceed bigint, n_valid bigint, n_zero bigint, log_coarse double, log_fine double"
)
HISTORY_SCHEMA = f"{_PAIRING_SCHEMA}, method string, version_num int, assessment string, valid_from date, valid_to date"


class Revision(NamedTuple):
    """The units affected by a batch, and all their verdicts ``as_of`` each date in ``days``.

    The batch's effective date comes first, then any later effective dates from previous batches.
    """

    units: DataFrame
    verdicts: DataFrame
    days: list[date]


class Ledger:
    """A cycle's incrementally maintained counts and log sums, plus reading and station indexes.

    The measurements are read only once, at initialization. Each batch then looks up the previous
    readings of its measurements and the units linked to their stations. It retracts those readings
    from the sums, adds the new ones, and reassesses the affected units from the sums alone.

    Version 0 of each table is the baseline, and every batch adds a version. A batch is committed
    once its readings are written: all other state is derived from them and recovered on restart.
    """

    def __init__(
        self, folder: Folder, monitoring: MonitoringTables, rules: Rules
    ) -> None:
        """Open or create the ledger; raise ``StaleStateError`` if the stations or rules changed."""
        self._rules = rules
        self._stations = KeyedTable(folder / "stations", STATION_SCHEMA, STATION_KEY)
        self._readings = KeyedTable(folder / "readings", READING_SCHEMA, READING_KEY)
        self._sums = KeyedTable(folder / "sums", SUM_SCHEMA, [*SUM_KEY, "effective"])
        self._settle_basis(folder, monitoring)
        if self._sums.versions.latest() < 0:
            with scratch_scope():
                self._store_opening(monitoring)

    def opening_verdicts(self) -> DataFrame:
        """Return the baseline verdicts, before any corrections."""
        return assessment.compute_results_from_sums(
            self._sums.read(0), self._rules
        ).select(*VERDICT_COLUMNS)

    def record(
        self, raw_deliveries: DataFrame, effective_date: date = date.max
    ) -> int | None:
        """Commit a batch of the valid deliveries newer than those in effect on ``effective_date``.

        Returns the batch number. If nothing is newer, returns the latest batch number when the input
        replays that batch, and None otherwise. Deliveries sent later must not take effect earlier.
        """
        latest_batch = self._n_batches
        ids = raw_deliveries.select("measurement_id")
        stations = self._stations.read(0, matching=raw_deliveries.select("station_id"))
        existing = self._readings.read(latest_batch, matching=ids, exact=False)
        changes = deliveries.get_net_changes(raw_deliveries, stations)
        aligned = materialize(
            retractions.align_changes_with_history(
                changes, existing, effective_date, self._rules
            )
        )

        is_newer = F.expr("(sent_at, delivery_id) > (held.sent_at, held.delivery_id)")
        is_replay = F.expr(
            f"delivery_id = held.delivery_id AND held.batch = {latest_batch}"
        )
        any_newer, any_replay = aligned.agg(
            F.bool_or(is_newer), F.bool_or(is_replay)
        ).first()
        if not any_newer:
            return latest_batch if any_replay else None
        batch_columns = {
            "batch": F.lit(latest_batch + 1),
            "displaced": F.col("held.reading"),
        }
        self._readings.upsert(
            latest_batch + 1,
            aligned.filter(is_newer).withColumns(batch_columns).drop("held"),
        )
        return latest_batch + 1

    def batches_missing_from(self, table: KeyedTable) -> range:
        """Return committed batches not yet applied to ``table`` (several only after an interrupted run)."""
        return range(table.versions.latest() + 1, self._n_batches + 1)

    def reassess(self, batch: int) -> Revision:
        """Apply a committed batch to the sums and reassess the affected units.

        Only sums on or after the batch's effective date can change. Earlier sums, notably the
        baseline, skip the merge and are shuffled only once, when the verdicts are computed.
        """
        changes = self._readings.versions.read([batch]).filter(F.col("batch") == batch)
        signed_readings = retractions.to_signed_readings(changes)
        links = self._stations.read(0, matching=signed_readings.select("station_id"))
        deltas = materialize(
            retractions.compute_sum_deltas(signed_readings, links, self._rules)
        )
        units = deltas.select("au")
        effective_date = changes.select("effective").first()[0]
        prior_deltas = self._sums.read(batch - 1, matching=units, with_first=False)
        is_before_batch = F.col("effective") < effective_date
        merged_deltas = materialize(
            deltas.withColumn("touched", F.lit(True))
            .unionByName(
                prior_deltas.filter(~is_before_batch), allowMissingColumns=True
            )
            .groupBy(*self._sums.keys)
            .agg(*sum_columns(*TERMS), F.max("touched").alias("touched"))
        )
        self._sums.upsert(batch, merged_deltas.filter("touched").drop("touched"))

        later_dates = merged_deltas.filter(F.col("effective") > effective_date).agg(
            F.collect_set("effective")
        )
        as_of_dates = [effective_date, *sorted(later_dates.first()[0])]
        dated_sums = (
            self._sums.read(0, matching=units, exact=False)
            .unionByName(prior_deltas.filter(is_before_batch))
            .unionByName(merged_deltas.drop("touched"))
        )
        verdicts = retractions.verdicts_on(dated_sums, as_of_dates, self._rules)
        return Revision(
            units,
            null_safe_join(verdicts, units.distinct(), ["au"], "semi"),
            as_of_dates,
        )

    def _store_opening(self, monitoring: MonitoringTables) -> None:
        """Write the baseline (version 0) readings, then the baseline sums."""
        rules = self._rules
        null_effective_date = F.lit(None).cast("date").alias("effective")
        # Materialize because sorting scans its input twice, as does a join that first detects skewed stations.
        valid_measurements = materialize(
            monitoring.measurements.filter(in_cycle(rules) & is_valid())
        )
        if self._n_batches < 0:
            readings = retractions.extract_readings(valid_measurements, rules)
            self._readings.upsert(0, readings.select("*", null_effective_date))
        # Keep a bucketed source table: joining its materialized copy would require a shuffle.
        if monitoring.busy_stations is None:
            monitoring = replace(monitoring, measurements=valid_measurements)
        sums = assessment.sample_sums(get_cycle_samples(monitoring, rules), rules)
        self._sums.upsert(0, sums.select("*", null_effective_date))

    def _settle_basis(self, folder: Folder, monitoring: MonitoringTables) -> None:
        """Pin the stations and rules, so a reading is retracted from the same sums it was added to."""
        fingerprint = [
            repr(self._rules),
            compute_files_digest(monitoring.sites, monitoring.station_units),
        ]
        links = retractions.build_station_links(monitoring)
        if self._stations.versions.latest() < 0:
            folder.write_text(_BASIS_FILE, json.dumps(fingerprint))
            self._stations.upsert(0, links)
        elif (
            stored_fingerprint := json.loads(folder.read_text(_BASIS_FILE))
        ) != fingerprint:
            link_counts = (
                links.union(self._stations.read(0)).groupBy(*links.columns).count()
            )
            if (
                stored_fingerprint[0] != fingerprint[0]
                or not link_counts.filter("count = 1").isEmpty()
            ):
                raise StaleStateError(
                    f"{folder.path} was begun with other rules or stations"
                )

    @property
    def _n_batches(self) -> int:
        return self._readings.versions.latest()


class VerdictHistory:
    """SCD Type 2 history of verdicts, with validity intervals bounded by correction months.

    The history starts from the baseline verdicts. Its contents depend only on which deliveries
    have been applied, not on their arrival order or how they were batched.
    """

    def __init__(
        self, folder: Folder, monitoring: MonitoringTables, rules: Rules
    ) -> None:
        self._ledger = Ledger(folder / "history_ledger", monitoring, rules)
        self._table = KeyedTable(
            folder / "history", HISTORY_SCHEMA, [*VERDICT_KEY, "version_num"]
        )
        if self._table.versions.latest() < 0:
            null_bounds = dict.fromkeys(
                ["valid_from", "valid_to"], F.lit(None).cast("date")
            )
            # Materialize because sorting scans its input twice.
            verdicts = materialize(self._ledger.opening_verdicts())
            self._table.upsert(
                0, verdicts.withColumns({"version_num": F.lit(1), **null_bounds})
            )

    def apply(self, raw_deliveries: DataFrame, month: date) -> None:
        """Apply the deliveries sent in ``month``. If interrupted, readers still see the prior history."""
        ledger = self._ledger
        month_start = month.replace(day=1)
        with scratch_scope():
            # Every lookup rescans the batch, so filter to this month and materialize it first.
            ledger.record(
                materialize(raw_deliveries.filter(deliveries.sent_in(month_start))),
                month_start,
            )
            for batch in ledger.batches_missing_from(self._table):
                units, verdicts, as_of_dates = ledger.reassess(batch)
                prior_history = materialize(self._table.read(batch - 1, matching=units))
                self._table.update_to(
                    rebuild_history(prior_history, verdicts, as_of_dates), prior_history
                )

    def read(self) -> DataFrame:
        return self._table.read()
