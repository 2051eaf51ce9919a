"""Process laboratory deliveries as a change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from swimmable.operators import deliveries
from swimmable.sources.stored import KeyedTable, NumberedParts
from swimmable.sources.tables import LAB_DELIVERIES, MEASUREMENTS, SITES
from swimmable.streaming.job import StreamJob, foreach_batch_idempotent
from swimmable.workspace import cached, new_folder

STATE_SCHEMA = (
    f"{MEASUREMENTS.schema},"
    " delivery_id bigint, sent_at timestamp_ntz, is_deleted boolean, n_changes bigint"
)

_VALUE_COLUMNS = (
    "station_id",
    "date_sampled",
    "parameter_name",
    "result_value",
    "usability",
)


class DeliveryUpserts(StreamJob):
    """Validate incoming deliveries and upsert the latest state of each measurement.

    A deleted measurement is kept as a tombstone, so a late, older delivery cannot restore it.
    Processed delivery IDs are stored in a table, so duplicates are detected with no time limit.
    """

    source = LAB_DELIVERIES
    arrival_order = "delivery_id"

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "measurements", STATE_SCHEMA, ["measurement_id"]
        )

    def process(self, stream_df: DataFrame) -> DataStreamWriter:
        sites_df = self.static(SITES)
        seen_ids_table = KeyedTable(
            self.folder / "receipts", "delivery_id bigint", ["delivery_id"]
        )
        is_valid = F.col("status") == deliveries.OK

        def upsert_batch(version: int, batch_df: DataFrame) -> None:
            seen_df = seen_ids_table.read(
                version - 1, matching=batch_df.select("delivery_id")
            )
            new_df = deliveries.deduplicate_deliveries(batch_df).join(
                seen_df, "delivery_id", "anti"
            )
            with cached(deliveries.validate(new_df, sites_df)) as validated_df:
                invalid_df = validated_df.filter(~is_valid).select(
                    *LAB_DELIVERIES.columns, "status"
                )
                self._quarantine().write(version, invalid_df)
                seen_ids_table.upsert(version, validated_df.select("delivery_id"))
                valid_df = validated_df.filter(is_valid)
                state_df = self.table.read(
                    version - 1, matching=valid_df.select("measurement_id")
                )
                self.table.upsert(version, _apply_deliveries(state_df, valid_df))

        return foreach_batch_idempotent(stream_df, self.table.versions, upsert_batch)

    def results(self) -> DataFrame:
        state_df = self.table.read()
        return state_df.select(
            "measurement_id", "delivery_id", "is_deleted", *_VALUE_COLUMNS, "n_changes"
        )

    def quarantined(self) -> DataFrame:
        """Return the deliveries rejected so far, with their raw text, status and batch ID."""
        return self._quarantine().read(range(self.table.versions.latest() + 1))

    def _quarantine(self) -> NumberedParts:
        schema = f"{LAB_DELIVERIES.schema}, status string"
        return NumberedParts(self.folder / "quarantine", "batch", schema)


def _apply_deliveries(state_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Merge valid deliveries into the existing state, keeping the latest record per measurement."""
    is_deleted = F.col("change_kind") == deliveries.DELETE
    changes_df = valid_df.select(
        "measurement_id",
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in _VALUE_COLUMNS),
        "delivery_id",
        "sent_at",
        is_deleted.alias("is_deleted"),
        F.lit(1).alias("n_changes"),
    )
    latest_record = F.max(
        F.struct("sent_at", "delivery_id", "is_deleted", *_VALUE_COLUMNS)
    )
    return (
        changes_df.unionByName(state_df)
        .groupBy("measurement_id")
        .agg(latest_record.alias("newest"), F.sum("n_changes").alias("n_changes"))
        .select("measurement_id", "newest.*", "n_changes")
    )


def stream_delivery_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored deliveries as a stream, and return the latest state of each measurement."""
    return DeliveryUpserts(new_folder(spark, "delivery-upserts"), data_dir).replay()
