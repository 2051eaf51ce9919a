"""Shared support for streaming jobs: the file source, checkpointing and exactly-once updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.folders import Folder
from swimmable.sources.rule_files import bind_rules
from swimmable.sources.stored import NumberedParts
from swimmable.sources.tables import LOADED_MEASUREMENTS, Table
from swimmable.workspace import scratch_scope


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that stream ``source`` table rows from a directory of Parquet files.

    Attributes:
        folder: Location of the job's results and checkpoint. A job on the same folder resumes from
            that checkpoint, so using different rules raises ``StaleStateError``.
        data_dir: Location of the station tables, which are read when the job starts.
        max_file_age: How long processed file names are tracked, such as ``"90d"``. A new file
            whose timestamp is that much older than the newest file's is skipped.
    """

    folder: Folder
    data_dir: str
    rules: Rules = DEFAULT_RULES
    max_file_age: str = "36500d"

    source: ClassVar[Table] = LOADED_MEASUREMENTS
    arrival_order: ClassVar[str] = "loaded_at"

    @abstractmethod
    def process(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return its writer."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the results for all rows processed so far."""

    def watch(
        self, input_dir: str, max_files_per_batch: int | None = None
    ) -> DataStreamWriter:
        """Return an unstarted writer, with no trigger set, that reads ``input_dir`` recursively."""
        bind_rules(self.folder, self.rules)
        reader = self.folder.spark.readStream.schema(self.source.schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        reader = reader.options(maxFileAge=self.max_file_age, recursiveFileLookup=True)
        checkpoint = self.folder / "checkpoint"
        return self.process(reader.parquet(input_dir)).option(
            "checkpointLocation", checkpoint.path
        )

    def catch_up(
        self, input_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files added since the last run, stop, and return the results."""
        _drain(self.watch(input_dir, max_files_per_batch))
        return self.results()

    def replay(self, n_batches: int = 3) -> DataFrame:
        """Backfill a new job from the stored ``source`` table, and return the results.

        Rows are written to the job's ``inbox`` subfolder in their original arrival order. The job
        stops after each batch and resumes from its checkpoint, as it would on a schedule.
        """
        if self.folder.has("inbox"):
            raise ValueError(
                f"{self.folder.path} has been replayed into; its rows would repeat"
            )
        history_df = self.static(self.source)
        input_folder = self.folder / "inbox"
        batches = _split_into_batches(history_df, self.arrival_order, n_batches)
        input_folder.create()
        writer = self.watch(input_folder.path)
        # Write batches separately: one write would sort by batch and buffer all of a task's rows.
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.parquet((input_folder / f"batch-{batch_index}").path)
            _drain(writer)
        return self.results()

    def static(self, table: Table) -> DataFrame:
        return table.read(self.folder.spark, self.data_dir)


def foreach_batch_idempotent(
    stream_df: DataFrame,
    parts: NumberedParts,
    write_batch: Callable[[int, DataFrame], None],
) -> DataStreamWriter:
    """Call ``write_batch(batch_id, batch_df)`` for each batch that has no part in ``parts`` yet.

    ``write_batch`` must write that part last. Spark replays the last batch if it stopped before
    committing it, and the latest part shows whether that batch has already been applied.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == parts.latest():
            # Spark updates its state store only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                write_batch(batch_id, batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def _drain(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def _split_into_batches(
    df: DataFrame, order_by: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``n_batches`` consecutive ``order_by`` ranges of similar size."""
    order_col = F.col(order_by)
    data_type = df.schema[order_by].dataType
    fractions = [step / n_batches for step in range(1, n_batches + 1)]
    quantiles_df = df.agg(
        F.percentile_approx(order_col, fractions, 100).cast("array<string>")
    )
    batches, remaining_df = [], df
    for quantile_text in dict.fromkeys((quantiles_df.first()[0] or [])[:-1]):
        boundary = F.lit(quantile_text).cast(data_type)
        batches.append(remaining_df.filter(order_col < boundary))
        remaining_df = df.filter(order_col >= boundary)
    return [*batches, remaining_df]
