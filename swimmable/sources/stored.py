"""Incrementally updated result tables backed by plain Parquet folders.

Committed data is immutable: each write goes to a new numbered folder and becomes visible only once
its completion marker is written. A job that fails mid-write leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimmable.operators.joins import fits_broadcast, null_safe_join
from swimmable.operators.key_filter import apply_bloom_filter
from swimmable.sources import key_ranges
from swimmable.sources.folders import Folder

FINISHED_MARKER = "_FINISHED"

# Tiered compaction factor: this many versions of a keyed table are merged into one folder, this
# many merged folders into another, and so on. This limits both write and read amplification.
MERGE_EVERY = 16

# Paths of the parts written by this run, which are the only ones it may delete.
_written_here: set[str] = set()


@dataclass(frozen=True)
class NumberedParts:
    """A table written one part at a time, to the partition folders ``<label>=<number>``.

    If ``sort_keys`` is set, each part is sorted by those keys and supports lookups on the first.
    """

    folder: Folder
    label: str
    schema: str
    sort_keys: tuple[str, ...] = ()

    def is_finished(self, number: int) -> bool:
        return self._part(number).has(FINISHED_MARKER)

    def latest(self) -> int:
        """Return the highest committed part number, or -1 if there is none."""
        prefix = f"{self.label}="
        names = (name for name in self.folder.sizes() if name.startswith(prefix))
        numbers = sorted(
            (int(name.removeprefix(prefix)) for name in names), reverse=True
        )
        return next(filter(self.is_finished, numbers), -1)

    def write(self, number: int, rows: DataFrame) -> None:
        """Write a part, overwriting any partial attempt. Do nothing if it is already committed."""
        if not self.is_finished(number):
            part = self._part(number)
            if self.sort_keys:
                key_ranges.write_sorted(rows, part, self.sort_keys)
            else:
                part.store(rows)
            part.write_text(FINISHED_MARKER, "")
            _written_here.add(part.path)

    def release(self, numbers: Iterable[int]) -> None:
        """Delete the given parts, skipping any that this run did not write."""
        for part in map(self._part, numbers):
            if part.path in _written_here:
                part.discard()
                _written_here.remove(part.path)

    def read(self, numbers: Iterable[int]) -> DataFrame:
        """Read the given parts, with the part number in the partition column named by ``label``."""
        return self._open([self._part(number).path for number in numbers])

    def search(
        self, numbers: Iterable[int], lookup_df: DataFrame, exact: bool = True
    ) -> DataFrame:
        """Read the rows of the given parts that match ``lookup_df``, pruning files by key range.

        With ``exact=False``, stored rows are never shuffled but may include a few false positives.
        """
        ranges = [
            key_range
            for number in numbers
            for key_range in key_ranges.read_manifest(self._part(number))
        ]
        if not ranges:
            return self._open([])
        files, predicate = key_ranges.prune_files(ranges, lookup_df, self.sort_keys[0])
        candidates_df = self._open(files).filter(predicate)
        if not exact and not fits_broadcast(lookup_df):
            return apply_bloom_filter(candidates_df, lookup_df, self.sort_keys[0])
        return null_safe_join(
            candidates_df, lookup_df.distinct(), lookup_df.columns, "semi"
        )

    def _open(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, {self.label} int"
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _part(self, number: int) -> Folder:
        return self.folder / f"{self.label}={number}"


class KeyedTable:
    """A merge-on-read table with one row per key, where updates write only the changed rows.

    Versions start at 0 and are added sequentially by a single writer. At least the last
    ``MERGE_EVERY`` versions remain readable. Null is a valid key value.
    """

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]) -> None:
        self.keys = tuple(keys)
        self.versions = NumberedParts(
            folder, "version", f"{schema}, deleted boolean", self.keys
        )

    def read(
        self,
        version: int | None = None,
        matching: DataFrame | None = None,
        *,
        exact: bool = True,
        with_first: bool = True,
    ) -> DataFrame:
        """Read the table as of ``version``, by default the latest. Version -1 is the empty table.

        ``matching`` restricts the result to rows that match one of its rows, and must include the
        first key column. Only files whose key range contains one of its keys are read.
        ``exact=False`` avoids a shuffle but may return some rows with other keys.
        ``with_first=False`` excludes rows that were written only in version 0.
        """
        parts = _get_version_parts(
            self.versions.latest() if version is None else version
        )
        parts = parts if with_first else parts[:-1]
        versions = self.versions
        df = (
            versions.read(parts)
            if matching is None
            else versions.search(parts, matching, exact)
        )
        if len(parts) > 1:
            df = self._newest(df)
        return df.filter("NOT deleted").drop("deleted", "version")

    def upsert(
        self, version: int, rows: DataFrame, deletions: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletions``, committing both as ``version``.

        The two inputs must not share keys. Repeating the latest version is a no-op, so retries
        are idempotent.
        """
        changes = rows.withColumn("deleted", F.lit(False))
        if deletions is not None:
            tombstones = deletions.select(*self.keys, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add(version, changes)

    def update_to(
        self, desired_df: DataFrame, current_df: DataFrame | None = None
    ) -> None:
        """Replace the whole table, or the subset ``current_df`` read from it, with ``desired_df``.

        Only changed rows are written, and keys missing from ``desired_df`` are deleted.
        """
        latest = self.versions.latest()
        current_df = self.read(latest) if current_df is None else current_df
        row_struct = F.struct(*current_df.columns)
        old_df = current_df.select(*self.keys, row_struct.alias("old"))
        new_df = desired_df.withColumn("new", row_struct)
        changed_df = null_safe_join(new_df, old_df, self.keys, "full").filter(
            "NOT old <=> new"
        )
        self._add(
            latest + 1,
            changed_df.select(*current_df.columns, F.isnull("new").alias("deleted")),
        )

    def _add(self, version: int, changes: DataFrame) -> None:
        latest = self.versions.latest()
        if version not in (latest, latest + 1):
            path = self.versions.folder.path
            raise ValueError(
                f"{path} is at version {latest} and cannot take version {version}"
            )
        changes = changes.withColumn("version", F.lit(version))
        active_parts = set(_get_version_parts(version - 1))
        if parts_to_compact := active_parts - set(_get_version_parts(version)):
            changes = self._newest(
                changes.unionByName(self.versions.read(parts_to_compact))
            )
        self.versions.write(version, changes.drop("version"))
        if parts_to_compact:
            self.versions.release(set(range(version)) - active_parts)

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        ranked_df = rows.withColumn("age", F.row_number().over(version_window))
        return ranked_df.filter("age = 1").drop("age")


def _get_version_parts(version: int) -> list[int]:
    """Return a version's part numbers, newest first; each part is a delta on the next older one."""
    parts, span = [], 1
    while version > 0:
        while version % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        parts.append(version)
        version -= span
    return [*parts, 0] if version == 0 else []
