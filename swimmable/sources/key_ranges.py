"""Parquet files sorted by key, with a manifest of per-file key ranges for file pruning.

A lookup opens only the files whose range contains a lookup key. The data scanned is thus bounded by
the number of lookup keys rather than the table size, and keys above the maximum need no reads.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.sources.folders import Folder

ROWS_PER_FILE = 250_000
MANIFEST = "_key_ranges.json"

# Order-preserving (encode, decode) pairs for storing non-integer keys as JSON values.
_CODECS = {
    "string": (F.hex, lambda encoded: F.unhex(encoded).cast("string")),
    "date": (F.unix_date, F.date_from_unix_date),
}
_IDENTITY_CODEC = (F.col, lambda encoded: encoded)


class KeyRange(NamedTuple):
    """A file's minimum and maximum non-null keys, and whether it contains a null key."""

    file: str
    least: int | str | None
    greatest: int | str | None
    has_null: bool


def write_sorted(rows: DataFrame, folder: Folder, keys: Sequence[str]) -> None:
    """Overwrite the folder with ``rows`` sorted by ``keys``, and record the first key's ranges."""
    sorted_df = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    sorted_df.write.mode("overwrite").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    ).parquet(folder.path)
    encode, _ = _CODECS.get(dict(rows.dtypes)[keys[0]], _IDENTITY_CODEC)
    key = encode(keys[0])
    stored_df = folder.spark.read.schema(rows.schema).parquet(folder.path)
    ranges = stored_df.groupBy("_metadata.file_name").agg(
        F.min(key), F.max(key), F.max(key.isNull())
    )
    folder.write_text(MANIFEST, json.dumps(ranges.collect()))


def read_manifest(folder: Folder) -> list[KeyRange]:
    """Return the key range of each file in the folder, with full file paths."""
    entries = json.loads(folder.read_text(MANIFEST))
    return [KeyRange((folder / name).path, *bounds) for name, *bounds in entries]


def prune_files(
    ranges: Sequence[KeyRange], lookup_df: DataFrame, key: str
) -> tuple[list[str], Column]:
    """Return the files that may contain a key in ``lookup_df``, and a predicate for page skipping.

    Keys are bucketed on the executors, with one bucket per range bound and per gap around them.
    Only one row per non-empty bucket is collected, regardless of the number of keys.
    """
    encode, decode = _CODECS.get(dict(lookup_df.dtypes)[key], _IDENTITY_CODEC)
    bounds = sorted(
        {
            bound
            for key_range in ranges
            for bound in (key_range.least, key_range.greatest)
        }
        - {None}
    )
    encoded_df = lookup_df.select(encode(key).alias("key"))
    bucket_stats = (
        encoded_df.groupBy(_key_bucket_index(F.col("key"), bounds))
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    lookup_has_null = any(bucket is None for bucket, _, _ in bucket_stats)
    bucket_stats = sorted(row for row in bucket_stats if row[0] is not None)
    buckets = [bucket for bucket, _, _ in bucket_stats]

    def may_contain_key(key_range: KeyRange) -> bool:
        if key_range.least is None:
            return lookup_has_null
        first, last = (
            2 * bisect.bisect_left(bounds, bound) + 1
            for bound in (key_range.least, key_range.greatest)
        )
        overlaps = bisect.bisect_left(buckets, first) < bisect.bisect_right(
            buckets, last
        )
        return overlaps or (lookup_has_null and key_range.has_null)

    predicate = F.isnull(key) & F.lit(lookup_has_null)
    if bucket_stats:
        predicate |= F.col(key).between(
            decode(F.lit(bucket_stats[0][1])), decode(F.lit(bucket_stats[-1][2]))
        )
    return [
        key_range.file for key_range in ranges if may_contain_key(key_range)
    ], predicate


def _key_bucket_index(key: Column, bounds: list[int] | list[str]) -> Column:
    """Return twice the number of bounds below ``key`` (binary search), plus 1 if it is a bound."""
    if not bounds:
        return F.when(key.isNotNull(), 0)
    dtype = "string" if isinstance(bounds[0], str) else "bigint"
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), f"array<{dtype}>")

    def advance(n_below: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, n_below + step - 1) < key, n_below + step
        ).otherwise(n_below)

    def to_bucket_index(n_below: Column) -> Column:
        return 2 * n_below + F.get(bounds_array, n_below).eqNullSafe(key).cast("int")

    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return F.when(
        key.isNotNull(), F.aggregate(F.lit(steps), F.lit(0), advance, to_bucket_index)
    )
