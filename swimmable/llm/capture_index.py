"""A two-level index from URLs to their captures in web archives.

Captures are sorted by reversed-host key and stored as CDXJ lines in independently compressed
blocks. A sparse directory holds only each block's first key, last key and byte range. A lookup
binary-searches the directory, fetches the block with a range read and binary-searches the block.

Both levels are sharded by key range, so they can be written and searched in parallel. The captures
of one URL may span any number of blocks and shards.
"""

from __future__ import annotations

import bisect
import functools
import gzip
import itertools
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.llm.shared_files import (
    Extent,
    create_output_folder,
    create_file,
    read_extents,
    read_file,
)
from swimmable.llm.urls import reversed_host_key
from swimmable.operators.skew import task_count
from swimmable.sources.folders import Folder

LINES_PER_BLOCK = 1_000
MAX_LINES_PER_SHARD = 10_000_000

_SHARDS_SCHEMA = "first_key binary, last_key binary, shard string"
_BLOCK_REQUESTS_SCHEMA = "file string, offset bigint, length bigint, keys array<binary>"


class _KeyRange(NamedTuple):
    """The key range and location of a shard or block."""

    first_key: bytes
    last_key: bytes
    place: str | Extent


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder. It is complete once its shard manifest is committed."""

    folder: Folder

    def build(self, captures: DataFrame) -> None:
        """Index a materialized table with ``url``, a 14-digit ``timestamp`` and any other columns."""
        payload = F.to_json(F.struct(*captures.drop("timestamp").columns))
        lines_df = captures.select(
            _index_key("url").alias("key"),
            F.concat_ws(" ", "timestamp", payload).alias("entry"),
        )
        n_shards = math.ceil(captures.count() / MAX_LINES_PER_SHARD)
        n_shards = max(n_shards, task_count(captures.sparkSession))
        partitioned_df = lines_df.repartitionByRange(n_shards, *lines_df.columns)
        write = functools.partial(
            _write_shard, create_output_folder(self.folder), LINES_PER_BLOCK
        )
        shards_df = partitioned_df.sortWithinPartitions(*lines_df.columns).mapInArrow(
            write, _SHARDS_SCHEMA
        )
        (self.folder / "shards").store(shards_df)

    def find(self, urls: DataFrame, schema: str) -> DataFrame:
        """Return the captures whose key matches any ``url``, parsed with ``schema``.

        Each capture is returned once. Only the shard bounds are collected to the driver: one row
        per task that built the index.
        """
        spark = self.folder.spark
        manifest = self.folder / "shards"
        if not manifest.has("_SUCCESS"):
            raise FileNotFoundError(f"{self.folder.path} holds no finished index")
        bounds = spark.read.schema(_SHARDS_SCHEMA).parquet(manifest.path).collect()
        shards = sorted(
            _KeyRange(bytes(first), bytes(last), name) for first, last, name in bounds
        )

        n_tasks = task_count(spark)
        keys_df = urls.select(_index_key("url").alias("key")).distinct()
        keys_df = keys_df.repartitionByRange(n_tasks, "key").sortWithinPartitions("key")
        search = functools.partial(_search_directory, self.folder.uri, shards)
        blocks_df = keys_df.mapInArrow(search, _BLOCK_REQUESTS_SCHEMA).repartition(
            n_tasks, "file", "offset"
        )
        matches_df = blocks_df.mapInArrow(
            functools.partial(_search_blocks, self.folder.uri), "json string"
        )
        return matches_df.select(
            F.inline(F.array(F.from_json("json", schema, {"mode": "FAILFAST"})))
        )


def _index_key(url: str) -> Column:
    """Return the binary index key for a URL, with field and line delimiters percent-encoded."""
    key = reversed_host_key(url)
    for separator in " \r\n":
        key = F.replace(key, F.lit(separator), F.lit(f"%{ord(separator):02X}"))
    return key.cast("binary")


def _write_shard(
    folder_uri: str, lines_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (
        line
        for batch in batches
        for line in zip(*batch.to_pydict().values(), strict=True)
    )
    if not (block := list(itertools.islice(lines, lines_per_block))):
        return
    shard_id = uuid.uuid4().hex
    first_key = block[0][0]
    with (
        create_file(folder_uri, f"{shard_id}.cdxj.gz") as data_file,
        create_file(folder_uri, f"{shard_id}.idx") as idx_file,
    ):
        while block:
            text = b"".join(b"%b %b\n" % (key, entry.encode()) for key, entry in block)
            gzipped, last_key = (
                gzip.compress(text, compresslevel=6, mtime=0),
                block[-1][0],
            )
            idx_file.write(
                b"%b %b %d %d\n"
                % (block[0][0], last_key, data_file.tell(), len(gzipped))
            )
            data_file.write(gzipped)
            block = list(itertools.islice(lines, lines_per_block))
    yield pa.record_batch(
        {"first_key": [first_key], "last_key": [last_key], "shard": [shard_id]}
    )


def _search_directory(
    folder_uri: str, shards: Sequence[_KeyRange], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate blocks for batches of sorted keys, each with the keys to look up."""

    @functools.lru_cache(maxsize=2)
    def load_directory(shard_id: str) -> list[_KeyRange]:
        lines = (
            line.split(b" ")
            for line in read_file(folder_uri, f"{shard_id}.idx").splitlines()
        )
        return [
            _KeyRange(
                first_key,
                last_key,
                Extent(f"{shard_id}.cdxj.gz", int(offset), int(length)),
            )
            for first_key, last_key, offset, length in lines
        ]

    for batch in batches:
        keys_by_block = defaultdict(list)
        for key in batch["key"].to_pylist():
            for shard_id in _find_covering_ranges(shards, key):
                for block in _find_covering_ranges(load_directory(shard_id), key):
                    keys_by_block[block].append(key)
        if keys_by_block:
            yield pa.RecordBatch.from_pylist(
                [
                    block._asdict() | {"keys": keys}
                    for block, keys in keys_by_block.items()
                ]
            )


def _find_covering_ranges(ranges: Sequence[_KeyRange], key: bytes) -> list:
    start = bisect.bisect_left(ranges, key, key=lambda key_range: key_range.last_key)
    stop = bisect.bisect_right(ranges, key, key=lambda key_range: key_range.first_key)
    return [key_range.place for key_range in ranges[start:stop]]


def _search_blocks(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *extent, lookup_keys in zip(*batch.to_pydict().values(), strict=True):
            (gzipped,) = read_extents(folder_uri, [Extent(*extent)]).values()
            lines = [
                line.split(b" ", 2) for line in gzip.decompress(gzipped).splitlines()
            ]
            keys, _, payloads = zip(*lines, strict=True)
            matches = [
                payload
                for key in lookup_keys
                for payload in payloads[
                    bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)
                ]
            ]
            yield pa.record_batch({"json": pa.array(matches, pa.string())})
