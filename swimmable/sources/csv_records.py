"""Parallel record reader for large CSV files whose quoted values may contain line breaks.

Spark cannot split a multiline CSV file, since a task that starts mid-file cannot tell whether it
is inside quotes. This module first scans each block from both possible quote states, then resolves
the actual starting state. Each task then assembles its own lines into records, and only the
fragments at batch boundaries are shuffled.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swimmable.workspace import materialize

# Match complete fields followed by one with an unclosed quote. Quotes open only at a field's start.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]|"")*'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}")?(?:[^",][^,]*)?,)*{_OPEN_QUOTE_PATTERN}\z'
)

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_QUOTE_TRANSITION_SCHEMA = (
    "file bigint, block bigint, from_outside boolean, from_inside boolean"
)
_FRAGMENT_SCHEMA = "file bigint, block bigint, place bigint, record string, opens boolean, at_edge boolean"

# (file path hash, byte offset at which the block starts)
Block = tuple[int, int]


def read_records(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Return the raw text of each ``record``, excluding file headers, in no particular order.

    Blank lines between records are skipped, and a ``line_end`` inside quotes becomes a line feed.
    """
    lines = spark.read.text(path, lineSep=line_end[-1]).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )
    with _pin_block_size(spark):
        split_fragments = functools.partial(
            _split_record_fragments, _resolve_block_quote_states(lines), line_end
        )
        fragments = materialize(lines.mapInArrow(split_fragments, _FRAGMENT_SCHEMA))
    record_number = F.count_if("opens").over(
        Window.partitionBy("file").orderBy("block", "place")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "place", "record"))
    )["record"]
    boundary_df = (
        fragments.filter("at_edge")
        .withColumn("number", record_number)
        .filter("number > 1")
    )
    merged_df = boundary_df.groupBy("file", "number").agg(
        F.array_join(sorted_fragments, "\n").alias("record")
    )
    return (
        fragments.filter("NOT at_edge")
        .select("record")
        .union(merged_df.select("record"))
    )


@contextmanager
def _pin_block_size(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across passes; their size otherwise varies with cluster size."""
    with ExitStack() as stack:
        if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
            spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
            stack.callback(spark.conf.unset, _MIN_PARTITIONS_KEY)
        yield


def _resolve_block_quote_states(lines: DataFrame) -> dict[Block, bool]:
    """Return whether each block starts inside quotes, collecting one small row per block."""
    transitions = sorted(
        lines.mapInArrow(_compute_quote_transitions, _QUOTE_TRANSITION_SCHEMA).collect()
    )
    starts_inside, in_quotes = {}, False
    for file, block, from_outside, from_inside in transitions:
        starts_inside[file, block] = in_quotes and block > 0
        in_quotes = from_inside if starts_inside[file, block] else from_outside
    return starts_inside


def _compute_quote_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file, block), chunks in _blocks(batches):
        states = {"from_outside": False, "from_inside": True}
        for chunk in chunks:
            line_states = _compute_line_quote_states(chunk["line"])
            states = {
                name: bool(line_states[in_quotes][-1])
                for name, in_quotes in states.items()
            }
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, **states}])


def _split_record_fragments(
    starts_inside: Mapping[Block, bool],
    line_end: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each chunk of lines into records, of which the first and last may be partial."""
    for block_id, chunks in _blocks(batches):
        in_quotes = starts_inside[block_id]
        line_offset = 0
        for chunk in chunks:
            lines = chunk["line"]
            ends_in_quotes = _compute_line_quote_states(chunk["line"])[in_quotes]
            if line_end == "\r\n":
                lines = pc.if_else(
                    pc.ends_with(lines, "\r"), pc.binary_slice(lines, 0, -1), lines
                )
            keep_mask = ends_in_quotes | (pc.binary_length(lines).to_numpy() > 0)
            lines = lines.filter(keep_mask).view(pa.string())
            offsets = np.union1d(
                [0, len(lines)], np.flatnonzero(~ends_in_quotes[keep_mask]) + 1
            )
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            is_first = offsets[:-1] == 0
            is_last = offsets[1:] == len(lines)
            position_cols = {
                name: chunk[name][: len(records)] for name in ("file", "block")
            }
            position_cols["place"] = line_offset + offsets[:-1]
            flag_cols = {
                "opens": ~(is_first & in_quotes),
                "at_edge": is_first | is_last,
            }
            yield pa.record_batch({**position_cols, "record": records, **flag_cols})
            in_quotes = ends_in_quotes[-1]
            line_offset = line_offset + len(lines)


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Block, Iterator[pa.RecordBatch]]]:
    """Group a task's lines by block, in chunks of at most one batch."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = np.array([batch["file"].to_numpy(), batch["block"].to_numpy()])
        offsets = np.union1d(
            [0, len(batch)], np.flatnonzero(np.diff(keys).any(axis=0)) + 1
        )
        return map(batch.slice, offsets[:-1], np.diff(offsets))

    def get_block_id(chunk: pa.RecordBatch) -> Block:
        return chunk["file"][0].as_py(), chunk["block"][0].as_py()

    return itertools.groupby(
        itertools.chain.from_iterable(map(split_by_block, batches)), get_block_id
    )


def _compute_line_quote_states(lines: pa.Array) -> dict[bool, np.ndarray]:
    """Return whether each line ends inside quotes, keyed by the initial quote state.

    Each line preserves the state, toggles it, or resets it to a fixed value.
    """
    from_outside, from_inside = (
        np.asarray(pc.match_substring_regex(text, _ENDS_IN_QUOTES_PATTERN))
        for text in (lines, pc.binary_replace_slice(lines, 0, 0, '"'))
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    reset_positions = np.where(
        from_outside == from_inside, np.arange(1, len(lines) + 1), 0
    )
    last_reset = np.maximum.accumulate(reset_positions)
    base_states = from_outside ^ toggle_parity
    return {
        initial: np.append(initial, base_states)[last_reset] ^ toggle_parity
        for initial in (False, True)
    }
