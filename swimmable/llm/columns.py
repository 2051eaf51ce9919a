"""Column expression and Arrow UDF helpers for text processing."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target size of each slice processed in Python, in bytes of text or list elements.
SLICE_SIZE = 1 << 20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(text))


def text_key(text: Column | str) -> Column:
    """Return a 64-bit hash of the text, treating null as an empty string."""
    return F.xxhash64(null_to_empty(text))


def hash_range(hash_col: Column | str, n_ranges: int) -> Column:
    """Map a 64-bit hash, treated as unsigned, to one of ``n_ranges`` equal-width ranges."""
    return F.shiftright(F.shiftrightunsigned(hash_col, 32) * n_ranges, 32).cast("int")


def stash_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols`` and rename the existing columns by position to avoid name collisions."""
    stashed_names = [f"carried_{index}" for index in range(len(rows.columns))]
    return rows.select("*", *temp_cols.values()).toDF(*stashed_names, *temp_cols)


def restore_columns(
    rows: DataFrame, original: DataFrame, **new_cols: Column
) -> DataFrame:
    """Restore the stashed columns of ``original`` and add ``new_cols``, overriding by name."""
    restored_cols = [
        F.col(f"carried_{index}").alias(name)
        for index, name in enumerate(original.columns)
        if name.lower() not in new_cols
    ]
    return rows.select(
        *restored_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def evaluated_once(body: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate an expression builder so that its first argument is evaluated once per row.

    Spark would otherwise inline the argument's expression at every use, which inside a
    higher-order array function means evaluating it once per element.
    """

    @functools.wraps(body)
    def wrapper(value: Column, *args: object) -> Column:
        return F.transform(F.array(value), lambda computed: body(computed, *args))[0]

    return wrapper


def map_slices(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a string or array column in Arrow slices of bounded size.

    Rows are never split, so a slice can exceed ``SLICE_SIZE`` by at most the size of one row.
    """

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        release_memory()

    return apply_to_slices(column)


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task, since the Python worker is reused."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(batch: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of strings or lists at row boundaries into slices of about ``SLICE_SIZE``."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(batch).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_SIZE
    )
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)
