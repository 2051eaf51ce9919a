"""Cached passes over a table, for iterative algorithms that sum over all rows in each iteration."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swimmable.llm.columns import release_memory
from swimmable.workspace import cached, materialize

Block = TypeVar("Block")


class BlockDataset(Generic[Block]):
    """A table stored as preprocessed blocks for repeated aggregation."""

    def __init__(self, blocks: DataFrame) -> None:
        self._blocks = blocks

    def total(self, map_func: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum ``map_func`` over all blocks (0 if empty). The driver collects one array per core."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                pickle.loads(value.as_buffer())
                for batch in batches
                for value in batch[0]
            )
            yield _serialize_block(sum(map(map_func, blocks)))

        partial_sums = self._blocks.mapInArrow(sum_partition, "block binary").collect()
        return sum(pickle.loads(row.block) for row in partial_sums)


@contextmanager
def passes_over(
    rows: DataFrame, pack: Callable[[pa.RecordBatch], Iterable[Block]]
) -> Iterator[BlockDataset[Block]]:
    """Convert the rows to bounded-size blocks once with ``pack`` and cache them on the executors.

    The rows are materialized to shared storage first, so blocks are cheap to recompute if an
    executor is lost.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _serialize_block(block) for batch in batches for block in pack(batch)
        )
        release_memory()

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    with cached(
        materialize(rows).mapInArrow(pack_partition, "block binary").coalesce(n_cores)
    ) as blocks:
        blocks.count()
        yield BlockDataset(blocks)


def _serialize_block(value: object) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]})
