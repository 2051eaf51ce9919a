"""Sort a large table and assign global row numbers in one pass, using precomputed counts.

A standard sort evaluates its input once to sample range bounds and again to shuffle it, and
numbering then needs the size of every range partition. Here both the bounds and the sizes come from
exact row counts grouped by the leading sort columns. Each row is routed directly to its partition,
whose starting offset is known before the row is read.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from swimmable.operators import skew
from swimmable.workspace import materialize

# Oversampling factor: finer buckets can be merged into evenly sized range partitions.
BUCKETS_PER_RANGE = 16

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33

_SOUGHT, _STRETCH = "_sought", "_stretch"


def number_rows(
    rows: DataFrame, sort_cols: Sequence[str], counts: Sequence[DataFrame] = ()
) -> DataFrame:
    """Sort ``rows`` ascending with nulls last, and number them from 1 in a leading ``row_num``.

    Each DataFrame in ``counts`` has a prefix of ``sort_cols`` and the row count per group in
    ``n_rows``. Together they must count every row exactly once, and no group may be nested in a
    coarser one. ``rows`` is evaluated once. It is materialized and counted at row level only if
    there are no counts, or if a counted group is too large for one task.

    The result is globally sorted, so files written from it are in order too.
    """
    key = _sort_key(rows, sort_cols, sort_cols)
    if not counts:
        rows = materialize(rows)
        counts = [rows.select(*sort_cols, F.lit(1).alias("n_rows"))]
    keyed_counts = (
        df.select(_sort_key(rows, sort_cols, df.columns), "n_rows") for df in counts
    )
    group_counts = functools.reduce(DataFrame.union, keyed_counts)

    buckets = _RangeBuckets.of(group_counts)
    if skewed_ids := buckets.crowded():
        rows = materialize(rows)
        is_skewed = F.col(_STRETCH).isin(skewed_ids)
        skewed_rows = buckets.place(rows.select(key, F.lit(1)), F.col("key")).filter(
            is_skewed
        )
        other_groups = buckets.place(group_counts, F.col("key")).filter(~is_skewed)
        buckets = _RangeBuckets.of(other_groups.union(skewed_rows).drop(_STRETCH))

    # As with any other shuffle, use fewer tasks for small inputs unless AQE coalescing is disabled.
    coalescing = rows.sparkSession.conf.get(
        "spark.sql.adaptive.coalescePartitions.enabled"
    )
    ranges = buckets.joined(
        min_rows=skew.MIN_HOT_ROWS if coalescing.lower() == "true" else 1
    )
    offsets_json = str([*itertools.accumulate(ranges.sizes, initial=1)])
    partition_offset = F.from_json(F.lit(offsets_json), "array<bigint>")[
        F.spark_partition_id()
    ]
    row_num = partition_offset + F.monotonically_increasing_id() % _IDS_PER_PARTITION
    return (
        ranges.place(rows, key)
        .repartitionById(len(ranges.sizes), F.col(_STRETCH))
        .sortWithinPartitions(*map(F.asc_nulls_last, sort_cols))
        .select(row_num.alias("row_num"), *rows.columns)
    )


@dataclass(frozen=True)
class _RangeBuckets:
    """Contiguous sort key ranges and their exact row counts.

    ``bounds`` holds the JSON-encoded lower bound of every bucket except the first. The number of
    buckets scales with the session's task count, not with the row count.
    """

    bounds: list[str]
    sizes: list[int]
    key_type: DataType
    n_tasks: int

    @classmethod
    def of(cls, counts: DataFrame) -> _RangeBuckets:
        """Sample bucket bounds from the keys, weighted by ``n_rows``, and count rows per bucket."""
        n_tasks = skew.task_count(counts.sparkSession)
        weighted = counts.withColumn("lot", F.try_divide(F.rand(seed=0), "n_rows"))
        sampled = weighted.orderBy(F.asc_nulls_last("lot")).limit(
            BUCKETS_PER_RANGE * n_tasks
        )
        bounds_expr = F.transform(
            F.sort_array(F.collect_set("key")), lambda key: F.to_json(key)
        )
        buckets = cls(
            sampled.agg(bounds_expr).first()[0],
            [],
            counts.schema["key"].dataType,
            n_tasks,
        )
        sizes = dict(
            buckets.place(counts, F.col("key"))
            .groupBy(_STRETCH)
            .sum("n_rows")
            .collect()
        )
        return replace(
            buckets, sizes=[sizes.get(i, 0) for i in range(len(buckets.bounds) + 1)]
        )

    def rows_per_task(self, min_rows: int) -> int:
        return max(math.ceil(sum(self.sizes) / self.n_tasks), min_rows)

    def crowded(self) -> list[int]:
        """Return the indices of buckets that exceed the target row count per task."""
        target_size = self.rows_per_task(skew.MIN_HOT_ROWS)
        return [index for index, size in enumerate(self.sizes) if size > target_size]

    def joined(self, min_rows: int) -> _RangeBuckets:
        """Merge adjacent buckets until each reaches the target row count per task."""
        target_size = self.rows_per_task(min_rows)
        bounds = []
        sizes = self.sizes[:1]
        for bound, size in zip(self.bounds, self.sizes[1:], strict=True):
            if sizes[-1] >= target_size:
                bounds.append(bound)
                sizes.append(0)
            sizes[-1] += size
        return replace(self, bounds=bounds, sizes=sizes)

    def place(self, rows: DataFrame, key: Column) -> DataFrame:
        """Add each row's bucket index, found by binary search on its key.

        The search is unrolled into a column per step for codegen; a loop would be interpreted.
        """
        rows = rows.withColumns({_SOUGHT: key, _STRETCH: F.lit(0)})
        index = F.col(_STRETCH)
        for level in reversed(range(len(self.bounds).bit_length())):
            pivots_json = ",".join(self.bounds[(1 << level) - 1 :: 2 << level])
            pivot = F.get(
                F.from_json(F.lit(f"[{pivots_json}]"), ArrayType(self.key_type)), index
            )
            next_bit = F.when(pivot <= F.col(_SOUGHT), 1).otherwise(0)
            rows = rows.withColumn(_STRETCH, 2 * index + next_bit)
        # The explode blocks predicate pushdown, which would double a filter's size at every step.
        return rows.withColumn(_STRETCH, F.explode(F.array(index))).drop(_SOUGHT)


def _sort_key(
    rows: DataFrame, sort_cols: Sequence[str], available_cols: Sequence[str]
) -> Column:
    """Build a nulls-last struct key. Columns not in ``available_cols`` sort before any value."""
    fields = []
    for name in sort_cols:
        if name in available_cols:
            fields += [F.isnull(name), F.col(name)]
        else:
            fields += [
                F.lit(None).cast(dtype)
                for dtype in ("boolean", rows.schema[name].dataType)
            ]
    return F.struct(
        *(field.alias(f"f{index}") for index, field in enumerate(fields))
    ).alias("key")
