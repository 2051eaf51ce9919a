"""Skew-aware window calculations that never send a hot key or a whole table to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimmable.operators.joins import null_safe_join
from swimmable.operators.skew import HotKeys, split_count
from swimmable.workspace import materialize


def with_group_totals(
    rows: DataFrame, hot_keys: HotKeys, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add ``aggregates`` to each row, computed per group of ``hot_keys.columns``.

    Non-hot keys use a window. Hot keys are aggregated to one row each and joined back with a
    broadcast, so their rows are never shuffled.
    """
    window = Window.partitionBy(*hot_keys.columns)
    window_columns = {name: agg.over(window) for name, agg in aggregates.items()}
    if not hot_keys:
        return rows.withColumns(window_columns)
    hot_rows = rows.filter(hot_keys.matches)
    hot_totals = hot_rows.groupBy(*hot_keys.columns).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    non_hot_rows = rows.filter(~hot_keys.matches).withColumns(window_columns)
    return non_hot_rows.unionByName(
        null_safe_join(hot_rows, F.broadcast(hot_totals), hot_keys.columns)
    )


def with_running_sums(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column],
    terms: Mapping[str, Column],
) -> DataFrame:
    """Add running sums of ``terms`` per group of ``hot_keys.columns``, including the current row.

    Non-hot keys use a window, and hot keys are range-partitioned. The terms must not be null.
    """
    keys = hot_keys.columns
    if not hot_keys:
        return rows.withColumns(running_sums(keys, order_by, terms))
    rows = materialize(rows)
    non_hot_rows = rows.filter(~hot_keys.matches).withColumns(
        running_sums(keys, order_by, terms)
    )
    return non_hot_rows.unionByName(
        with_range_partitioned_running_sums(
            rows.filter(hot_keys.matches), keys, order_by, terms
        )
    )


def running_sums(
    keys: Sequence[str], order_by: Sequence[Column], terms: Mapping[str, Column]
) -> dict[str, Column]:
    """Build running-sum window expressions for groups that fit in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {name: F.sum(term).over(window) for name, term in terms.items()}


def with_range_partitioned_running_sums(
    hot_rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    terms: Mapping[str, Column],
) -> DataFrame:
    """Add running sums for a few huge groups, offsetting each range by preceding ranges' totals."""
    partitioned = hot_rows.repartitionByRange(
        split_count(hot_rows.sparkSession), *keys, *order_by
    )
    # Range bounds are resampled on every evaluation, so materialize before using them twice.
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))

    preceding = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {name: f"{name}_carried" for name in terms}
    offsets = partitioned.groupBy(*keys, "range").agg(
        *(
            F.sum(F.sum(term)).over(preceding).alias(offset_columns[name])
            for name, term in terms.items()
        )
    )
    # Safe to broadcast: the row count is at most the number of ranges plus the number of hot keys.
    with_offsets = null_safe_join(partitioned, F.broadcast(offsets), [*keys, "range"])
    local_sums = running_sums([*keys, "range"], order_by, terms)
    summed = with_offsets.withColumns(
        {
            name: local_sums[name] + F.coalesce(offset_columns[name], F.lit(0))
            for name in terms
        }
    )
    return summed.drop("range", *offset_columns.values())
