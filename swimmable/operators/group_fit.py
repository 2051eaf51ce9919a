"""Fit iterative estimates for many groups at once, handling skewed group sizes.

An iteration depends on its points only through sums, minima and maxima. The same two functions can
therefore run a small group to convergence within one task, or aggregate a large group across the
cluster with one Spark job per step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.operators.joins import lookup_join
from swimmable.workspace import materialize

MAX_POINTS_IN_TASK = 50_000


@dataclass(frozen=True)
class Iteration:
    """One step of an iterative estimate, vectorized across groups.

    Attributes:
        measure: Maps points, joined with their group's state, to the terms to aggregate.
        statistics: The per-group aggregate function for each term: "sum", "min" or "max".
        update: Maps each group's state and statistics to its next state, and sets ``done``.
    """

    measure: Callable[[pd.DataFrame], pd.DataFrame]
    statistics: Mapping[str, str]
    update: Callable[[pd.DataFrame], pd.DataFrame]

    def totals(self, points: pd.DataFrame, key: str) -> pd.DataFrame:
        return self.measure(points).groupby(points[key]).agg(self.statistics)


def fit_groups(
    points: DataFrame,
    key: str,
    start: Mapping[str, Column],
    having: Column,
    iteration: Iteration,
) -> DataFrame:
    """Return the final state of each group of ``points`` whose initial state satisfies ``having``.

    ``start`` defines the initial state as aggregates over the group's points.
    """
    points = materialize(points)
    initial_state = [
        *(expr.alias(name) for name, expr in start.items()),
        F.expr("false AS done"),
    ]
    large_groups = materialize(
        points.groupBy(key)
        .agg(*initial_state, (F.count("*") > MAX_POINTS_IN_TASK).alias("large"))
        .where("large")
        .drop("large")
    )

    def join_large_groups(how: str) -> DataFrame:
        return lookup_join(
            points, large_groups.select(key), [key], how, spread_by=points.columns
        )

    packed = F.collect_list(F.struct(*points.drop(key).columns)).alias("points")
    small_groups = (
        join_large_groups("anti").groupBy(key).agg(*initial_state, packed).where(having)
    )
    fitted = _fit_within_partitions(small_groups, iteration)

    active_groups = large_groups.where(having)
    if active_groups.isEmpty():
        return fitted
    large_group_points = materialize(join_large_groups("semi"))
    while not active_groups.isEmpty():
        states = materialize(
            _run_distributed_step(large_group_points, active_groups, key, iteration)
        )
        fitted = fitted.unionByName(states.where("done"))
        active_groups = states.where("NOT done")
    return fitted


def _fit_within_partitions(groups: DataFrame, iteration: Iteration) -> DataFrame:
    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            initial_states = batch.drop_columns("points")
            packed = batch["points"]
            states = initial_states.to_pandas()
            points = pa.RecordBatch.from_struct_array(packed.flatten()).to_pandas()
            points["group"] = packed.value_parent_indices().to_numpy()
            while len(states):
                totals = iteration.totals(points.join(states, on="group"), "group")
                states = iteration.update(states.join(totals))[states.columns]
                yield pa.RecordBatch.from_pandas(
                    states[states.done], initial_states.schema, preserve_index=False
                )
                states = states[~states.done]
                points = points[points.group.isin(states.index)]

    return groups.mapInArrow(fit_batches, groups.drop("points").schema)


def _run_distributed_step(
    points: DataFrame, states: DataFrame, key: str, iteration: Iteration
) -> DataFrame:
    state_columns = states.columns

    def compute_partial_totals(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        return (iteration.totals(batch, key).reset_index() for batch in batches)

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (iteration.update(batch)[state_columns] for batch in batches)

    statistics = iteration.statistics
    template = states.select(
        key, *(F.lit(None).cast("double").alias(name) for name in statistics)
    )
    totals = (
        lookup_join(points, states, [key], spread_by=points.columns)
        .mapInPandas(compute_partial_totals, template.schema)
        .groupBy(key)
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in statistics.items()
            )
        )
    )
    return states.join(totals, key).mapInPandas(update_states, states.schema)
