"""K-means clustering of stations by seasonal profile."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.workspace import cached, materialize

QUARTERS = ("q1", "q2", "q3", "q4")
MIN_RESULTS_PER_QUARTER = 3

# Use many initializations, since a single k-means run often converges to a poor local optimum.
N_STARTS = 64

Centroids = list[list[float]]


def compute_quarterly_profiles(results: DataFrame) -> DataFrame:
    """Compute each station's mean log result per quarter, centred on the mean of the four."""
    quarter = F.quarter("date_sampled")
    log_value = F.log10("result_value")
    logs_by_quarter = {
        name: F.when(quarter == number, log_value)
        for number, name in enumerate(QUARTERS, start=1)
    }
    quarterly_means = results.groupBy("station_id").agg(
        F.least(*map(F.count, logs_by_quarter.values())).alias("fewest"),
        *(
            F.avg(quarter_log).alias(name)
            for name, quarter_log in logs_by_quarter.items()
        ),
    )
    overall_mean = f"({' + '.join(QUARTERS)}) / {len(QUARTERS)}"
    return quarterly_means.filter(
        F.col("fewest") >= MIN_RESULTS_PER_QUARTER
    ).selectExpr(
        "station_id", *(f"{name} - {overall_mean} AS {name}" for name in QUARTERS)
    )


def k_means(points: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Add ``cluster_num`` (0 to ``k`` - 1) from the lowest-cost run of Lloyd's algorithm.

    All runs iterate together over all ``points``, with one aggregation per iteration, until the
    assignments converge. Only centroids are collected to the driver. If there are fewer than ``k``
    distinct points, each gets its own cluster.
    """
    points = materialize(points)
    with cached(points.select(*feature_cols)) as features:
        active_runs, best_by_run = _init_centroids(features, k), {}
        while active_runs:
            active_runs = _update_centroids(features, active_runs, best_by_run)
    if not best_by_run:
        return points.withColumn("cluster_num", F.lit(0))
    _, best_centroids = min(best_by_run.values())
    return _assign_clusters(points, feature_cols, {0: sorted(best_centroids)}).select(
        *points.columns, "cluster_num"
    )


def _init_centroids(features: DataFrame, k: int) -> dict[int, Centroids]:
    """Seed each run with k-means++, weighting points by squared distance to the nearest centroid."""
    feature_cols = features.columns
    runs = defaultdict(list)
    run_ids = F.explode(F.sequence(F.lit(0), F.lit(N_STARTS - 1)))
    candidates = features.withColumn("run", run_ids).withColumn("distance", F.lit(1.0))
    for step in range(k):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*feature_cols, "run", F.lit(step)), 12)
            + 0.5
        ) / 2**52
        # Weighted sampling: an exponential draw is the minimum with probability proportional to
        # its rate.
        sampled_point = F.min_by(
            F.array(*feature_cols), -F.log(uniform) / F.col("distance")
        )
        if not (
            new_centroids := candidates.filter("distance > 0")
            .groupBy("run")
            .agg(sampled_point)
            .collect()
        ):
            break
        for run, centroid in new_centroids:
            runs[run].append(centroid)
        candidates = _assign_clusters(features, feature_cols, runs)
    return runs


def _update_centroids(
    features: DataFrame,
    runs: dict[int, Centroids],
    best_by_run: dict[int, tuple[float, Centroids]],
) -> dict[int, Centroids]:
    """Record runs whose cost decreased in ``best_by_run`` and return their updated centroids."""
    feature_cols = features.columns
    stats_by_run = defaultdict(list)
    cluster_stats = _assign_clusters(features, feature_cols, runs).groupBy(
        "run", "cluster_num"
    )
    cluster_stats = cluster_stats.agg(
        F.sum("distance"), F.array(*map(F.avg, feature_cols))
    )
    for run, _, *stats in sorted(cluster_stats.collect()):
        stats_by_run[run].append(stats)

    updated_runs = {}
    for run, centroids in runs.items():
        costs, means = zip(*stats_by_run[run], strict=True)
        cost, (previous_cost, _) = math.fsum(costs), best_by_run.get(
            run, (math.inf, None)
        )
        # Allow for rounding error, since distributed summation order is nondeterministic.
        if cost < previous_cost * (1 - 1e-12) and len(means) == len(centroids):
            best_by_run[run], updated_runs[run] = (cost, centroids), list(means)
    return updated_runs


def _assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], runs: dict[int, Centroids]
) -> DataFrame:
    """Return the nearest ``cluster_num`` and its squared ``distance`` for each point and ``run``."""
    runs_json = json.dumps(
        [{"run": run, "centres": centroids} for run, centroids in runs.items()]
    )
    runs_array = F.from_json(
        F.lit(runs_json), "array<struct<run: int, centres: array<array<double>>>>"
    )

    def squared_distance(cluster: int) -> Column:
        squared_diffs = (
            f"pow({name} - centres[{cluster}][{i}], 2)"
            for i, name in enumerate(feature_cols)
        )
        return F.expr(" + ".join(squared_diffs))

    distances = F.array(*map(squared_distance, range(min(map(len, runs.values())))))
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return (
        points.select("*", F.inline(runs_array))
        .withColumn("distances", distances)
        .withColumns(
            {"cluster_num": nearest.cast("int"), "distance": F.array_min("distances")}
        )
    )
