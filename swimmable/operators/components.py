"""Connected components of units linked by shared stations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.operators.joins import lookup_join
from swimmable.workspace import materialize

MAX_LINKS_PER_TASK = 1_000_000


def group_linked_units(station_units: DataFrame) -> DataFrame:
    """Label each unit with its component's minimum unit ID, unit count and station count."""
    memberships = materialize(
        station_units.select("station_id", "au").dropna().distinct()
    )
    # Link each unit only to its station's first unit, rather than generating all pairs.
    first_units = memberships.groupBy("station_id").agg(F.min("au").alias("first_au"))
    memberships = lookup_join(
        memberships, first_units, ["station_id"], spread_by=["au"]
    )
    edges = memberships.where("au != first_au").selectExpr(
        "first_au AS node", "au AS neighbour"
    )

    units = memberships.groupBy("au").agg(
        F.expr("count_if(au = first_au)").alias("n_own_stations")
    )
    labelled = units.join(
        connected_components(edges).toDF("au", "component"), "au", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "au"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("au").alias("group_au"),
        F.count("*").alias("n_units"),
        F.sum("n_own_stations").alias("n_stations"),
    )
    joined = lookup_join(
        labelled, component_stats, ["component"], spread_by=["au"], n_facts="n_units"
    )
    return joined.select("au", "group_au", "n_units", "n_stations")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a (node, neighbour) edge list with its ``component``'s representative.

    Each iteration merges the edges in every partition into local clusters. Clusters that share a
    node form the next iteration's edges. The first iteration range-partitions by node name, since
    reaches of the same river have similar names. Later ones partition by the lower endpoint hash,
    so any chain shrinks by about a third per iteration regardless of naming.
    """
    levels = []
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    node_type = edges.dtypes[0][1]
    edges = materialize(edges.distinct())
    while n_edges := edges.count():
        n_partitions = max(
            math.ceil(n_edges / MAX_LINKS_PER_TASK), 1 if levels else min_partitions
        )
        endpoint_keys = [
            F.xxhash64(name, F.lit(len(levels))) if levels else name
            for name in edges.columns
        ]
        partitioned = edges.repartitionByRange(
            n_partitions, F.least(*endpoint_keys), F.greatest(*endpoint_keys)
        )
        clusters = materialize(
            partitioned.mapInPandas(_merge, f"node {node_type}, cluster {node_type}")
        )
        level = clusters.groupBy("node").agg(F.min("cluster").alias("component"))
        levels.append(level)
        if n_partitions == 1:
            break
        cluster_edges = clusters.join(level, "node").where("cluster != component")
        edges = materialize(
            cluster_edges.selectExpr(
                "component AS node", "cluster AS neighbour"
            ).distinct()
        )

    labels = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        parent_labels = materialize(labels.toDF("component", "merged"))
        joined = lookup_join(
            level, parent_labels, ["component"], "left", spread_by=["node"]
        )
        labels = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def find_min_reachable_nodes(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in an edge array and the minimum node reachable from each."""
    codes, nodes = pd.factorize(edges.ravel(), sort=True)
    endpoints = codes.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return nodes, nodes[root]


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if edge_batches := list(batches):
        nodes, clusters = find_min_reachable_nodes(pd.concat(edge_batches).to_numpy())
        yield pd.DataFrame({"node": nodes, "cluster": clusters})
