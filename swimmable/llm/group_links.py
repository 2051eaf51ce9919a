"""Link similar members within each group, handling skewed groups of any size.

Each task emits only enough edges to span its connected components, never all matching pairs.
A small group is compared in a single task. A large group is split into blocks that are each
compared with the group's anchor (its most central member), which resolves a large cluster of
near-duplicates in linear time. Members not connected to the anchor (flagged ``stray``) are then
compared with each other and with the matched members, one block pair at a time. This preserves
connectivity while limiting each task to two blocks.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.operators.joins import lookup_join
from swimmable.workspace import materialize

# A member's weight is its payload size in bytes, floored at MIN_WEIGHT. Blocks target
# SMALL_GROUP_WEIGHT and grow up to LARGEST_BLOCK_WEIGHT when there are many unmatched members.
MIN_WEIGHT = 1 << 10
SMALL_GROUP_WEIGHT = 1 << 18
LARGEST_BLOCK_WEIGHT = 1 << 20

# Maps (payloads, n) to a boolean similarity matrix of the first n payloads against all payloads.
Comparison = Callable[[Sequence[bytes], int], np.ndarray]

_ROOTS_SCHEMA = "group bigint, node bigint, root bigint"


def link_within_groups(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return (node, neighbour) edges with the same connected components as all similar pairs.

    ``members`` has one row per ``group`` and ``node``, with the node's binary ``payload``.
    ``centrality`` estimates how many other members the node matches and only affects performance.
    """
    weight = F.greatest(F.length("payload"), F.lit(MIN_WEIGHT))
    members = materialize(members).withColumn("weight", weight)
    anchor = F.max(F.struct("centrality", "node", "payload")).dropFields("centrality")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        F.sum("weight").alias("total"),
        anchor.alias("anchor"),
    )
    large_groups = materialize(group_stats.filter(F.col("total") > SMALL_GROUP_WEIGHT))

    small_group_members = lookup_join(
        members,
        large_groups,
        ["group"],
        "anti",
        spread_by=["node"],
        n_facts="n_members",
    )
    roots = _find_roots(
        small_group_members.groupBy("group").agg(*_collect_members(F.lit(True))),
        compare,
    )
    if not large_groups.isEmpty():
        roots = roots.union(_find_roots_in_large_groups(members, large_groups, compare))
    return roots.filter("node != root").selectExpr("root AS node", "node AS neighbour")


def _find_roots_in_large_groups(
    members: DataFrame, large_groups: DataFrame, compare: Comparison
) -> DataFrame:
    join_on_group = functools.partial(lookup_join, keys=["group"], n_facts="n_members")
    large_group_members = join_on_group(
        members, large_groups, spread_by=["node"]
    ).withColumns(
        {
            "anchor": F.col("anchor.node"),
            "block": _block_id(F.col("total") / SMALL_GROUP_WEIGHT),
        }
    )
    blocks = (
        large_group_members.filter("node != anchor")
        .groupBy("group", "block")
        .agg(*_collect_members(F.lit(True)))
    )
    blocks_with_anchor = join_on_group(
        blocks, large_groups, spread_by=["block"]
    ).selectExpr(
        "group", "array_prepend(members, anchor) AS members", "n_first + 1 AS n_first"
    )
    with_roots = large_group_members.join(
        _find_roots(blocks_with_anchor, compare), ["group", "node"], "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "anchor"))
    )
    block_pairs = _build_block_pairs(
        with_roots.withColumn("stray", F.col("root") != F.col("anchor"))
    )
    return with_roots.select("group", "node", "root").union(
        _find_roots(block_pairs, compare)
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block of unmatched members with itself and every later block, one row per pair."""
    is_unmatched = F.col("stray")
    unmatched_weight, matched_weight = (
        F.sum(F.when(cond, F.col("weight"))) for cond in (is_unmatched, ~is_unmatched)
    )
    block_weight = F.least(
        F.greatest(unmatched_weight, F.lit(SMALL_GROUP_WEIGHT)),
        F.lit(LARGEST_BLOCK_WEIGHT),
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(unmatched_weight / block_weight).alias("n_stray"),
        F.ceil(matched_weight / block_weight).alias("n_settled"),
        F.count("*").alias("size"),
    )
    block_counts = materialize(block_counts.filter("n_stray > 0"))
    n_unmatched_blocks = F.col("n_stray")
    n_matched_blocks = F.col("n_settled")
    own_block = F.when(is_unmatched, _block_id(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _block_id(n_matched_blocks)
    )
    n_partners = F.when(is_unmatched, n_unmatched_blocks + n_matched_blocks).otherwise(
        n_unmatched_blocks
    )
    replicated = lookup_join(
        members, block_counts, ["group"], spread_by=["node"], n_facts="size"
    ).withColumns(
        {"own": own_block, "partner": F.explode(F.sequence(F.lit(0), n_partners - 1))}
    )
    block_pairs = replicated.groupBy(
        "group", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return block_pairs.agg(*_collect_members(F.col("own") <= F.col("partner")))


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), F.ceil(n_blocks))


def _collect_members(is_first: Column) -> tuple[Column, Column]:
    """Return aggregates for the member list, with ``is_first`` rows leading, and those rows' count."""
    member = F.struct("node", "payload")
    members = F.concat(
        *(F.collect_list(F.when(cond, member)) for cond in (is_first, ~is_first))
    )
    return members.alias("members"), F.count_if(is_first).alias("n_first")


def _find_roots(grouped: DataFrame, compare: Comparison) -> DataFrame:
    """Map each member to its root: the first member of its list in the same connected component."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, member_lists, first_counts in (
            batch.columns for batch in batches if len(batch)
        ):
            nodes, payloads = member_lists.flatten().flatten()
            sizes = member_lists.value_lengths().to_numpy()
            root_indices = []
            for end, size, n_first in zip(
                sizes.cumsum(), sizes, first_counts.to_pylist(), strict=True
            ):
                is_similar = compare(
                    payloads.slice(end - size, size).to_pylist(), n_first
                )
                root_indices.append(end - size + _label_components(is_similar))
            group = np.repeat(groups.to_numpy(), sizes)
            root = nodes.take(np.concatenate(root_indices))
            yield pa.record_batch({"group": group, "node": nodes, "root": root})

    return grouped.select("group", "members", "n_first").mapInArrow(
        assign_roots, _ROOTS_SCHEMA
    )


def _label_components(is_similar: np.ndarray) -> np.ndarray:
    """Label connected components by breadth-first search, given the adjacency matrix's first rows."""
    n_first, size = is_similar.shape
    adjacency = np.zeros((size, size), bool)
    adjacency[:n_first], adjacency[:, :n_first] = is_similar, is_similar.T
    roots = np.full(size, -1)
    for start in range(size):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
