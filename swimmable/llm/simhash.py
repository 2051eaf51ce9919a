"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016). For any two
fingerprints within the Hamming radius, some mask clears all their differing bits, so they collide
in that mask's hash table. Oversized buckets are split recursively with the same scheme, over the
bits that their mask excluded. This bounds the group size per task without false negatives.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from swimmable.llm.columns import map_slices, null_to_empty, text_key
from swimmable.operators.components import (
    connected_components,
    find_min_reachable_nodes,
)
from swimmable.operators.joins import lookup_join
from swimmable.workspace import materialize

MAX_BUCKET = 1_024
# The number of hash tables doubles with each extra bit of radius, reaching 255 at this limit.
MAX_RADIUS = 7

_BUCKET_KEYS = ["mask", "masked"]
_SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash of the full text: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles are counted,
    and tied bits are 0. A text with fewer than ``shingle_words`` words produces a single shingle.
    Null and blank texts have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(raw.lower().split(), shingle_words)
            for raw in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_slices(null_to_empty(text).cast("binary"), fingerprint_batch, "bigint")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return id, fingerprint, component_id, group_size, kept and text_key for each row.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and each
    connected component forms a group. A group's smallest id is its ``component_id``, and that
    document is marked ``kept``. Null ids sort last. Ties on id are broken by the lowest
    ``text_key``, and identical rows get identical results. Texts are never truncated, and null text
    is treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = docs.select(
        F.col(id_col).alias("id"),
        text_key(text_col).alias("text_key"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    fingerprinted = materialize(fingerprinted)
    doc_key = F.struct(F.isnull("id").alias("unnamed"), "id", "text_key")
    fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), F.count("*").alias("n_docs")
        )
    )

    components = connected_components(link_fingerprints(fingerprints, radius))
    members = materialize(
        fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR n_docs > 1")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("first").alias("keeper"),
        F.sum("n_docs").alias("group_size"),
        F.count("*").alias("n_fingerprints"),
    )
    groups = lookup_join(
        members,
        group_stats,
        ["component"],
        spread_by=["fingerprint"],
        n_facts="n_fingerprints",
    )
    groups = materialize(groups.select("fingerprint", "n_docs", "keeper", "group_size"))

    canonical_doc = F.coalesce("keeper", doc_key)
    return lookup_join(
        fingerprinted, groups, ["fingerprint"], "left", n_facts="n_docs"
    ).select(
        F.col("id").alias(id_col),
        "fingerprint",
        canonical_doc["id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_doc == doc_key).alias("kept"),
        "text_key",
    )


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (node, neighbour) connecting all distinct ``fingerprint`` values within ``radius``.

    Each bucket emits only enough edges to span its components, rather than every matching pair.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    pending, masks, levels = (
        fingerprints.select("fingerprint", F.lit(0).alias("mask")),
        [0],
        [],
    )
    while masks:
        child_masks = [
            F.when(F.col("mask") == m, F.lit(covering_masks(radius, m))) for m in masks
        ]
        entries = pending.select(
            "fingerprint", F.explode(F.coalesce(*child_masks)).alias("mask")
        )
        entries = entries.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = materialize(entries.groupBy(*_BUCKET_KEYS).count().filter("count > 1"))
        members = lookup_join(
            entries, sizes, _BUCKET_KEYS, spread_by=["fingerprint"], n_facts="count"
        )

        is_oversized = F.col("count") > MAX_BUCKET
        levels.append(
            members.filter(~is_oversized)
            .groupBy(*_BUCKET_KEYS)
            .agg(F.collect_list("fingerprint"))
        )
        masks = [
            row.mask
            for row in sizes.filter(is_oversized).select("mask").distinct().collect()
        ]
        if masks:
            pending = materialize(
                members.filter(is_oversized).select("fingerprint", "mask")
            )

    buckets = functools.reduce(DataFrame.union, levels).drop(*_BUCKET_KEYS)
    find_edges = functools.partial(_link_buckets, radius)
    return buckets.mapInArrow(find_edges, "node bigint, neighbour bigint")


def covering_masks(radius: int, parent_mask: int = 0) -> np.ndarray:
    """Return masks extending ``parent_mask`` such that any ``radius`` other bits are unset in one.

    Each free bit and each mask is assigned a non-zero binary vector of length ``radius + 1``. A mask
    includes the bits whose vectors have an odd dot product with its own. Coverage holds because any
    ``radius`` vectors are orthogonal to some non-zero vector. Unit vectors are assigned first, so
    every mask adds at least one new bit.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [1 << pos for pos in range(64) if not parent_mask >> pos & 1]
    bit_vectors = list(zip(free_bits, itertools.cycle(vectors), strict=False))
    masks = [
        sum(bit for bit, vec in bit_vectors if (vec & mask_vec).bit_count() % 2)
        for mask_vec in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64) | parent_mask


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket, one vectorized pass per offset, and yield spanning edges."""
    for (buckets,) in (batch.columns for batch in batches if len(batch)):
        members = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        edges = np.empty((0, 2), np.int64)
        for offset in range(1, sizes.max()):
            indices = indices[indices + offset < bucket_ends[indices]]
            distances = np.bitwise_count(
                (members[indices] ^ members[indices + offset]).view(np.uint64)
            )
            matches = indices[distances <= radius]
            edges = np.vstack(
                [edges, np.column_stack([members[matches], members[matches + offset]])]
            )
            if len(edges) > 2 * len(members):
                edges = np.column_stack(find_min_reachable_nodes(edges))
        nodes, roots = find_min_reachable_nodes(edges)
        yield pa.record_batch(
            {"node": roots[nodes != roots], "neighbour": nodes[nodes != roots]}
        )
