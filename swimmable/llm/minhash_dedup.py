"""Near-duplicate document detection using the Jaccard similarity of shingle sets.

Documents with identical sets are collapsed into one node. Nodes that share a MinHash band become
candidates, candidates are clustered by their odd sketches, and edges within each cluster are
verified on the full sets. Text is shuffled only for verification, and only for clustered nodes.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from swimmable.llm.bloom import BloomFilter
from swimmable.llm.columns import map_slices, null_to_empty, text_key
from swimmable.llm.group_links import link_within_groups
from swimmable.llm.odd_sketch import Sketcher, build_odd_sketch
from swimmable.operators.components import connected_components
from swimmable.operators.joins import lookup_join
from swimmable.workspace import materialize

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, set_key binary, bands array<bigint>, sketch binary"
)
_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)


def find_similar_documents(
    docs: DataFrame,
    *,
    min_percent: int = 80,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return id, n_shingles, component_id, kept, group_size and text_key for each row.

    Documents are linked if their Jaccard similarity is at least ``min_percent`` percent, and each
    connected component forms a group. Every edge is verified on the full shingle sets, and the
    false negative rate at the threshold is at most 2e-6. A group's smallest id is its
    ``component_id``, and that document is marked ``kept``. Pass the report to
    ``keep_one_per_group`` to drop the duplicates.

    Texts are never truncated. Null and blank texts have no shingles and match nothing, not even
    each other. Null ids sort last. Ties on id are broken by the lowest ``text_key``, and identical
    rows get identical results. Other columns are ignored, and empty input returns no rows.
    """
    sketcher = Sketcher(min_percent, shingle_words)
    doc_key = F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        text_key(text_col).alias("text_key"),
    )
    texts = docs.select(
        doc_key.alias("doc"), null_to_empty(text_col).cast("binary").alias("text")
    )
    signature = map_slices(
        "text", functools.partial(_compute_signatures, sketcher), _SIGNATURE_SCHEMA
    )
    signatures = texts.select("doc", signature.alias("signature")).select(
        "doc", "signature.*"
    )
    signatures = materialize(
        signatures.withColumn("node", F.monotonically_increasing_id())
    )
    # Empty sets must not match each other, so use the row's unique node id as the set key.
    signatures = signatures.withColumn(
        "set_key", F.coalesce("set_key", F.unhex(F.hex("node")))
    )
    distinct_sets = materialize(
        signatures.groupBy("set_key").agg(
            F.min("doc").alias("doc"),
            F.min("node").alias("node"),
            F.count("*").alias("n_docs"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
    )

    candidates = materialize(_find_candidates(distinct_sets))
    clusters = connected_components(
        link_within_groups(candidates, sketcher.sketches_agree)
    )
    nodes = candidates.select("node", "doc", "centrality").distinct()
    clustered = _with_texts(nodes.join(clusters.toDF("node", "group"), "node"), texts)
    components = connected_components(
        link_within_groups(clustered, sketcher.texts_agree)
    )

    report_rows = signatures.select("set_key", "doc", "n_shingles")
    groups = _summarize_groups(
        distinct_sets.select("set_key", "node", "doc", "n_docs"), components
    )
    canonical_doc = F.coalesce("keeper", "doc")
    return lookup_join(
        report_rows, groups, ["set_key"], "left", n_facts="n_docs"
    ).select(
        F.col("doc.id").alias(id_col),
        "n_shingles",
        canonical_doc["id"].alias("component_id"),
        (canonical_doc == F.col("doc")).alias("kept"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "doc.text_key",
    )


def _compute_signatures(sketcher: Sketcher, texts: pa.Array) -> pa.Array:
    def compute_signature(text: bytes) -> tuple:
        shingles = sketcher.shingles(text)
        if not len(shingles):
            return 0, None, [], None
        samples = sketcher.samples(shingles)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            sketcher.bands(samples),
            build_odd_sketch(samples),
        )

    return pa.array(map(compute_signature, texts.to_pylist()), _SIGNATURE_TYPE)


def _find_candidates(distinct_sets: DataFrame) -> DataFrame:
    """Return each set and its sketch once per LSH band that it shares with another set.

    ``centrality`` favours the original among many edited copies of a text, since the original
    shares its bands with the most other sets.
    """
    banded = distinct_sets.selectExpr(
        "explode(bands) AS group", "node", "doc", "sketch AS payload"
    )
    shared_bands = materialize(banded.groupBy("group").count().filter("count > 1"))
    prefiltered = _prefilter_by_key(banded, shared_bands, "group")
    members = lookup_join(
        prefiltered, shared_bands, ["group"], spread_by=["node"], n_facts="count"
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return members.withColumn("centrality", centrality).drop("count")


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    nodes = materialize(nodes)
    payloads = (
        _prefilter_by_key(texts, nodes, "doc")
        .groupBy("doc")
        .agg(F.first("text").alias("payload"))
    )
    return payloads.join(nodes, "doc")


def _prefilter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Bloom-filter rows to the keys in ``keys_df`` without a shuffle. False positives may remain."""
    return (
        BloomFilter.of(keys_df, key)
        .mark(rows, key, "likely")
        .filter("likely")
        .drop("likely")
    )


def _summarize_groups(distinct_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``keeper`` and ``group_size`` for each set in a multi-document group."""
    members = materialize(
        distinct_sets.join(components, "node", "left")
        .filter("component IS NOT NULL OR n_docs > 1")
        .withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("doc").alias("keeper"),
        F.sum("n_docs").alias("group_size"),
        F.count("*").alias("n_sets"),
    )
    joined = lookup_join(
        members, group_stats, ["component"], spread_by=["node"], n_facts="n_sets"
    )
    return materialize(joined.select("set_key", "n_docs", "keeper", "group_size"))
