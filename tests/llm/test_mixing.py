"""Tests for Poisson replication: sampled counts, source proportions and output ordering."""

from __future__ import annotations

import itertools
import math
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from swimmable.llm.mixing import (
    Mixture,
    mix_sources,
    poisson_quantile,
    repetition_rates,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture
def lopsided(spark):
    """Equal-length documents with skewed sources: 16,000 web, 3,000 books and 1,000 null."""
    source = F.when(F.col("id") < 16_000, "web").when(F.col("id") < 19_000, "books")
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("some text").alias("text"),
        source.alias("source"),
    )


def quantile(uniform: float, mean: float) -> int:
    cdf = 0.0
    for count in itertools.count():
        cdf += (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            if mean
            else 1
        )
        if cdf > uniform:
            return count


def test_poisson_quantile_is_exact_for_small_and_large_means(spark):
    uniforms = [1e-9, 0.01, 0.3, 0.5, 0.77, 0.999, 1 - 1e-7]
    cases = list(
        itertools.product(uniforms, [0.0, 1e-6, 0.4, 1.0, 7.5, 900.0, 20_000.0])
    )
    df = spark.createDataFrame(cases, "u double, mean double")
    quantiles_df = df.select("u", "mean", poisson_quantile(F.col("u"), F.col("mean")))
    assert_rows(quantiles_df, [(u, mean, quantile(u, mean)) for u, mean in cases])


def test_repetition_rates_match_hand_computed_values(spark):
    docs = make_documents_df(
        spark, [(1, "x" * 7, "web"), (2, "é" * 3 + "x", "web"), (3, "abc", None)]
    )
    assert_rows(
        repetition_rates(docs, Mixture(epochs=3)),
        [("web", 2, 16, 4 / 6, 2.5), (None, 1, 4, 2 / 6, 5.0)],
    )


def test_mix_matches_source_weights_with_poisson_counts(lopsided, either_scale):
    mixture = Mixture({"web": 2, "books": 1, None: 1, "absent": 9}, epochs=1.2)
    mixed = mix_sources(lopsided, mixture).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 12_000, "books": 6_000, None: 6_000}, rel=0.04
    )
    copies = Counter(row.doc_id for row in mixed if row.source == "books")
    for count, n_docs in Counter(
        copies[doc_id] for doc_id in range(16_000, 19_000)
    ).items():
        expected = 3_000 * math.exp(-2) * 2**count / math.factorial(count)
        assert abs(n_docs - expected) < 4 * math.sqrt(expected) + 2
    assert len({(row.doc_id, row.copy_num) for row in mixed}) == len(mixed)


def test_ordering_is_global_and_depends_only_on_seed(spark, lopsided):
    mixed = mix_sources(lopsided).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert {row.source for row in mixed[:100]} == {"web", "books", None}
    assert mix_sources(lopsided, Mixture(seed=1)).collect() != mixed

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 11)
    try:
        assert mix_sources(lopsided.repartition(7)).collect() == mixed
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_preserves_edge_case_rows_and_conflicting_columns(spark, either_scale):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice", None), (None, "twice", None)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "row rate draw earlier salt copy_num source_right",
    )
    unannotated_df = mix_sources(docs, Mixture(smoothing=1, epochs=20), annotate=False)
    counts = Counter(unannotated_df.collect())
    assert unannotated_df.columns == docs.columns
    assert set(counts) == set(docs.collect())
    assert all(count % 2 == 0 for row, count in counts.items() if row.text == "twice")
    assert mix_sources(docs, Mixture(smoothing=1)).first().rate == pytest.approx(1)


def test_empty_input_unmatched_sources_and_negative_weights(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []
    assert (
        mix_sources(
            make_documents_df(spark, [(1, "a")]), Mixture({"books": 1})
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"web": -1})


def test_mix_matches_reference_implementation(spark):
    rows = [(n, "word " * (n % 9), "web" if n % 5 else "books") for n in range(300)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text) + 1
    copies = []
    for doc_id, text, source in rows:
        row_hash = 42
        for part in (
            bytes(4),
            struct.pack("<q", doc_id),
            source.encode(),
            text.encode(),
        ):
            row_hash = xxh64_intdigest(part, row_hash)
        share = math.sqrt(sizes[source]) / sum(map(math.sqrt, sizes.values()))
        count = quantile(
            (row_hash >> 11) / 2**53, share * sizes.total() / sizes[source]
        )
        seeds = [xxh64_intdigest(struct.pack("<Q", row_hash), 42)] * count
        copies += [
            (xxh64_intdigest(struct.pack("<i", copy_num), seed) >> 1, doc_id, copy_num)
            for copy_num, seed in enumerate(seeds, start=1)
        ]
    mixed = mix_sources(make_documents_df(spark, rows)).select(
        "shuffle_key", "doc_id", "copy_num"
    )
    assert mixed.collect() == sorted(copies)
