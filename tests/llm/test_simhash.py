"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from swimmable.llm import simhash
from swimmable.llm.simhash import (
    covering_masks,
    find_near_duplicates,
    link_fingerprints,
)
from swimmable.llm.survivors import keep_one_per_group
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate,
    generate_text,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def fingerprint_of(text: str | None, k: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + k] for i in range(max(len(words) - k + 1, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(edges) -> set[frozenset]:
    components: dict[int, frozenset] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def find_close_pairs(
    fingerprints: dict[int, int], radius: int
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) & ALL_BITS).bit_count() <= radius
    ]


@pytest.mark.parametrize("k", [1, 3])
def test_fingerprints_match_reference_implementation(spark, k):
    texts = [*EDGE_CASE_TEXTS, "a b c", "A  b\nC", "a b c d"]
    actual = evaluate(spark, texts, simhash.simhash("text", k))
    assert [value & ALL_BITS for value in actual] == [
        fingerprint_of(text, k) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for base_mask in (0, int(covering_masks(2)[3])):
        masks = covering_masks(radius, base_mask).view(np.uint64).tolist()
        unset_bits = [
            1 << position for position in range(64) if not base_mask >> position & 1
        ]
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(mask & base_mask == base_mask & ALL_BITS != mask for mask in masks)
        for bits in itertools.combinations(unset_bits, radius):
            assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 1_024), (2, 8), (3, 1_024)])
def test_edges_connect_all_close_pairs_even_in_oversized_buckets(
    spark, monkeypatch, radius, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng, values = random.Random(radius), set()
    for centre in (0, -1, rng.getrandbits(63)):
        noise_bits = [1 << position for position in rng.sample(range(63), 18)]
        values |= {
            centre ^ sum(rng.sample(noise_bits, rng.randint(2, 7))) for _ in range(400)
        }
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    expected = find_connected_components(
        find_close_pairs({value: value for value in values}, radius)
    )
    assert (
        find_connected_components(link_fingerprints(df, radius).collect()) == expected
    )


def test_groups_match_brute_force_on_skewed_input(spark, either_scale):
    texts = [
        f"{generate_text(n % 4, 500)} {generate_text(n, n % 7)}" if n % 3 else "hot"
        for n in range(120)
    ]
    fingerprints = dict(enumerate(map(fingerprint_of, texts)))
    groups = find_connected_components(
        [*find_close_pairs(fingerprints, 2), *((n, n) for n in fingerprints)]
    )
    assert any(len({fingerprints[n] for n in group}) > 3 for group in groups)
    report = find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert_rows(
        report.select("doc_id", "component_id", "group_size", "kept"),
        [
            (n, min(group), len(group), n == min(group))
            for group in groups
            for n in group
        ],
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, None),
        (6, " "),
        (None, ""),
        (1, "a"),
        (1, "a"),
        (2, "B"),
        (2, "b"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "id fingerprint kept text_key count mask salt"
    )
    report = find_near_duplicates(docs)
    assert_rows(
        report.select("doc_id", "component_id"),
        [(5, 5), (6, 5), (None, 5), (1, 1), (1, 1), (2, 2), (2, 2), (None, None)],
    )
    deduplicated_df = keep_one_per_group(docs, report)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.selectExpr("doc_id", "lower(text)", "kept"),
        [(5, None, "mine"), (1, "a", "mine"), (2, "b", "mine"), (None, "c", "mine")],
    )


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicates(make_documents_df(spark, [])), [])
