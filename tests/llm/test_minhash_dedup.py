"""Tests for odd sketch error bounds, and for duplicate groups against exact all-pairs Jaccard."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from swimmable.llm import group_links, odd_sketch
from swimmable.llm.group_links import link_within_groups
from swimmable.llm.minhash_dedup import find_similar_documents
from swimmable.llm.odd_sketch import (
    N_SAMPLES,
    Sketcher,
    estimated_similarities,
    build_odd_sketch,
)
from swimmable.llm.survivors import keep_one_per_group
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_simhash import find_connected_components

SKETCHER = Sketcher(85)


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(texts: dict[int, str | None]) -> list[tuple[int, int]]:
    pairs = itertools.combinations(
        ((doc_id, shingles_of(text)) for doc_id, text in texts.items()), 2
    )
    return [
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 85 * len(x | y)
    ]


def expected_report(texts: dict[int, str | None]) -> list[tuple]:
    groups = find_connected_components(
        [*find_similar_pairs(texts), *((doc_id, doc_id) for doc_id in texts)]
    )
    return [
        (
            doc_id,
            len(shingles_of(texts[doc_id])),
            min(group),
            doc_id == min(group),
            len(group),
        )
        for group in groups
        for doc_id in group
    ]


def make_numbered_text(start: int, stop: int) -> str:
    """Build a text with one distinct shingle for each integer in ``range(start, stop)``."""
    return " ".join(f"w{i}" for i in range(start, stop + 4))


def apply_random_edits(seed: int, text: str, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_shingles_match_reference_across_chunk_boundaries():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A  b\nC d e f",
        "b a",
        "a b",
        generate_text(1, 250_000),
    ]
    shingle_hashes = [SKETCHER.shingles((text or "").encode()) for text in texts]
    assert [len(hashes) for hashes in shingle_hashes] == [
        len(shingles_of(text)) for text in texts
    ]
    assert len(np.unique(np.concatenate(shingle_hashes))) == len(
        set().union(*map(shingles_of, texts))
    )


@pytest.mark.parametrize("n_shared", [34, 1_700])
def test_samples_bands_and_sketches_satisfy_error_bound_assumptions(n_shared):
    sample_match_rates = []
    band_match_rates = []
    estimates = []
    n_unshared = n_shared * 3 // 34
    for start in range(0, 4_000_000, 10_000):
        texts = (
            make_numbered_text(start + offset, start + offset + n_unshared + n_shared)
            for offset in (0, n_unshared)
        )
        samples_a, samples_b = (
            SKETCHER.samples(SKETCHER.shingles(text.encode())) for text in texts
        )
        sample_match_rates.append(np.mean(samples_a == samples_b))
        band_match_rates.append(
            np.mean(SKETCHER.bands(samples_a) == SKETCHER.bands(samples_b))
        )
        estimates.append(
            estimated_similarities(
                [build_odd_sketch(samples_a), build_odd_sketch(samples_b)], 1
            )[0, 1]
        )
    expected_std = (0.85 * 0.15 / N_SAMPLES) ** 0.5
    assert np.mean(sample_match_rates) == pytest.approx(0.85, abs=0.003)
    assert np.std(sample_match_rates) == pytest.approx(expected_std, rel=0.15)
    assert np.mean(band_match_rates) == pytest.approx(
        0.85**SKETCHER.band_samples, rel=0.05
    )
    assert (
        np.mean(estimates) == pytest.approx(0.85, abs=0.004)
        and np.std(estimates) < 1.4 * expected_std
    )
    assert min(band_match_rates) > 0 and min(estimates) > SKETCHER.least_estimate > 0.7


def test_sketches_reject_texts_with_only_partial_overlap():
    texts = [
        f"{generate_text(0, 300)} {generate_text(seed, 120)}" for seed in range(1, 30)
    ]
    sketches = [
        build_odd_sketch(SKETCHER.samples(SKETCHER.shingles(text.encode())))
        for text in texts
    ]
    assert (SKETCHER.sketches_agree(sketches, len(texts)) == np.eye(len(texts))).all()


def test_exact_jaccard_matches_brute_force_with_small_matrix_limit(monkeypatch):
    monkeypatch.setattr(odd_sketch, "_MATRIX_CELLS", 500)
    texts = {
        seed: apply_random_edits(seed, generate_text(0, 150), seed % 4)
        for seed in range(40)
    }
    match_matrix = SKETCHER.texts_agree(
        [text.encode() for text in texts.values()], len(texts)
    )
    assert list(
        map(tuple, np.argwhere(np.triu(match_matrix, 1)))
    ) == find_similar_pairs(texts)


def test_large_groups_preserve_connectivity_with_few_edges(
    spark, monkeypatch, at_scale
):
    monkeypatch.setattr(group_links, "SMALL_GROUP_WEIGHT", 8_000)
    monkeypatch.setattr(group_links, "LARGEST_BLOCK_WEIGHT", 20_000)
    near_duplicates = {
        seed: apply_random_edits(seed, generate_text(0, 150), seed % 4)
        for seed in range(120)
    }
    chain = {
        200 + step: make_numbered_text(7 * step, 7 * step + 100)
        for step in range(60)
        if step != 30
    }
    small_group = {300: "a b", 301: "A B", 302: "a c"}
    clique = {
        doc_id: f"{generate_text(1, 150)} {doc_id}" for doc_id in range(1_000, 1_100)
    }
    groups = enumerate([near_duplicates | chain, small_group, clique])
    rows = [
        (group_id, doc_id, text.encode(), doc_id % 7)
        for group_id, texts in groups
        for doc_id, text in texts.items()
    ]
    schema = "group bigint, node bigint, payload binary, centrality bigint"
    edges = link_within_groups(
        spark.createDataFrame(rows, schema), SKETCHER.texts_agree
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        find_similar_pairs(near_duplicates | chain | small_group | clique)
    )
    assert sum(edge.node in clique for edge in edges) == len(clique) - 1


def test_groups_match_brute_force_with_hot_key_and_shared_prefix(spark, either_scale):
    texts = dict(
        enumerate(
            [
                *(
                    apply_random_edits(seed, generate_text(seed % 3, 200), seed % 5)
                    for seed in range(90)
                ),
                *(
                    f"{generate_text(7, 200)} {generate_text(seed, seed % 40)}"
                    for seed in range(60)
                ),
                *["Hot  text", "hot text"] * 40,
                *(
                    make_numbered_text(0, 100),
                    make_numbered_text(0, 85),
                    make_numbered_text(500, 600),
                    make_numbered_text(500, 584),
                ),
                *EDGE_CASE_TEXTS,
                EDGE_CASE_TEXTS[-1] + " and a little more",
            ]
        )
    )
    report_df = find_similar_documents(
        make_documents_df(spark, texts.items()), min_percent=85
    )
    assert_rows(report_df.drop("text_key"), expected_report(texts))


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(0, 100)
    rows = [
        (None, text),
        (5, text + " x"),
        (5, text + " x"),
        (6, None),
        (6, None),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "doc node group payload set_key kept signature"
    )
    report_df = find_similar_documents(docs_df)
    assert_rows(
        report_df.select("doc_id", "component_id", "kept", "group_size"),
        [
            (None, 5, False, 3),
            *[(5, 5, True, 3), (6, 6, True, 1)] * 2,
            (None, None, True, 1),
        ],
    )
    deduped_df = keep_one_per_group(docs_df, report_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(5,), (6,), (None,)])


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_documents(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        Sketcher(min_percent=20)
