"""Tests for Order MinHash against a reference that computes each permutation separately."""

from __future__ import annotations

import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from swimmable.llm.fingerprints import as_hex, signature_similarity, order_minhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate,
    generate_text,
    with_conflicting_columns,
)


def chained_hash(values: list[int]) -> int:
    """Reproduce Spark's xxhash64 over multiple 64-bit values, where each hash seeds the next."""
    seed = 42
    for value in values:
        seed = xxh64_intdigest(struct.pack("<Q", value), seed)
    return seed


def reference_signature(
    text: str | None, k: int, tuple_length: int, n_tuples: int
) -> list[int]:
    words = re.findall(r"\S+", text or "", re.ASCII)
    tokens = [
        token for word in words for token in ([word] if len(word) <= 32 else word)
    ]
    token_hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    kmers = [
        chained_hash(token_hashes[i : i + k])
        for i in range(max(len(token_hashes) - k, 0) + 1)
    ]
    kmer_counts, ranks = Counter(), []
    for kmer in kmers:
        kmer_counts[kmer >> 32] += 1
        occurrence = struct.pack("<i", kmer_counts[kmer >> 32])
        ranks.append(xxh64_intdigest(occurrence, chained_hash([kmer >> 32])) >> 32)
    signature = []
    for permutation in range(n_tuples):
        offset = permutation * (2**32 // n_tuples)
        min_indices = sorted(
            range(len(kmers)), key=lambda i: (ranks[i] - offset) % 2**32
        )[:tuple_length]
        signature.append(chained_hash([kmers[i] for i in sorted(min_indices)]) >> 32)
    return signature


def compute_similarities(
    spark, original: str, candidates: list[str], **minhash_kwargs
) -> list[float]:
    signatures = [
        order_minhash(text, **minhash_kwargs) for text in (F.lit(original), "text")
    ]
    return evaluate(spark, candidates, signature_similarity(*signatures))


@pytest.mark.parametrize(
    ("k", "length", "n_tuples"), [(5, 2, 64), (1, 3, 7), (2, 1, 1)]
)
def test_signatures_match_reference(spark, k, length, n_tuples):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in (4, 5, 6, 7, 300)),
        "one",
        "one",
    ]
    signature = order_minhash(
        "text", kmer_words=k, tuple_length=length, n_tuples=n_tuples
    )
    expected = [reference_signature(text, k, length, n_tuples) for text in texts]
    assert evaluate(spark, texts, signature) == expected


def test_similarity_decreases_with_edit_rate(spark):
    words = generate_text(1, 2_000).split()
    rng = random.Random(1)
    edited_texts = [
        " ".join("edit" if rng.random() < edit_rate else word for word in words)
        for edit_rate in (0, 0.005, 0.03, 0.1, 1)
    ]
    scores = compute_similarities(spark, " ".join(words), edited_texts, n_tuples=256)
    assert scores[0] == 1 > scores[1] > scores[2] > scores[3] > scores[4] == 0


def test_reordering_kmers_reduces_similarity(spark):
    first = generate_text(2, 1_500)
    second = generate_text(3, 1_500)
    original = f"{first} {second}"
    swapped = [f"{second} {first}"]
    assert compute_similarities(spark, original, swapped, tuple_length=1)[0] > 0.95
    assert 0.35 < compute_similarities(spark, original, swapped, n_tuples=256)[0] < 0.65


def test_repetition_count_affects_similarity(spark):
    text = generate_text(4, 300)
    assert compute_similarities(spark, f"{text} " * 2, [f"{text} " * 8])[0] < 0.3


def test_hex_signature_has_fixed_width(spark):
    expected = "".join(f"{value:08x}" for value in reference_signature("one", 5, 2, 64))
    assert evaluate(spark, ["one"], as_hex(order_minhash("text"))) == [expected]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert make_documents_df(spark, []).select(order_minhash("text")).collect() == []
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a b")] * 2), "x y word at signature"
    )
    assert [row[0] for row in docs_df.select(order_minhash("text")).collect()] == [
        reference_signature("a b", 5, 2, 64)
    ] * 2


def test_text_without_spaces_remains_similar_after_one_edit(spark):
    rng = random.Random(0)
    text, unrelated_text = (
        "".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(3_000)) for _ in "ab"
    )
    edited_score, unrelated_score = compute_similarities(
        spark, text, [f"{text[:1_500]}𠀀{text[1_500:]}", unrelated_text]
    )
    assert edited_score > 0.9 and unrelated_score == 0
