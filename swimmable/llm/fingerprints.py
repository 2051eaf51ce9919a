"""Order MinHash: document fingerprints whose similarity decreases with edit distance.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
paired with its occurrence number so that repeats count. Each of several random orderings selects
its smallest numbered k-mers, which are sorted by text position and hashed as a tuple. Two texts
match on a tuple only if they contain those k-mers in the same relative order.

The orderings are rotations of a single hash: ordering ``j`` starts at the ``j``-th of evenly spaced
points on the hash ring, so one sort per text covers all of them. Everything is computed row by row
with built-in Spark expressions, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swimmable.llm.columns import evaluated_once, null_to_empty

# Each k-mer is packed into one sortable integer: a 32-bit hash rank in the high bits and its
# 1-based position in the low bits. 30 bits cover every position in Spark's longest possible string.
_RANK_BITS = 32
_POSITION_BITS = 30

# Longer runs without whitespace, such as Chinese text or URLs, count as one word per code point.
MAX_WORD_LENGTH = 32


def order_minhash(
    text: Column | str,
    *,
    kmer_words: int = 5,
    tuple_length: int = 2,
    n_tuples: int = 64,
) -> Column:
    """Compute the signature of the full text as an array of ``n_tuples`` 32-bit tuple hashes.

    A k-mer is ``kmer_words`` consecutive case-sensitive words, split on ASCII whitespace. A shorter
    text yields one k-mer, and null or blank text yields the empty k-mer. If a text has fewer than
    ``tuple_length`` k-mers, every tuple contains all of them. Rank ties are broken by position,
    earliest first. Text without spaces yields k-mers of code points.

    Rows are processed independently: duplicates get the same result, other columns are ignored,
    and empty input returns no rows.
    """
    if min(kmer_words, tuple_length, n_tuples) < 1:
        raise ValueError("kmer_words, tuple_length and n_tuples must be positive")
    word_pattern = rf"(?<!\S)\S{{1,{MAX_WORD_LENGTH}}}+(?!\S)|\S"
    words = F.regexp_extract_all(null_to_empty(text), F.lit(word_pattern), 0)
    kmers = _kmers(F.transform(words, lambda word: F.xxhash64(word)), kmer_words)
    return _signature(kmers, tuple_length, n_tuples)


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of tuples that match between two signatures, from 0 to 1."""
    return _fraction_true(
        F.zip_with(signature, other, lambda left, right: left == right)
    )


def as_hex(signature: Column | str) -> Column:
    """Format a signature as a string with eight lowercase hex digits per tuple."""
    digits = F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0"))
    return F.lower(F.array_join(digits, ""))


@evaluated_once
def _kmers(words: Column, k: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0)))
    return F.transform(
        starts, lambda pos: F.xxhash64(*(F.get(words, pos + i) for i in range(k)))
    )


@evaluated_once
def _signature(kmers: Column, tuple_length: int, n_tuples: int) -> Column:
    by_kmer = F.sort_array(F.transform(kmers, lambda kmer, i: _pack(kmer, i + 1)))
    # Each ordering's start marker is packed like a k-mer, with the unused position 0 as a sentinel.
    spacing = F.lit((1 << _RANK_BITS) // n_tuples << _POSITION_BITS).cast("bigint")
    start_markers = F.sequence(F.lit(0), spacing * (n_tuples - 1), spacing)
    marked_ring = F.sort_array(F.concat(_rank_by_occurrence(by_kmer), start_markers))

    def hash_tuple(positions: Column) -> Column:
        ordered_kmers = F.transform(
            F.sort_array(positions), lambda pos: F.get(kmers, pos - 1)
        )
        return F.shiftrightunsigned(F.xxhash64(ordered_kmers), 32)

    return F.transform(_smallest_per_order(marked_ring, tuple_length), hash_tuple)


@evaluated_once
def _rank_by_occurrence(by_kmer: Column) -> Column:
    """Rehash each sorted k-mer together with its occurrence number among identical k-mers."""
    ends = F.filter(
        F.sequence(F.lit(1), F.size(by_kmer)),
        lambda i: ~_unpack_rank(F.get(by_kmer, i - 1)).eqNullSafe(
            _unpack_rank(F.get(by_kmer, i))
        ),
    )
    return F.zip_with(
        by_kmer,
        _running_count_with_reset(ends),
        lambda kmer, occurrence: _pack(
            F.xxhash64(_unpack_rank(kmer), occurrence), _unpack_position(kmer)
        ),
    )


@evaluated_once
def _running_count_with_reset(ends: Column) -> Column:
    """Return a 1-based running count that resets after each position in ``ends``."""

    def enumerate_run(end: Column, i: Column) -> Column:
        return F.sequence(F.lit(1), end - F.coalesce(F.get(ends, i - 1), F.lit(0)))

    return F.flatten(F.transform(ends, enumerate_run))


@evaluated_once
def _smallest_per_order(marked_ring: Column, tuple_length: int) -> Column:
    """Return the text positions of the k-mers that follow each start marker on the hash ring."""
    marker_indices = F.filter(
        F.sequence(F.lit(0), F.size(marked_ring) - 1),
        lambda i: _unpack_position(F.get(marked_ring, i)) == 0,
    )
    start_indices = F.transform(
        marker_indices, lambda i, n_prior_markers: i - n_prior_markers
    )
    ring = F.array_remove(F.transform(marked_ring, _unpack_position), 0)
    return _ring_successors(ring, start_indices, tuple_length)


@evaluated_once
def _ring_successors(ring: Column, firsts: Column, count: int) -> Column:
    offsets = F.sequence(F.lit(0), F.least(F.size(ring), F.lit(count)) - 1)
    return F.transform(
        firsts,
        lambda start: F.transform(
            offsets, lambda i: F.get(ring, (start + i) % F.size(ring))
        ),
    )


@evaluated_once
def _fraction_true(flags: Column) -> Column:
    return F.size(F.array_remove(flags, False)) / F.size(flags)


def _pack(hash_col: Column, position: Column) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned(hash_col, 64 - _RANK_BITS), _POSITION_BITS
    ).bitwiseOR(position)


def _unpack_rank(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
