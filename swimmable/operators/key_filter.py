"""A Bloom filter that drops most non-matching rows before a shuffle join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.workspace import materialize

KEYS_PER_WORD = 4
BITS_PER_KEY = 5

# Caps the broadcast bit array at 32 MiB. Keys beyond capacity only raise the false positive rate.
MAX_WORDS = 1 << 22


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in the materialized ``lookup``, with a ~0.5% false positive rate.

    Uses a blocked Bloom filter in which each key sets a few bits of a single 64-bit word.
    """
    n_words = min(lookup.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    index = F.pmod(F.xxhash64(key), F.lit(n_words))
    mask = _build_bit_mask(key)
    words = lookup.groupBy(index.alias("filter_place")).agg(
        F.bit_or(mask).alias("filter_word")
    )
    all_bits_set = F.col("filter_word").bitwiseAND(mask) == mask
    might_contain = (index == F.col("filter_place")) & all_bits_set
    return rows.join(F.broadcast(materialize(words)), might_contain, "semi")


def _build_bit_mask(key: str) -> Column:
    hash_expr = f"xxhash64(xxhash64({key}))"
    shifts = (
        f"int(shiftright({hash_expr}, {6 * i}) & 63)" for i in range(BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))
