"""A blocked Bloom filter, built and probed using only DataFrame functions.

Each value sets one bit in each of the eight words of a single 512-bit block, so a probe needs one
lookup in the broadcast block table and touches one cache line.
"""

from __future__ import annotations

import functools
import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.llm.columns import hash_range
from swimmable.workspace import materialize

# Caps the broadcast bit array at 128 MiB, enough for 67 million values at 16 bits each. Adding more
# values only increases the false positive rate.
MAX_BLOCKS = 1 << 21

_WORDS = [f"bloom_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``n_blocks`` blocks that stores only the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, bits_per_value: float = 16
    ) -> BloomFilter:
        """Build a filter from a column. At 16 bits per value, the false positive rate is ~1/800."""
        required_blocks = math.ceil(rows.count() * bits_per_value / _BLOCK_BITS)
        n_blocks = min(max(required_blocks, 1), MAX_BLOCKS)
        word_aggs = [
            F.bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()
        ]
        block_id = hash_range(F.xxhash64(column), n_blocks).alias("bloom_block")
        return cls(materialize(rows.groupBy(block_id).agg(*word_aggs)), n_blocks)

    def mark(self, rows: DataFrame, column: str, flag: str) -> DataFrame:
        """Add a boolean column ``flag``: true if the value may be present, false if it is not."""
        join_condition = hash_range(F.xxhash64(column), self.n_blocks) == F.col(
            "bloom_block"
        )
        bits_set = [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(column).items()
        ]
        might_contain = F.coalesce(
            functools.reduce(operator.and_, bits_set), F.lit(False)
        )
        joined_df = rows.join(F.broadcast(self.blocks), join_condition, "left")
        return joined_df.withColumn(flag, might_contain).drop("bloom_block", *_WORDS)


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each chosen by six bits of the rehashed block hash."""
    secondary_hash = F.xxhash64(F.xxhash64(column))
    one = F.lit(1).cast("bigint")
    return {
        word: F.call_function(
            "shiftleft", one, F.shiftright(secondary_hash, 6 * i).bitwiseAND(63)
        )
        for i, word in enumerate(_WORDS)
    }
