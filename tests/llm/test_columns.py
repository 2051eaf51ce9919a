"""Tests for passing text columns to Python in size-bounded slices."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swimmable.llm.columns import SLICE_SIZE, map_slices
from swimmable.llm.main_text import main_text
from swimmable.llm.pieces import encode
from swimmable.llm.token_counts import count_tokens


def test_slices_are_size_bounded_and_do_not_split_rows(spark):
    def get_slice_sizes(texts: pa.Array) -> pa.Array:
        return pa.array([sum(map(len, texts.to_pylist()))] * len(texts), pa.int64())

    texts_df = spark.range(50, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = [
        size
        for (size,) in texts_df.select(
            map_slices("text", get_slice_sizes, "bigint")
        ).collect()
    ]
    assert len(sizes) == 50 and SLICE_SIZE / 2 < max(sizes) <= SLICE_SIZE + 100_000


@pytest.mark.parametrize("operator", [count_tokens, encode, main_text])
def test_invalid_utf8_decodes_to_replacement_character(spark, operator):
    # The middle byte is intentionally invalid UTF-8.
    corrupted = F.unhex(F.lit("61FF62")).cast("string")
    actual, expected = (
        spark.range(1).select(operator(corrupted), operator(F.lit("a�b"))).first()
    )
    assert actual == expected
