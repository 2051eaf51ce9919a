"""Tests that whole-file and parallel block reads of a CSV file return the same rows."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from swimmable.sources.csv_files import read_qc_failures_csv, read_text_columns
from tests.compare import assert_rows


@contextmanager
def blocks_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)


def assert_block_read_matches(
    spark: SparkSession, path: object, n_bytes: int, n_rows: int
) -> None:
    whole_file_df = read_text_columns(spark, str(path))
    expected = whole_file_df.collect()
    assert len(expected) == n_rows
    with blocks_of(spark, n_bytes):
        block_read_df = read_text_columns(spark, str(path))
        assert block_read_df.columns == whole_file_df.columns
        assert_rows(block_read_df, expected)


@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL], ids=["minimal", "all"]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"], ids=["LF", "CRLF", "CR"])
def test_handles_block_boundaries_inside_fields(spark, tmp_path, line_end, quoting):
    rng = random.Random(0)
    tokens = [*' ,"\\\t#é', "\n", line_end, line_end * 2, "NA"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in "abc"]
        for _ in range(150)
    ]
    with (tmp_path / "rows.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            ["abc", *rows]
        )
    assert_block_read_matches(spark, tmp_path, 151, len(rows))


def test_handles_unescaped_quotes_blank_lines_and_multi_block_fields(spark, tmp_path):
    long_value = "a line of notes\n" * 9
    text = f'\ufeffau,"the\nnote"\nA,5" pipe\n\n\nB 3","{long_value}"\nC,"{"x" * 70}"\nD,2" by 4"'
    (tmp_path / "rows.csv").write_text(text)
    assert_block_read_matches(spark, tmp_path, 16, 4)


def test_skips_only_leading_header_of_each_file(spark, tmp_path):
    for name, n_repeats in {"large": 30, "small": 1, "bare": 0}.items():
        (tmp_path / f"{name}.csv").write_text(
            "au,note\n" + 'au,note\nA,"x\ny"\n' * n_repeats
        )
    assert_block_read_matches(spark, tmp_path, 64, 62)


def test_large_file_is_split_across_partitions(spark, tmp_path):
    records = "".join(f'"too\nfew",U{i}-E. coli\n' for i in range(400))
    (path := tmp_path / "failures.csv").write_text(
        f"qc_reason,Pollutant.Pairs\n{records}"
    )
    with blocks_of(spark, 1024):
        failures_df = read_qc_failures_csv(spark, str(path))
        assert_rows(failures_df, [(f"U{i}-E. coli", "too\nfew") for i in range(400)])
        assert (
            max(
                n
                for _, n in failures_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 200
        )


def test_block_read_raises_on_record_with_extra_fields(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("au,note\n" + "A,x\n" * 20 + "B,x,y\n")
    with blocks_of(spark, 32), pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_text_columns(spark, str(tmp_path)).collect()
