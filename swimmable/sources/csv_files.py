"""CSV I/O in the format assessors exchange: quoted strings, unquoted numbers and NA for null."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.sources.csv_records import read_records
from swimmable.sources.folders import Folder, list_input_files
from swimmable.sources.tables import (
    QC_FAILURES_WITH_REASON,
    PRIOR_LISTINGS,
    SchemaError,
)

NULL_TEXT = "NA"

_FIELD_OPTIONS = {"escape": '"', "nullValue": NULL_TEXT, "mode": "FAILFAST"}
_READ_OPTIONS = {"header": True, "multiLine": True, **_FIELD_OPTIONS}

# Bytes read from the start of a file to detect its line separator; the first one found is used.
_HEADER_BYTES = 1 << 16

# Write one file per partition, and defer the _SUCCESS marker until the files have been renamed.
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 0,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

# Enough optional decimal places for the smallest double.
_PLAIN_NUMBER = "0." + "#" * 340

# monotonically_increasing_id() stores the row index within each partition in its low 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def write_csv(
    rows: DataFrame, folder: Folder, header: Sequence[str] | None = None
) -> None:
    """Overwrite ``folder`` with one CSV file per partition, each with a header.

    Spark's CSV writer quotes either every field or only those with special characters, so lines are
    built as expressions and written as text. An empty DataFrame produces one header-only file.
    """
    header_line = ",".join(f'"{name}"' for name in header or rows.columns)
    line = F.concat_ws(
        ",", *(_format_field(name, dtype) for name, dtype in rows.dtypes)
    )
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) == 0
    # A generator always runs in the write task, whereas a regular column may be evaluated earlier.
    lines = rows.select(
        F.explode(F.array(F.when(is_first_row, header_line), line))
    ).dropna()
    lines.write.mode("overwrite").options(**_WRITE_OPTIONS).text(folder.path, "none")
    file_sizes = {
        name: size for name, size in folder.sizes().items() if name.endswith(".txt")
    }

    def finalize_part_file(name: str) -> None:
        if file_sizes[name] == 0:
            folder.write_text(name, f"{header_line}\n")
        folder.rename(name, name.removesuffix(".txt") + ".csv")

    with ThreadPoolExecutor() as pool:
        list(pool.map(finalize_part_file, file_sizes))
    folder.write_text("_SUCCESS", "")


def read_csv(folder: Folder, schema: str) -> DataFrame:
    """Read ``write_csv`` output, matching columns by position. Malformed lines raise an error."""
    return folder.spark.read.csv(folder.path, schema, lineSep="\n", **_READ_OPTIONS)


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained CSV as string columns named from its header."""
    raw_df = spark.read.csv(path, **_READ_OPTIONS)
    return (
        _read_positional_columns(raw_df, path).toDF(*raw_df.columns)
        if raw_df.columns
        else raw_df
    )


def read_qc_failures_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read QC failures from a CSV with any line endings. NA and empty strings become null.

    Entries come from the column with a header such as ``Pollutant.Pairs``, in any position. The
    optional ``qc_reason`` is matched the same way. A missing pairs header raises ``SchemaError``.
    """
    raw_df = spark.read.csv(path, **_READ_OPTIONS)
    normalized_names = [
        "_".join(re.findall("[a-z0-9]+", header.lower())) for header in raw_df.columns
    ]
    if (n_matches := normalized_names.count("pollutant_pairs")) != 1:
        raise SchemaError(
            f"{path}: {n_matches} columns are headed pollutant_pairs, not one"
        )
    return _read_positional_columns(raw_df, path).select(
        *(
            F.nullif(f"column_{normalized_names.index(name)}", F.lit("")).alias(name)
            for name in QC_FAILURES_WITH_REASON.columns
            if name in normalized_names
        )
    )


def read_prior_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read previously listed units from a manually maintained CSV; only column AU is required."""
    return PRIOR_LISTINGS.conform(read_text_columns(spark, path))


def _read_positional_columns(raw_df: DataFrame, path: str) -> DataFrame:
    """Read columns as ``column_0`` and so on. A large uncompressed ``.csv`` is split over tasks."""
    spark = raw_df.sparkSession
    schema = ", ".join(f"column_{index} string" for index in range(len(raw_df.columns)))
    large_files = [
        (parent, name)
        for parent, name, (size, _) in list_input_files(raw_df)
        if size > spark._jconf.filesMaxPartitionBytes()
        and name.lower().endswith(".csv")
    ]
    if not large_files:
        return spark.read.csv(path, schema, **_READ_OPTIONS)
    parent, name = large_files[0]
    leading_bytes = Folder(spark, parent).read_start(name, _HEADER_BYTES)
    records = read_records(
        spark, path, re.search(rb"\r\n?|\n", leading_bytes + b"\n")[0].decode()
    )
    return records.select(
        F.inline(F.array(F.from_csv("record", schema, _FIELD_OPTIONS)))
    )


def _format_field(name: str, dtype: str) -> Column:
    if dtype == "string":
        quote = F.lit('"')
        text = F.concat(quote, F.replace(name, quote, F.lit('""')), quote)
    elif dtype == "double":
        rounded_expr = f"cast(format_string('%.14e', `{name}`) as double)"
        decimal_text = F.expr(f"format_number({rounded_expr}, '{_PLAIN_NUMBER}')")
        text = F.when(F.abs(name) < float("inf"), decimal_text)
    else:
        text = F.col(name).cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))
