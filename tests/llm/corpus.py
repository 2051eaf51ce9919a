"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "an ble con de er fi go ha in ju ka lo men né or pre qui ra sto tü".split()

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words ",
    "same " * 40,
    "ÉCOLE École İstanbul straße\u00a0no-break\u2003em\x1cseparator",
    "日本語の文章には空白がない 😀𠀀 e\u0301",
    "nul\x00byte <s> </s> <unk> ▁mark \ufffd",
    "line\r\nbreaks\n\n" + " " * 37 + "indent",
    "x" * 5_000,
    generate_text(0, 30_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (page_id, url, html) tuples."""
    schema = "page_id bigint, url string, html string"
    return spark.createDataFrame(list(rows), schema).repartition(3)


def with_conflicting_columns(rows: DataFrame, names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to ``"mine"``."""
    return rows.withColumns(
        {name: F.lit("mine") for name in [*names.split(), "dotted.name"]}
    )


def evaluate(
    spark: SparkSession, texts: Sequence[str | None], expression: Column
) -> list:
    """Evaluate an expression on the ``text`` column and return the values in input order."""
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]
