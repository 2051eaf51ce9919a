"""Deduplicate documents using a duplicate detection report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.llm.columns import restore_columns, stash_columns, text_key
from swimmable.operators.joins import lookup_join
from swimmable.workspace import materialize

_JOIN_KEYS = ["id", "text_key"]


def keep_one_per_group(
    docs: DataFrame,
    report: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``report`` marks as ``kept``, preserving all columns.

    ``report`` comes from ``find_exact_duplicates`` or ``find_near_duplicates``. Rows are matched on
    id and text, so ids may be null or duplicated. Among rows with the same id and text, the one
    that sorts first by its other values is kept.
    """
    key_counts = report.groupBy(F.col(id_col).alias("id"), "text_key", "kept").count()
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT kept"))
    rows = stash_columns(docs, id=F.col(id_col), text_key=text_key(text_col))
    deduplicated = lookup_join(
        rows, duplicate_keys, _JOIN_KEYS, "anti", n_facts="count"
    )

    if not (tied_keys := duplicate_keys.filter("kept")).isEmpty():
        tied_rows = lookup_join(rows, tied_keys, _JOIN_KEYS, "semi", n_facts="count")
        record = F.struct(*rows.columns)
        first_rows = tied_rows.groupBy(*_JOIN_KEYS).agg(
            F.min_by(record, record.cast("string")).alias("row")
        )
        deduplicated = deduplicated.unionByName(first_rows.select("row.*"))
    return restore_columns(deduplicated, docs)
