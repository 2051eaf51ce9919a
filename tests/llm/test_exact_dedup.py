"""Tests for the extendible hash table and the exact deduplication built on it."""

from __future__ import annotations

import hashlib
import struct
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swimmable.llm import exact_dedup
from swimmable.llm.columns import null_to_empty
from swimmable.llm.exact_dedup import find_exact_duplicates, find_in_index
from swimmable.llm.extendible_hash import KEY_BITS, ExtendibleHash, read_pages
from swimmable.llm.survivors import keep_one_per_group
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 1_023).map(lambda prefix: prefix << KEY_BITS - 10), max_size=200
    )
)
def test_bucket_splits_preserve_chains_and_respect_capacity(keys):
    table = ExtendibleHash(capacity=3)
    for i, key in enumerate(keys):
        table.chain(key).append(i)
    for bucket in set(table.directory):
        assert len(bucket.chains) <= 3
        assert table.directory.count(bucket) == len(table.directory) >> bucket.depth
    for key in keys:
        assert table.chain(key) == [
            i for i, other_key in enumerate(keys) if other_key == key
        ]


def test_stored_table_lookup_reads_one_page_per_key(tmp_path):
    table = ExtendibleHash(capacity=4)
    keys = [n << KEY_BITS - 6 for n in range(64)]
    for key in keys:
        table.chain(key).append(key)
    table.store(tmp_path.as_uri(), "table", struct.Struct(">q").pack)
    assert len(table.directory) == 16
    (page,) = read_pages(tmp_path.as_uri(), "table", [keys[9]])
    assert list(struct.unpack(">4q", page)) == keys[8:12]


def test_handles_edge_case_texts_and_hot_key(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BYTES_PER_OWNER", 200_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One",
        "one ",
        *(f"t{n}" if n % 3 else "hot" for n in range(3_000)),
    ]
    rows = list(enumerate(texts, start=-5))
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, rows)).drop("text_key"),
        reference_exact_dedup(rows),
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "text_key", lambda text: F.xxhash64(F.length(null_to_empty(text)))
    )
    rows = [(n, str(n % 150)) for n in range(200)]
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, rows)).drop("text_key"),
        reference_exact_dedup(rows),
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, either_scale):
    rows = [
        (1, None),
        (None, ""),
        (2, "a", "wiki"),
        (2, "a", "books"),
        (2, "b"),
        (3, "b"),
    ]
    docs_df = make_documents_df(spark, [*rows, *[(None, "c")] * 30])
    docs_df = with_conflicting_columns(
        docs_df, "id key owner digest kept keep_id size count text_key carried_0"
    )
    report_df = find_exact_duplicates(docs_df)
    assert_rows(
        report_df.select("doc_id", "keep_id", "group_size", "kept"),
        [(1, 1, 2, True), (None, 1, 2, False), (2, 3, 2, False), (3, 3, 2, True)]
        + [(2, 2, 2, True)] * 2
        + [(None, None, 30, True)] * 30,
    )
    deduped_df = keep_one_per_group(docs_df, report_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text", "source"),
        [(1, None, "web"), (2, "a", "books"), (3, "b", "web"), (None, "c", "web")],
    )


def test_looks_up_new_documents_in_persisted_index(spark, tmp_path):
    new_docs_df = make_documents_df(spark, [(7, "a"), (8, "new")])
    with pytest.raises(FileNotFoundError, match="no finished index"):
        find_in_index(new_docs_df, str(tmp_path))
    find_exact_duplicates(
        make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")]),
        index_dir=str(tmp_path),
    )
    result_df = find_in_index(new_docs_df, str(tmp_path)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_rows(result_df, [(7, 2, 2), (8, None, 0)])
    with pytest.raises(FileExistsError):
        find_exact_duplicates(new_docs_df, index_dir=str(tmp_path))


def test_handles_empty_input(spark):
    assert_rows(find_exact_duplicates(make_documents_df(spark, [])), [])
