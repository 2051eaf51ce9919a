"""End-to-end tests for the corpus jobs against independently computed results."""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from swimmable.llm import jobs, jobs_sql
from swimmable.llm.tables import LABELS
from swimmable.llm.url_filter import UrlRule
from swimmable.sources.tables import SchemaError
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import make_pages_df
from tests.llm.test_conversations import assert_repaired, expected_reports
from tests.llm.test_fingerprints import reference_signature
from tests.llm.test_pieces import LIBRARY
from tests.llm.test_simhash import (
    find_close_pairs,
    fingerprint_of,
    find_connected_components,
)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conform_casts_integer_types_and_rejects_missing_columns(spark):
    labels_df = spark.createDataFrame(
        [(1, 1, "x")], "doc_id int, toxic bigint, note string"
    )
    assert LABELS.conform(labels_df).dtypes == [("doc_id", "bigint"), ("toxic", "int")]
    with pytest.raises(SchemaError, match="toxic is missing"):
        LABELS.conform(labels_df.drop("toxic"))


def test_document_fingerprints(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    signatures = {
        doc_id: reference_signature(text, 5, 2, 64) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, "".join(f"{value:08x}" for value in signature))
        for doc_id, signature in signatures.items()
    ]
    assert_rows(jobs.document_fingerprints(spark, small_dir), expected)


def test_url_verdicts_with_blocklist_file(spark, tmp_path):
    urls = [
        "http://www.a.example/x?utm_source=y",
        "http://a.example/y",
        "http://b.example/",
        None,
    ]
    make_pages_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    (blocklist_path := tmp_path / "blocked.txt").write_text(
        "https://a.example/x\nhttps://b.example\n"
    )
    rules = [UrlRule("allow", "b.example")]
    result_df = jobs.url_verdicts(
        spark, str(tmp_path), blocklist=str(blocklist_path), rules=rules
    )
    assert_rows(
        result_df.select("page_id", "verdict"),
        enumerate(["block", "allow", "allow", "allow"]),
    )


def test_archived_pages(spark, medium_dir):
    assert_matches_sql(
        jobs.archived_pages(spark, medium_dir), jobs_sql.ARCHIVED_PAGES, medium_dir
    )


def test_exact_copies(spark, medium_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, medium_dir), jobs_sql.EXACT_COPIES, medium_dir
    )


def test_piece_round_trip(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    encoded = {
        doc_id: LIBRARY.encode(text, add_eos=True) for doc_id, text in texts.items()
    }
    assert_rows(
        jobs.piece_round_trip(spark, small_dir),
        [
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(LIBRARY.decode(ids)),
            )
            for doc_id, ids in encoded.items()
        ],
    )


def test_token_counts_approximate_bpe_total(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    counts = {
        row.doc_id: row.n_tokens
        for row in jobs.token_counts(spark, small_dir).collect()
    }
    bpe_total = sum(len(LIBRARY.encode(text)) for text in texts.values())
    assert counts.keys() == texts.keys() and sum(counts.values()) == pytest.approx(
        bpe_total, rel=0.05
    )


def test_near_copies(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    fingerprints = {doc_id: fingerprint_of(text) for doc_id, text in texts.items()}
    groups = find_connected_components(
        [
            *find_close_pairs(fingerprints, 2),
            *((doc_id, doc_id) for doc_id in fingerprints),
        ]
    )
    assert_rows(
        jobs.near_copies(spark, small_dir),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(group), len(group))
            for group in groups
            for doc_id in group
        ],
    )


def test_similar_documents(spark, medium_dir):
    result_df = jobs.similar_documents(spark, medium_dir)
    assert_matches_sql(result_df, jobs_sql.SIMILAR_DOCUMENTS, medium_dir)


def test_conversation_repairs(spark, medium_dir):
    turns = pq.read_table(f"{medium_dir}/conversations.parquet").to_pylist()
    expected = expected_reports([tuple(turn.values()) for turn in turns])
    assert_rows(jobs.conversation_repairs(spark, medium_dir), expected)


def test_whitened_embeddings_with_duplicate_and_invalid_vectors(
    spark, small_dir, tmp_path
):
    vectors = read_column_by_id(small_dir, "embeddings", "embedding")
    vectors |= dict.fromkeys(range(-200, 0), vectors[0])
    rows = [
        *vectors.items(),
        (-300, None),
        (-301, [None] * 64),
        (-302, [float("nan")] * 64),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = jobs.whitened_embeddings(spark, str(tmp_path))

    quantized = np.floor(256 * np.array(list(vectors.values()))).astype(int)
    distinct = np.unique(quantized, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    eigenvectors *= np.sign(
        [max(eigenvector, key=abs) for eigenvector in eigenvectors.T]
    )
    whitened = (quantized - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    deviations = (
        np.square(len(distinct) * quantized - distinct.sum(axis=0)).sum(axis=1).tolist()
    )
    expected = [
        (
            vec_id,
            k,
            len(distinct),
            deviation,
            vector[-k],
            variances[-k] / variances.sum(),
            0.0,
        )
        for vec_id, deviation, vector in zip(vectors, deviations, whitened, strict=True)
        for k in (1, 2, 3, 4)
    ]
    assert_rows(result_df, expected, tolerance=1e-11)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([[0.5], [0.501]], []), ([[0.0], [1e12]], [(None, -1.0), (None, 1.0)])],
)
def test_whitened_embeddings_with_zero_variance_or_int64_overflow(
    spark, tmp_path, vectors, expected
):
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = jobs.whitened_embeddings(spark, str(tmp_path))
    assert_rows(result_df.select("deviation", "whitened"), expected)


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )

    texts = {
        page_id: extract_article(page)
        for page_id, page in read_column_by_id(medium_dir, "pages", "html").items()
    }
    result_df = jobs.page_texts(spark, medium_dir).drop("url")
    assert_rows(
        result_df, [(page_id, text, len(text)) for page_id, text in texts.items()]
    )


def test_mixed_sources_yield_approximately_one_epoch(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "text")
    mixed_rows = jobs.mixed_sources(spark, medium_dir).collect()
    assert all(texts[row.doc_id] == row.text for row in mixed_rows)
    assert len(mixed_rows) == pytest.approx(len(texts), rel=0.1)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_toxicity_f1_score_on_held_out_documents(spark, size):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert 2 * tp / (2 * tp + fn + fp) >= 0.9


def test_repaired_conversations_match_minimum_cost_repairs(spark, small_dir):
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet").collect()
    assert_repaired(jobs.repaired_conversations(spark, small_dir).collect(), turns)
