"""Tests for URL parsing, the Bloom filter and allow/block classification."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from swimmable.llm import bloom
from swimmable.llm.bloom import BloomFilter
from swimmable.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from swimmable.llm.urls import canonical_url, host_of, path_of, reversed_host_key
from tests.compare import assert_rows
from tests.llm.corpus import evaluate, make_pages_df, with_conflicting_columns

RULES = [
    UrlRule(BLOCK, "test"),
    UrlRule(ALLOW, "good.test", "/en/"),
    UrlRule(ALLOW, "a.example", "/x"),
    UrlRule(BLOCK, "example", "/xyz"),
]


def make_blocklist_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_parses_edge_case_urls(spark):
    cases = {
        None: ("", "", None, ")/"),
        "": ("", "", None, ")/"),
        "a.test/x": ("", "", None, ")/"),
        "http://A.Test": ("a.test", "", "a.test/", "test,a)/"),
        "://É.test#/x?y": ("É.test", "", "É.test/", "test,É)/"),
        "x://a.test?u=http://b/c": (
            "a.test",
            "",
            "a.test/?u=http://b/c",
            "test,a)/?u=http://b/c",
        ),
        "http://a.test/X\ny/": ("a.test", "/X\ny/", "a.test/X\ny", "test,a)/X\ny"),
        "https://me@WWW.a.test.:443/p/?b=2&utm_id=1&a=1#f": (
            "me@www.a.test.:443",
            "/p/",
            "a.test/p?a=1&b=2",
            "test,a)/p?a=1&b=2",
        ),
    }
    parts = F.array(
        *(fn("text") for fn in (host_of, path_of, canonical_url, reversed_host_key))
    )
    assert evaluate(spark, list(cases), parts) == [
        list(expected) for expected in cases.values()
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(20_000), "id")
    candidates_df = bloom_filter.mark(spark.range(220_000), "id", "possible").filter(
        "possible"
    )
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert 0 < candidates_df.filter("id >= 20000").count() < 200_000 / 500


def test_bloom_filter_size_is_capped(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 4)
    bloom_filter = BloomFilter.of(spark.range(5_000), "id")
    assert bloom_filter.blocks.count() == 4
    assert (
        bloom_filter.mark(spark.range(5_000), "id", "possible")
        .filter("NOT possible")
        .isEmpty()
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = [
        ("http://test/", "test/", BLOCK),
        ("http://a.test", None, ALLOW),
        ("http://latest/", None, ALLOW),
        ("http://M.GOOD.test/en/listed", "good.test/en/", ALLOW),
        ("http://good.test/EN/", "test/", BLOCK),
        ("http://nogood.test/en/", "test/", BLOCK),
        ("http://a.example/xy", "a.example/x", ALLOW),
        ("http://a.example/xyz", "example/xyz", BLOCK),
        ("https://www.b.example/bad/?utm_source=mail#top", None, BLOCK),
        ("http://b.example/bad/not", None, ALLOW),
        ("http://b.example/" + "long" * 100_000, None, ALLOW),
        (None, None, ALLOW),
        ("", None, ALLOW),
    ]
    blocklist = ["http://b.example/bad"] * 2 + [
        "http://m.good.test/en/listed",
        None,
        "",
    ]
    pages_df = make_pages_df(
        spark, [(n, url, None) for n, (url, *_) in enumerate(cases)]
    )
    classified_df = classify_urls(
        pages_df, make_blocklist_df(spark, *blocklist), RULES
    ).select("page_id", "rule", "verdict")
    assert_rows(
        classified_df, [(n, *expected) for n, (_, *expected) in enumerate(cases)]
    )


@pytest.mark.parametrize("bits_per_url", [16, 0.1])
def test_removes_false_positives_with_skewed_urls(spark, either_scale, bits_per_url):
    url_ids = [0 if n % 3 == 0 else n for n in range(3_000)]
    pages_df = make_pages_df(
        spark, [(n, f"http://h.example/{k}", None) for n, k in enumerate(url_ids)]
    )
    blocklist_df = make_blocklist_df(
        spark, *(f"http://h.example/{k}" for k in range(0, 9_000, 7))
    )
    classified_df = classify_urls(
        pages_df, blocklist_df, bits_per_url=bits_per_url
    ).select("page_id", "listed")
    assert_rows(classified_df, [(n, k % 7 == 0) for n, k in enumerate(url_ids)])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    url = "http://h.example/"
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(None, url, None)] * 2),
        "id host rule verdict possible salt",
    )
    blocklist_df = with_conflicting_columns(
        make_blocklist_df(spark, url), "canonical_url listed bloom_block"
    )
    parts = (None, "h.example", "/", None)
    assert_rows(
        classify_urls(pages_df, blocklist_df), [(*parts, BLOCK, "h.example/", True)] * 2
    )
    assert_rows(
        classify_urls(pages_df, make_blocklist_df(spark)),
        [(*parts, ALLOW, "h.example/", False)] * 2,
    )
    assert_rows(classify_urls(make_pages_df(spark, []), blocklist_df, RULES), [])
