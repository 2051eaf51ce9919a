"""Tests for web archives: WARC files, the capture index and record lookup by URL."""

from __future__ import annotations

import gzip
import hashlib
import io
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pyarrow as pa
import pytest

from swimmable.llm import capture_index, warc
from swimmable.llm.warc import WebArchive
from swimmable.llm.warc_records import unpack_capture
from swimmable.sources.folders import Folder
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_pages_df,
    generate_text,
    with_conflicting_columns,
)

LONG, SHORT = "é" * 50, "x" * 99


def write_test_archive(spark, path: Path, rows, **options) -> WebArchive:
    archive = WebArchive(Folder(spark, str(path)))
    archive.write(
        make_pages_df(spark, rows) if isinstance(rows, list) else rows, **options
    )
    return archive


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def scan_warc_records(path: Path) -> list[tuple[dict, bytes]]:
    """Return each record's headers and block, scanning sequentially like a standard WARC reader."""
    records = []
    for file in path.glob("records/*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(file.read_bytes()))
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(stream.readline, b"\r\n"))
            )
            records.append((dict(headers), stream.read(int(headers["Content-Length"]))))
            assert stream.read(4) == b"\r\n\r\n"
    return records


def test_deduplicates_payloads_of_at_least_100_bytes(spark, tmp_path):
    payloads = {7: LONG, 3: LONG, 9: LONG, 1: SHORT, 2: SHORT}
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in payloads.items()
    ]
    archive = write_test_archive(
        spark, tmp_path, rows, captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    )
    assert_rows(
        archive.fetch(make_pages_df(spark, rows)),
        [
            (n, url, *(("revisit", 3) if n > 3 else ("response", None)), html.encode())
            for n, url, html in rows
        ],
    )

    records = {
        headers.get("WARC-Target-URI"): (headers, block)
        for headers, block in scan_warc_records(tmp_path)
    }
    (response, response_block), (revisit, revisit_block) = (
        records["http://a.test/3"],
        records["http://a.test/9"],
    )
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert (
        revisit["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(LONG.encode()).hexdigest()}"
    )
    assert response_block == revisit_block + LONG.encode()


def test_round_trips_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    rows = [(-n, f"http://a.test/{n}", text) for n, text in enumerate(texts)]
    invalid_url_rows = [
        (None, None, LONG),
        (5, "http://b.test/a b\r\né", LONG),
        *[(4, "no url", LONG)] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows + invalid_url_rows),
        "payload digest original record key n_pages",
    )
    assert_rows(
        write_test_archive(spark, tmp_path / "with space", pages_df).fetch(pages_df),
        [
            *(
                (n, url, "response", None, (html or "").encode())
                for n, url, html in rows
            ),
            (None, "about:blank", "revisit", 4, LONG.encode()),
            (5, "http://b.test/a%20b%0D%0A%C3%A9", "revisit", 4, LONG.encode()),
            *[(4, "no%20url", "response", None, LONG.encode())] * 2,
        ],
    )


def test_hot_url_spans_index_blocks_and_shards(spark, tmp_path, monkeypatch, at_scale):
    monkeypatch.setattr(capture_index, "LINES_PER_BLOCK", 7)
    rows = [
        (
            (n, f"http://h{n}.test:81/", generate_text(n, 30))
            if n % 3
            else (n, "http://m.hot.test/", LONG)
        )
        for n in range(300)
    ]
    archive = write_test_archive(spark, tmp_path, rows)
    urls = [
        "https://M.hot.test#top",
        "http://h1.test:81",
        "http://h1.test",
        "x://zz",
        "x://a",
    ]
    fetched_df = archive.fetch(make_urls_df(spark, *urls, *urls)).select(
        "page_id", "payload"
    )
    assert_rows(
        fetched_df, [(n, html.encode()) for n, _, html in rows if n % 3 == 0 or n == 1]
    )

    blocks = []
    for index_file in tmp_path.glob("index/*.idx"):
        shard = index_file.with_suffix(".cdxj.gz").read_bytes()
        for first, last, offset, length in map(
            str.split, index_file.read_text().splitlines()
        ):
            lines = (
                gzip.decompress(shard[int(offset) :][: int(length)])
                .decode()
                .splitlines()
            )
            keys = [line.split()[0] for line in lines]
            assert (first, last) == (keys[0], keys[-1]) and len(keys) <= 7
            blocks.append(keys)
    keys = [key for block in sorted(blocks) for key in block]
    assert keys == sorted(keys) and len(keys) == 300
    assert {"test,h1:81)/", "test,hot,m)/"} < set(keys)


def test_fetch_reads_only_requested_record(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", generate_text(n, 50)) for n in range(20)]
    archive = write_test_archive(
        spark, tmp_path, make_pages_df(spark, rows).coalesce(1)
    )
    last_url = scan_warc_records(tmp_path)[-1][0]["WARC-Target-URI"]
    (file,) = tmp_path.glob("records/*.warc.gz")
    # Deliberately corrupt the first half of the file.
    content = file.read_bytes()
    file.write_bytes(bytes(len(content) // 2) + content[len(content) // 2 :])
    assert [
        row.url for row in archive.fetch(make_urls_df(spark, last_url)).collect()
    ] == [last_url]


@pytest.mark.parametrize("n_bytes", [0, 700_000, 5_000_000])
def test_batch_size_is_limited_by_payload_bytes(tmp_path, n_bytes):
    page = {
        "url": "http://a.test/",
        "payload": b"x" * n_bytes,
        "digest": "",
        "is_revisit": False,
    }
    batch = pa.RecordBatch.from_pylist([page | {"page_id": n} for n in range(20)])
    write_batches = list(
        warc._write_file(tmp_path.as_uri(), "2024-05-06T07:08:09Z", iter([batch]))
    )
    lookups = [
        row | {"response": None}
        for captures in write_batches
        for row in captures.to_pylist()
    ]
    read_batches = list(
        warc._read_records(
            tmp_path.as_uri(), iter([pa.RecordBatch.from_pylist(lookups)])
        )
    )

    assert all(
        (len(b) - 1) * n_bytes < warc.MAX_BATCH_BYTES
        for b in write_batches + read_batches
    )
    actual = pa.Table.from_batches(read_batches).to_pydict()
    assert actual["page_id"] == list(range(20)) and set(actual["payload"]) == {
        page["payload"]
    }


def test_handles_empty_existing_and_incomplete_archives(spark, tmp_path):
    archive = write_test_archive(spark, tmp_path / "empty", [])
    assert_rows(archive.fetch(make_urls_df(spark, "http://a.test/", None)), [])
    with pytest.raises(FileExistsError):
        archive.write(make_pages_df(spark, []))
    with pytest.raises(FileNotFoundError, match="no finished index"):
        WebArchive(Folder(spark, str(tmp_path / "none"))).fetch(make_urls_df(spark))


def test_reads_record_from_third_party_writer():
    block = "HTTP/1.1 200 OK\r\n\r\n<p>Hello"
    record = (
        "WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
        "WARC-Record-ID: <urn:uuid:00000000-0000-4000-8000-00000000000a>\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )
    actual = unpack_capture(gzip.compress(record.encode()))
    assert actual == (None, "http://a.example/", "response", None, b"<p>Hello")
