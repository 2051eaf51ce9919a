"""Web archives: store pages as WARC files and fetch them by URL without a full scan."""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from swimmable.llm.capture_index import CaptureIndex
from swimmable.llm.columns import null_to_empty, iter_slices
from swimmable.llm.shared_files import (
    Extent,
    create_output_folder,
    create_file,
    read_extents,
)
from swimmable.llm.warc_records import (
    PageMetadata,
    pack_capture,
    pack_warcinfo,
    unpack_capture,
)
from swimmable.operators.joins import lookup_join
from swimmable.operators.skew import task_count
from swimmable.sources.folders import Folder
from swimmable.workspace import materialize

# Records are fetched and emitted in batches. A batch is flushed once it reaches either limit.
MAX_BATCH_RECORDS = 500
MAX_BATCH_BYTES = 4 << 20

Entry = TypeVar("Entry")

_EXTENT_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_CAPTURES_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "digest": pa.string(),
        "n_pages": pa.int64(),
        "is_revisit": pa.bool_(),
        "record": _EXTENT_TYPE,
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """A folder with WARC files under ``records`` and their capture index under ``index``."""

    folder: Folder

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 100,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per (``page_id``, ``url``, ``html``) row to a new folder.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and the rest
        get revisit records. Null ids sort last, and rows tied for the smallest id all get
        responses. A null or empty URL is stored as ``about:blank``. Other columns are ignored, and
        empty input produces an empty archive. Pages are never truncated; a task holds fewer pages
        in memory when they are larger.

        Each task writes a uniquely named file. Only files from committed tasks are indexed, so
        orphan files from lost executors are never read.
        """
        timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
        payload = null_to_empty("html").cast("binary")
        rows = pages.select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            F.sha2(payload, 256).alias("digest"),
        )
        first_page = F.min(
            F.struct(F.isnull("page_id"), F.struct("page_id", "url").alias("page"))
        )
        originals = (
            rows.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(first_page["page"].alias("original"), F.count("*").alias("n_pages"))
            .where("n_pages > 1")
        )
        rows = lookup_join(
            rows, materialize(originals), ["digest"], "left", n_facts="n_pages"
        )
        is_revisit = F.expr("original IS NOT NULL AND NOT original.page_id <=> page_id")
        write_partition = functools.partial(
            _write_file,
            create_output_folder(self.folder / "records"),
            f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        )
        rows = rows.withColumn("is_revisit", is_revisit)
        captures = materialize(
            rows.mapInArrow(write_partition, from_arrow_schema(_CAPTURES_SCHEMA))
        )
        index_df = _resolve_revisits(captures).withColumn(
            "timestamp", F.lit(f"{timestamp:%Y%m%d%H%M%S}")
        )
        self._index.build(index_df)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return each record whose canonical URL matches that of a requested ``url``, exactly once.

        The columns are page_id, url, record_type, refers_to and payload; a revisit gets the
        payload of its response. A null or malformed URL matches the records stored for such URLs.
        A task buffers about ``MAX_BATCH_BYTES`` of payloads, or a single larger payload.
        """
        extents = from_arrow_schema(
            pa.schema({"record": _EXTENT_TYPE, "response": _EXTENT_TYPE})
        )
        captures = materialize(self._index.find(urls, extents.simpleString()))
        partitioned = captures.repartitionByRange(
            task_count(self.folder.spark), "record"
        )
        read_partition = functools.partial(_read_records, (self.folder / "records").uri)
        return partitioned.sortWithinPartitions("record").mapInArrow(
            read_partition, from_arrow_schema(_RECORDS_SCHEMA)
        )

    @property
    def _index(self) -> CaptureIndex:
        return CaptureIndex(self.folder / "index")


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the ``response`` location to each revisit to avoid a second lookup at fetch time."""
    responses = captures.where("NOT is_revisit")
    revisits = captures.where("is_revisit")
    response_lookup = (
        responses.dropna(subset="n_pages")
        .groupBy("digest")
        .agg(F.min("record").alias("response"), F.max("n_pages").alias("n_visits"))
    )
    resolved = lookup_join(
        revisits, response_lookup, ["digest"], spread_by=["record"], n_facts="n_visits"
    )
    all_captures = responses.unionByName(
        materialize(resolved), allowMissingColumns=True
    )
    return all_captures.select("url", "digest", "record", "response")


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        offsets = itertools.accumulate(
            map(len, iter_slices(batch["payload"])), initial=0
        )
        yield from (
            batch[start:end].to_pylist() for start, end in itertools.pairwise(offsets)
        )


def _chunk_entries(
    entries: Iterable[Entry], size_fn: Callable[[Entry], int]
) -> Iterator[list[Entry]]:
    chunk, chunk_bytes = [], 0
    for entry in entries:
        chunk.append(entry)
        chunk_bytes += size_fn(entry)
        if len(chunk) == MAX_BATCH_RECORDS or chunk_bytes >= MAX_BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _write_file(
    folder_uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = _iter_row_chunks(batches)
    if not (first_chunk := next(chunks, None)):
        return
    name = f"{uuid.uuid4().hex}.warc.gz"
    with create_file(folder_uri, name) as file:
        file.write(pack_warcinfo(name, date))
        for rows in itertools.chain([first_chunk], chunks):
            for row in rows:
                page = PageMetadata(row["page_id"], row["url"])
                original = (
                    PageMetadata(**row["original"]) if row["is_revisit"] else None
                )
                packed = pack_capture(
                    page, row["payload"], row["digest"], date, original
                )
                row["record"] = Extent(name, file.tell(), len(packed))
                file.write(packed)
            yield pa.RecordBatch.from_pylist(rows, _CAPTURES_SCHEMA)


def _read_records(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extent_pairs = (
        (Extent(**row["record"]), Extent(**(row["response"] or row["record"])))
        for batch in batches
        for row in batch.to_pylist()
    )
    # Compressed size is a poor predictor of payload size, so limit reads and output separately.
    requests = _chunk_entries(
        extent_pairs, lambda pair: sum(extent.length for extent in set(pair))
    )
    records = (
        record
        for request in requests
        for record in _unpack_records(folder_uri, request)
    )
    for chunk in _chunk_entries(records, lambda record: len(record["payload"])):
        yield pa.RecordBatch.from_pylist(chunk, _RECORDS_SCHEMA)


def _unpack_records(
    folder_uri: str, extent_pairs: list[tuple[Extent, Extent]]
) -> Iterator[dict]:
    """Yield the record's fields with the response's payload for each (record, response) pair."""
    packed = read_extents(folder_uri, itertools.chain.from_iterable(extent_pairs))
    for extent, response_extent in extent_pairs:
        record = unpack_capture(packed[extent])
        response = (
            record
            if response_extent == extent
            else unpack_capture(packed[response_extent])
        )
        yield record._asdict() | {"payload": response.payload}
