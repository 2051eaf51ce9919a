"""Exact deduplication using an extendible hash index on shared storage.

Texts are range-partitioned by their 64-bit hash. The task that owns a range builds its hash table,
chaining texts with equal hashes and resolving collisions by comparing bytes. The persisted index
stores each distinct text's SHA-256 instead of the text, so it is small, and any task can query it.

To reduce shuffle volume, a Bloom filter of duplicate hashes excludes texts that need no comparison,
and each batch is deduplicated before the shuffle.
"""

from __future__ import annotations

import functools
import itertools
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.llm.bloom import BloomFilter
from swimmable.llm.columns import null_to_empty, text_key
from swimmable.llm.extendible_hash import KEY_BITS, ExtendibleHash, read_pages
from swimmable.llm.shared_files import create_output_folder
from swimmable.operators.skew import task_count
from swimmable.sources.folders import Folder
from swimmable.workspace import materialize, scratch_folder

# Target size of a hash range, including text and per-entry overhead. A task that owns several
# ranges processes them sequentially.
BYTES_PER_OWNER = 64 << 20
_BYTES_PER_ENTRY = 400

# Serialized entry: SHA-256, whether the group has a non-null id, its largest id and its size.
_ENTRY = struct.Struct("<32s?qq")
# Records how many leading hash bits select the owner. Written last, to mark the index as complete.
_MANIFEST = "_OWNER_BITS"


@dataclass(slots=True)
class _DuplicateGroup:
    """A group of identical documents. ``text`` is None if the hash is known to be unique."""

    text: bytes | None
    digest: bytes
    keep_id: int | None
    size: int

    def absorb(self, other: _DuplicateGroup) -> None:
        self.keep_id = max({self.keep_id, other.keep_id} - {None}, default=None)
        self.size += other.size

    def pack(self) -> bytes:
        return _ENTRY.pack(
            self.digest, self.keep_id is not None, self.keep_id or 0, self.size
        )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    index_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, keep_id, group_size, kept, text_sha256 and text_key.

    Texts of any length are compared byte for byte, with null treated as an empty string. Each
    duplicate group keeps the row with the largest id, and null ids sort lowest. Repeated rows are
    all counted and get the same result, other columns are ignored, and empty input returns no rows.
    If ``index_dir`` is given, the index is persisted to that new folder for ``find_in_index``.
    """
    spark = docs.sparkSession
    folder = Folder(spark, index_dir) if index_dir else scratch_folder(spark)
    texts = _hash_documents(docs, id_col, text_col)
    summaries = _build_summaries(texts)
    _build_index(folder, texts, summaries)
    return _look_up_duplicates(folder, summaries, id_col)


def find_in_index(
    docs: DataFrame, index_dir: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Look up documents in an existing index.

    Returns the columns of ``find_exact_duplicates`` except kept. Unseen texts have group_size 0.
    """
    summaries = _build_summaries(_hash_documents(docs, id_col, text_col))
    return _look_up_duplicates(
        Folder(docs.sparkSession, index_dir), summaries, id_col
    ).drop("kept")


def _hash_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = null_to_empty(text_col).cast("binary")
    return docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        text.alias("text"),
        text_key(text_col).alias("text_key"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("n_bytes"),
    )


def _build_summaries(texts: DataFrame) -> DataFrame:
    """Materialize the rows without text, adding a ``serial`` id to distinguish identical rows."""
    return materialize(
        texts.drop("text").withColumn("serial", F.monotonically_increasing_id())
    )


def _hash_address(owner_bits: int) -> list[Column]:
    """Split the hash into an ``owner`` (leading bits) and a ``key`` in that owner's table."""
    return [
        F.shiftrightunsigned("text_key", 64 - owner_bits).cast("int").alias("owner"),
        F.shiftrightunsigned(F.shiftleft("text_key", owner_bits), 64 - KEY_BITS).alias(
            "key"
        ),
    ]


def _build_index(folder: Folder, texts: DataFrame, summaries: DataFrame) -> None:
    spark = folder.spark
    folder_uri = create_output_folder(folder)
    hash_stats = materialize(
        summaries.groupBy("text_key").agg(
            F.count("*").alias("n"), F.max("n_bytes").alias("size")
        )
    )
    bloom_filter = BloomFilter.of(hash_stats.filter("n > 1"), "text_key")
    flag_candidates = functools.partial(
        bloom_filter.mark, column="text_key", flag="suspect"
    )

    entry_bytes = (
        F.when(F.col("suspect"), F.col("size")).otherwise(0) + _BYTES_PER_ENTRY
    )
    total_bytes = flag_candidates(hash_stats).agg(F.sum(entry_bytes)).first()[0] or 0
    task_bits = max(task_count(spark) - 1, 1).bit_length()
    owner_bits = max((total_bytes // BYTES_PER_OWNER).bit_length(), task_bits)

    address = _hash_address(owner_bits)
    unique_docs = flag_candidates(summaries).filter("NOT suspect")
    unique_docs = unique_docs.select(*address, "digest", "id", F.lit(1).alias("size"))
    candidates = flag_candidates(texts.drop("digest")).filter("suspect")
    candidates = candidates.select(
        *address, "text", F.unhex(F.sha2("text", 256)).alias("digest"), "id"
    )
    entries = candidates.mapInArrow(
        _deduplicate_batches,
        "owner int, key bigint, text binary, digest binary, id bigint, size bigint",
    )
    # Add a null-key placeholder row per owner so that empty ranges still write their files.
    placeholders = spark.range(1 << owner_bits).select(
        F.col("id").cast("int").alias("owner")
    )
    for df in (unique_docs, placeholders):
        entries = entries.unionByName(df, allowMissingColumns=True)

    partitioned = entries.repartitionById(1 << task_bits, "owner").sortWithinPartitions(
        "owner"
    )
    partitioned.mapInArrow(
        functools.partial(_index_hash_range, folder_uri), "owner bigint"
    ).count()
    folder.write_text(_MANIFEST, str(owner_bits))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate identical texts within each batch to limit shuffle skew from frequent texts."""
    group_cols = ["owner", "key", "text", "digest"]
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(group_cols, use_threads=False)
        totals = groups.aggregate([("id", "max"), ([], "count_all")])
        yield from totals.rename_columns(
            {"id_max": "id", "count_all": "size"}
        ).to_batches()


def _index_hash_range(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for owner, owner_rows in itertools.groupby(rows, key=lambda row: row[0]):
        table = ExtendibleHash()
        for _, key, *fields in owner_rows:
            if key is None:
                continue
            group, chain = _DuplicateGroup(*fields), table.chain(key)
            if existing := next(
                (entry for entry in chain if entry.text == group.text), None
            ):
                existing.absorb(group)
            else:
                chain.append(group)
        table.store(folder_uri, f"owner-{owner}", _DuplicateGroup.pack)
        yield pa.record_batch({"owner": [owner]})


def _look_up_duplicates(folder: Folder, summaries: DataFrame, id_col: str) -> DataFrame:
    if not folder.has(_MANIFEST):
        raise FileNotFoundError(f"{folder.path} holds no finished index")
    address = _hash_address(int(folder.read_text(_MANIFEST)))
    probes = summaries.select(*address, "serial", "digest", "id", "text_key")
    # Sort probes so each page is read about once; ``serial`` spreads a hot key across partitions.
    n_tasks = task_count(folder.spark)
    probes = probes.repartitionByRange(n_tasks, "owner", "key", "serial").drop("serial")
    results = probes.sortWithinPartitions("owner", "key").mapInArrow(
        functools.partial(_probe_index, folder.uri),
        "digest binary, id bigint, text_key bigint, keep_id bigint, group_size bigint",
    )
    return results.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def _probe_index(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        addresses = zip(
            batch["owner"].to_pylist(), batch["key"].to_pylist(), strict=True
        )
        groups = {
            digest: (keep_id if has_id else None, size)
            for owner, owner_addresses in itertools.groupby(
                addresses, key=lambda address: address[0]
            )
            for page in read_pages(
                folder_uri, f"owner-{owner}", (key for _, key in owner_addresses)
            )
            for digest, has_id, keep_id, size in _ENTRY.iter_unpack(page)
        }
        results = [
            groups.get(digest, (None, 0)) for digest in batch["digest"].to_pylist()
        ]
        yield (
            batch.drop_columns(["owner", "key"])
            .append_column(
                "keep_id", pa.array([keep_id for keep_id, _ in results], pa.int64())
            )
            .append_column(
                "group_size", pa.array([size for _, size in results], pa.int64())
            )
        )
