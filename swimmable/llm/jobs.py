"""Corpus jobs. Each applies one operator to a whole table and returns row-level results."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.llm import pieces
from swimmable.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from swimmable.llm.exact_dedup import find_exact_duplicates
from swimmable.llm.fingerprints import as_hex, order_minhash
from swimmable.llm.main_text import main_text
from swimmable.llm.minhash_dedup import find_similar_documents
from swimmable.llm.mixing import Mixture, mix_sources
from swimmable.llm.simhash import find_near_duplicates
from swimmable.llm.tables import (
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    TEXTS,
)
from swimmable.llm.token_counts import count_tokens
from swimmable.llm.toxicity import THRESHOLD, ToxicityTagger
from swimmable.llm.url_filter import UrlRule, classify_urls
from swimmable.llm.warc import WebArchive
from swimmable.llm.whitening import WhiteningModel, is_finite_vector
from swimmable.sources.folders import Folder
from swimmable.workspace import materialize, scratch_folder

N_FOLDS = 5


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint for later similarity comparisons."""
    docs = TEXTS.read(spark, data_dir)
    return docs.select("doc_id", as_hex(order_minhash("text")).alias("fingerprint"))


def url_verdicts(
    spark: SparkSession, data_dir: str, *, blocklist: str, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Allow or block each page by ``rules``, falling back to a blocklist file (one URL per line)."""
    return classify_urls(
        PAGES.read(spark, data_dir), spark.read.text(blocklist).toDF("url"), rules
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = TEXTS.read(spark, data_dir)
    encoded = docs.select(
        "doc_id", pieces.round_trip("text", model_path).alias("pieces")
    )
    decimal_ids = F.concat_ws(" ", F.col("pieces.ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("pieces.ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count each document's pre-tokens and unigram tokens to budget a training run."""
    docs = DOCUMENTS.read(spark, data_dir)
    with_counts = docs.withColumn("counts", count_tokens("text", model_path))
    return with_counts.select("doc_id", "source", "lang", "counts.*")


def mixed_sources(
    spark: SparkSession, data_dir: str, *, mixture: Mixture = Mixture()
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(DOCUMENTS.read(spark, data_dir), mixture)


def archived_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, read it back by URL and hash the payload.

    If ``archive_dir`` is given, the archive is persisted in that new directory.
    """
    pages = PAGES.read(spark, data_dir)
    archive = WebArchive(
        Folder(spark, archive_dir) if archive_dir else scratch_folder(spark)
    )
    archive.write(pages)
    return archive.fetch(pages).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = PAGES.read(spark, data_dir)
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(TEXTS.read(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
    )


def similar_documents(
    spark: SparkSession, data_dir: str, *, min_percent: int = 85
) -> DataFrame:
    """Cluster documents by shingle similarity, labelling each connected component by its smallest id."""
    return find_similar_documents(
        TEXTS.read(spark, data_dir), min_percent=min_percent
    ).drop("text_key")


def exact_copies(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Label each document with the largest id in its group of exact duplicates."""
    return find_exact_duplicates(TEXTS.read(spark, data_dir), index_dir=index_dir).drop(
        "text_key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate toxic spans, flagging held-out rows for evaluation."""
    tagger = fit_toxicity(spark, data_dir)
    tagged = TEXTS.read(spark, data_dir).withColumn("tags", tagger.tag("text"))
    return tagged.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "tags.score",
        (F.col("tags.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.to_json("tags.spans").alias("spans"),
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityTagger:
    """Train a toxicity tagger on the labelled documents, holding out one fold."""
    train_labels = LABELS.read(spark, data_dir).filter(~_is_held_out())
    return ToxicityTagger.fit_to_labels(TEXTS.read(spark, data_dir), train_labels)


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation and report its errors, the edits made and a digest of the result."""
    return repair_report(repair_conversations(CONVERSATIONS.read(spark, data_dir)))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired conversations table with turns renumbered."""
    return repaired_turns(repair_conversations(CONVERSATIONS.read(spark, data_dir)))


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    n_components: int = 4,
    steps_per_unit: int = 256,
) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the top principal components.

    Values are quantized by rounding down, and the vectors are deduplicated before fitting so that
    duplicates do not bias the model. ``deviation`` is a vector's squared distance from the mean of
    the ``n`` distinct vectors, scaled by n^2 to make it an integer; it is null on 64-bit overflow.
    """
    quantized = F.transform("embedding", lambda x: F.floor(x * steps_per_unit))
    valid_embeddings = EMBEDDINGS.read(spark, data_dir).filter(
        is_finite_vector("embedding")
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("vector"))
    distinct_vectors = materialize(vectors.select("vector").distinct())
    model = WhiteningModel.fit(distinct_vectors, n_components, "vector")

    with_deviation = vectors.withColumn(
        "deviation", _scaled_square_distance(distinct_vectors, model.n_rows)
    )
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode(model.whiten("vector"))
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n_rows).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(np.array(model.explained))[F.col("pos")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def _scaled_square_distance(distinct_vectors: DataFrame, n_rows: int) -> Column:
    """Sum (n x - S)^2 exactly over ``vector``, where S is the element-wise sum of ``distinct_vectors``."""
    totals = (
        distinct_vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
    )
    totals_json = json.dumps([total for _, total in sorted(totals.collect())])
    diffs = F.zip_with(
        "vector",
        F.from_json(F.lit(totals_json), "array<bigint>"),
        lambda x, total: F.try_subtract(
            F.try_multiply(F.zeroifnull(x), F.lit(n_rows)), total
        ),
    )
    squares = F.transform(diffs, lambda diff: F.try_multiply(diff, diff))
    return F.aggregate(squares, F.lit(0).cast("bigint"), F.try_add)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
