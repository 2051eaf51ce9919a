"""Build a shuffled, tokenized training set from raw documents.

The pipeline filters out toxic documents, removes exact and near duplicates, resamples the sources
to their target weights and tokenizes the result. Each stage is checkpointed to Parquet and read
back by the next, so losing an executor recomputes at most part of one stage.

Every stage processes full texts of any length and treats null text as an empty string. Ids and
sources may be null, and ids need not be unique. Duplicate rows are treated identically by the first
stage and deduplicated by the second. Empty input produces empty output. Extra columns are passed
through regardless of their names, except that the last stage overwrites any that match its output
columns: ``ids``, ``n_tokens`` and ``round_trips``.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.llm import pieces
from swimmable.llm.columns import restore_columns, null_to_empty, stash_columns
from swimmable.llm.exact_dedup import find_exact_duplicates
from swimmable.llm.jobs import fit_toxicity
from swimmable.llm.mixing import Mixture, mix_sources
from swimmable.llm.simhash import find_near_duplicates
from swimmable.llm.survivors import keep_one_per_group
from swimmable.llm.tables import DOCUMENTS, LABELS
from swimmable.llm.vocabulary import read_model
from swimmable.sources.folders import Folder, compute_files_digest
from swimmable.workspace import scratch_folder, scratch_scope

NEAR_DEDUP_PARAMS = {"shingle_words": 3, "radius": 2}
MIXTURE = Mixture(smoothing=0.5, epochs=1.0)

# Marker file in each stage's folder, holding a fingerprint of the stage's inputs and settings.
_ORIGIN = "_origin"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled corpus in ``sf_dir``."""
    return fit_toxicity(spark, sf_dir).keep_clean(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return keep_one_per_group(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near duplicates, keeping the row with the smallest id in each cluster."""
    return keep_one_per_group(docs, find_near_duplicates(docs, **NEAR_DEDUP_PARAMS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, MIXTURE, annotate=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``ids``, ``n_tokens`` and ``round_trips`` (whether decoding is lossless)."""
    encoded_df = stash_columns(
        docs, text=null_to_empty("text"), pieces=pieces.round_trip("text")
    )
    return restore_columns(
        encoded_df,
        docs,
        ids=F.col("pieces.ids"),
        n_tokens=F.size("pieces.ids").cast("bigint"),
        round_trips=F.col("pieces.decoded") == F.col("text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    If ``output_dir`` is set, each stage's output is persisted in a subfolder named after the stage,
    and an interrupted run resumes after the last completed stage. Stages are recomputed if the
    input files, tokenizer or settings have changed.
    """
    folder = Folder(spark, output_dir) if output_dir else scratch_folder(spark)
    docs = DOCUMENTS.read_unchecked(spark, sf_dir)
    resuming = True
    input_hash = compute_files_digest(docs, LABELS.read(spark, sf_dir))
    hasher = hashlib.sha256(
        repr([input_hash, NEAR_DEDUP_PARAMS, MIXTURE]).encode() + read_model()
    )
    for name, stage in STAGES:
        stage_dir = folder / name
        hasher.update(name.encode())
        finished = stage_dir.has("_SUCCESS") and stage_dir.has(_ORIGIN)
        if (
            resuming := resuming
            and finished
            and stage_dir.read_text(_ORIGIN) == hasher.hexdigest()
        ):
            docs = spark.read.parquet(stage_dir.path)
        else:
            with scratch_scope():
                docs = stage_dir.store(stage(spark, docs, sf_dir))
            stage_dir.write_text(_ORIGIN, hasher.hexdigest())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    encoded_df = run(spark, args.data_dir, output_dir=args.output_dir)
    encoded_df.agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
