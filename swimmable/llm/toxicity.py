"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import functools
import json
import math
import warnings
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.llm.columns import map_slices, sanitize_utf8, iter_slices
from swimmable.llm.crf import ChainCrf, Examples, tagged_features
from swimmable.llm.fingerprints import order_minhash
from swimmable.llm.lbfgs import minimize
from swimmable.llm.passes import passes_over
from swimmable.llm.toxic_cues import find_cues
from swimmable.llm.words import N_FORMS, TokenizedTexts
from swimmable.operators.skew import task_count
from swimmable.sources.folders import Folder
from swimmable.workspace import materialize

THRESHOLD = 0.5

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MODEL_FILE = "toxicity.json"


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF with a logistic calibration that maps a text's ``evidence`` to its score.

    Spans are half-open (start, end) ranges of zero-based code point offsets.
    """

    crf: ChainCrf
    intercept: float = -math.inf
    slope: float = 0.0

    @classmethod
    def fit_to_spans(cls, train_df: DataFrame, *, l2: float = 0.5) -> ToxicityTagger:
        """Train on a DataFrame of ``text`` and its toxic ``spans``; either may be null.

        Every word that overlaps a span is labelled toxic, as is its text. Rows are deduplicated.
        If there are no toxic words, warn and return a tagger that scores every text 0.
        """
        train_df = train_df.select(
            sanitize_utf8("text").alias("text"), F.col("spans").cast(_SPANS_TYPE)
        )
        train_df = materialize(
            train_df.repartition(task_count(train_df.sparkSession), "text").distinct()
        )
        tagger = cls(_fit_chain(train_df, l2))
        if not len(tagger.crf.features):
            warnings.warn(
                "no toxic word could be learned; every text will score 0", stacklevel=2
            )
            return tagger
        predictions = train_df.select(
            F.round(tagger.tag("text")["evidence"], 2).alias("evidence"),
            F.get("spans", 0).isNotNull().alias("toxic"),
        )
        return cls(
            tagger.crf,
            *_fit_platt_scaling(
                predictions.groupBy("evidence", "toxic").count().collect()
            ),
        )

    @classmethod
    def fit_to_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        docs_per_label: int = 2_000,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityTagger:
        """Train on document-level labels: 1 for toxic and 0 for clean.

        Up to ``docs_per_label`` full documents per label are sampled by id hash, and
        near-duplicates are dropped from the sample. Null ids and other label values are ignored.
        An id with both labels is treated as toxic.
        """
        sample = _sample_per_label(
            docs.select(
                F.col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
            ),
            labels.select(
                F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
            ),
            docs_per_label,
        )
        spans = map_slices(
            "text", functools.partial(_cue_spans, find_cues(sample)), _SPANS_TYPE
        )
        return cls.fit_to_spans(
            sample.withColumn("spans", F.when(F.col("toxic"), spans))
        )

    @classmethod
    def load(cls, folder: Folder) -> ToxicityTagger:
        (features, weights, *crf_params), *calibration = json.loads(
            folder.read_text(_MODEL_FILE)
        )
        return cls(
            ChainCrf(np.array(features, np.int64), np.array(weights), *crf_params),
            *calibration,
        )

    def save(self, folder: Folder) -> None:
        folder.write_text(
            _MODEL_FILE, json.dumps(astuple(self), default=np.ndarray.tolist)
        )

    def tag(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``evidence`` and ``spans`` for each text.

        The evidence is log1p of the sum of squared word marginals, so a long text does not dilute
        an insult and the small marginals of many clean words do not add up to a false positive.
        Spans are runs of words at or above ``THRESHOLD``. Null and wordless texts score lowest.
        Long texts are processed in chunks, with the CRF's odds propagated across chunk boundaries.

        Rows are processed independently: duplicates get the same result, other columns are ignored,
        and empty input produces empty output.
        """
        schema = f"score double, evidence double, spans {_SPANS_TYPE}"
        return map_slices(sanitize_utf8(text), self._tag, schema)

    def keep_clean(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter to rows whose text scores below ``THRESHOLD``, preserving all columns."""
        return docs.filter(self.tag(text_col)["score"] < THRESHOLD)

    def _tag(self, texts: pa.Array) -> pa.Array:
        words, marginals = self.crf.marginals(texts.to_pylist())
        # Round off floating-point noise, which depends on the other texts in the batch.
        evidence = np.log1p(np.bincount(words.text, marginals**2, len(texts))).round(10)
        scores = _logistic(self.intercept + self.slope * evidence)
        spans = _build_spans(words, marginals >= THRESHOLD)
        return pa.StructArray.from_arrays(
            [scores, evidence, spans], ["score", "evidence", "spans"]
        )


def _sample_per_label(texts: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    labels = labels.filter("id IS NOT NULL AND label IN (0, 1)")
    labels = materialize(labels.groupBy("id").agg((F.max("label") == 1).alias("toxic")))
    class_samples = [
        labels.filter(F.col("toxic") == toxic)
        .orderBy(F.xxhash64("id"))
        .limit(per_label)
        .toArrow()
        for toxic in (True, False)
    ]
    sampled_labels = pa.concat_tables(class_samples)
    sampled_labels = sampled_labels.append_column(
        "number", pa.array(np.arange(len(sampled_labels)))
    )
    joined = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(sampled_labels)), "id"
    )
    sample = joined.groupBy("number", "toxic").agg(F.max("text").alias("text"))
    return _drop_near_duplicates(
        sample.repartition(task_count(texts.sparkSession), "number")
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop documents that share a MinHash with an earlier document in the bounded ``sample``.

    Otherwise, every rare word in a heavily duplicated toxic document would be selected as a cue.
    """
    hashes = order_minhash("text", tuple_length=1, n_tuples=4)
    sample = materialize(sample.withColumn("hashes", hashes))
    hashed = sample.select("number", F.explode("hashes").alias("hash"))
    first_docs = hashed.groupBy("hash").agg(F.min("number").alias("first"))
    duplicates = (
        hashed.join(F.broadcast(first_docs), "hash")
        .filter("number > first")
        .select("number")
    )
    return materialize(
        sample.drop("hashes").join(F.broadcast(duplicates), "number", "anti")
    )


def _cue_spans(cues: np.ndarray, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(
        texts.to_pylist(), lambda hashes: np.isin(hashes[:N_FORMS], cues).any(axis=0)
    )
    return _build_spans(words, words.features)


def _build_spans(words: TokenizedTexts, toxic_mask: np.ndarray) -> pa.Array:
    first_indices, last_indices = words.runs(toxic_mask)
    bounds = np.array([words.start[first_indices], words.end[last_indices]], np.int64)
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    return pa.ListArray.from_arrays(words.offsets(first_indices), spans)


def _fit_chain(train_df: DataFrame, l2: float) -> ChainCrf:
    """Fit one CRF on all texts, summing the loss and gradient across the cluster at each step."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            tagged_features(*chunk)
            for batch in batches
            for chunk in _iter_labelled_slices(batch)
        )
        return (pa.record_batch({"feature": features}) for features in arrays)

    features_df = train_df.filter(F.size("spans") > 0).mapInArrow(
        extract_features, "feature bigint"
    )
    features = np.sort(features_df.distinct().toArrow()["feature"].to_numpy())
    if not len(features):
        return ChainCrf(features, np.empty(0), -math.inf, 0.0)

    def build_examples(batch: pa.RecordBatch) -> Iterator[Examples]:
        return (Examples.of(*chunk, features) for chunk in _iter_labelled_slices(batch))

    with passes_over(train_df, build_examples) as passes:
        return ChainCrf.fit(features, passes.total, l2)


def _iter_labelled_slices(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list]]:
    """Yield a batch's texts and spans in slices of bounded byte size."""
    offset = 0
    for texts in iter_slices(batch["text"]):
        yield texts.to_pylist(), batch["spans"].slice(offset, len(texts)).to_pylist()
        offset += len(texts)


def _fit_platt_scaling(histogram: list[tuple[float, bool, int]]) -> list[float]:
    """Fit Platt scaling: a logistic regression with targets smoothed away from 0 and 1."""
    # Add a synthetic clean example with zero evidence to anchor the fit if all inputs are toxic.
    evidence, toxic, counts = np.array(sorted([(0.0, False, 1), *histogram]), float).T
    n_toxic = counts @ toxic
    n_clean = counts @ (1 - toxic)
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.stack([np.ones_like(evidence), evidence])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = params @ inputs
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss, inputs @ (counts * (_logistic(log_odds) - targets))

    return minimize(loss_and_gradient, np.zeros(2)).tolist()


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
