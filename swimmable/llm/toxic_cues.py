"""Derive weak word-level toxicity labels from document-level labels.

The tagger trains on labelled words, but annotators mostly label documents. A cue is a word or
prefix that is significantly overrepresented in toxic documents. Its occurrences in those documents
serve as a proxy for the missing word labels.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from swimmable.llm.columns import map_slices
from swimmable.llm.words import TokenizedTexts

# Minimum ratio of a cue's frequency in toxic text to its frequency in clean text.
MIN_LIFT = 20
# Log-likelihood ratio thresholds for a cue. The first corresponds to p <= 1/20,000.
# The second is higher because occurrences within a document are not independent.
MIN_EVIDENCE_FROM_DOCUMENTS = 10.0
MIN_EVIDENCE_FROM_USES = 20.0


def find_cues(sample: DataFrame) -> np.ndarray:
    """Return the cue hashes for a sample of (``number``, ``text``, ``toxic``) rows.

    The sample must be bounded and free of near-duplicates. Most cues are selected by document
    frequency. For toxic documents not covered by those cues, such as the few in a rare language,
    further cues are selected by term frequency. Only the document lengths and the word forms with
    sufficient lift are collected to the driver.
    """
    sizes = sample.select("number", "toxic", F.length("text")).collect()
    toxic_chars = {doc_id: length for doc_id, toxic, length in sizes if toxic}
    n_clean = len(sizes) - len(toxic_chars)
    clean_chars = sum(n for _, t, n in sizes if not t)
    forms = _frequent_in_toxic(sample, sum(toxic_chars.values()), clean_chars).collect()

    def is_doc_freq_cue(form: Row) -> bool:
        llr = _log_likelihood_ratio(
            len(form.in_toxic), form.clean_docs, len(toxic_chars), n_clean
        )
        return llr >= MIN_EVIDENCE_FROM_DOCUMENTS

    covered_ids = {
        doc_id for form in filter(is_doc_freq_cue, forms) for doc_id in form.in_toxic
    }
    uncovered_chars = sum(
        toxic_chars[doc_id] for doc_id in toxic_chars.keys() - covered_ids
    )

    def is_term_freq_cue(form: Row) -> bool:
        counts = [
            form.in_toxic[doc_id] for doc_id in form.in_toxic.keys() - covered_ids
        ]
        llr = _log_likelihood_ratio(
            sum(counts), form.clean_uses, uncovered_chars, clean_chars
        )
        return len(counts) > 1 and llr >= MIN_EVIDENCE_FROM_USES

    return np.array(
        [f.form for f in forms if is_doc_freq_cue(f) or is_term_freq_cue(f)], np.int64
    )


def _frequent_in_toxic(
    sample: DataFrame, toxic_chars: int, clean_chars: int
) -> DataFrame:
    """Return high-lift word forms with counts per toxic document and totals for clean documents."""
    form_counts = map_slices(
        "text", _count_forms, "array<struct<form: bigint, uses: bigint>>"
    )
    forms = (
        sample.select("number", "toxic", F.inline(form_counts))
        .groupBy("form")
        .agg(
            F.expr(
                "collect_list(struct(number, uses)) FILTER (WHERE toxic) AS in_toxic"
            ),
            F.expr("sum(if(toxic, uses, 0)) AS toxic_uses"),
            F.expr("sum(if(toxic, 0, uses)) AS clean_uses"),
            F.expr("count_if(NOT toxic) AS clean_docs"),
        )
    )
    has_lift = (
        F.col("toxic_uses") * clean_chars
        >= F.col("clean_uses") * toxic_chars * MIN_LIFT
    )
    frequent = forms.filter(
        has_lift & (F.size("in_toxic") > 1) & (F.col("toxic_uses") > 2)
    )
    return frequent.withColumn("in_toxic", F.map_from_entries("in_toxic"))


def _log_likelihood_ratio(
    n_toxic: int, n_clean: int, toxic_total: int, clean_total: int
) -> float:
    """Return the one-sided log-likelihood ratio for a form being more frequent in toxic text."""
    if n_toxic * clean_total <= n_clean * toxic_total:
        return 0.0
    pooled_rate = (n_toxic + n_clean) / (toxic_total + clean_total)
    counts = ((n_toxic, toxic_total), (n_clean, clean_total))
    return sum(
        count * math.log(count / (pooled_rate * total))
        for count, total in counts
        if count
    )


def _count_forms(texts: pa.Array) -> pa.Array:
    """Count the word forms in each text, counting a repeated bigram only once."""
    words = TokenizedTexts.of(texts.to_pylist())
    results = []
    bigrams = words.forms[0] + 3 * np.roll(words.forms[0], 1) * words.follows
    for start, end in itertools.pairwise(words.offsets()):
        _, unique_indices = np.unique(bigrams[start:end], return_index=True)
        form_counts = np.unique(
            words.forms[:, start + unique_indices], return_counts=True
        )
        results.append(pa.StructArray.from_arrays(form_counts, ["form", "uses"]))
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, results)]), pa.concat_arrays(results)
    )
