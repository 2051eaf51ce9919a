"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, and all copies are shuffled together. Sampling
is driven by a hash of the document, so the mix is deterministic across clusters and retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.llm.columns import (
    restore_columns,
    hash_range,
    null_to_empty,
    stash_columns,
)
from swimmable.operators.joins import lookup_join
from swimmable.operators.skew import task_count
from swimmable.workspace import materialize

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Target composition of a mix, measured in bytes of text.

    ``weights`` are relative shares by source; unlisted sources get zero weight. If omitted, a
    source's weight is its size to the power ``smoothing``: 1 preserves the corpus proportions and 0
    weights sources equally. ``epochs`` is the expected size of the mix as a multiple of the corpus.
    """

    weights: Mapping[str | None, float] | None = None
    smoothing: float = 0.5
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.smoothing, self.epochs, *(self.weights or {}).values()]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, smoothing and epochs must be finite and not negative"
            )

    def weight(self, source: Column, size: Column) -> Column:
        if self.weights is None:
            return F.pow(size, self.smoothing)
        cases = [
            F.when(source.eqNullSafe(name), float(w))
            for name, w in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))


def repetition_rates(
    docs: DataFrame,
    mixture: Mixture,
    *,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_docs``, ``size``, ``target_share`` and repetition ``rate`` for each ``source``.

    Null is treated as a regular source. A document's size is its byte length plus one for the end
    of the document, so null and empty texts still count. The shares of missing sources are
    redistributed proportionally.
    """
    source_stats = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.count("*").alias("n_docs"),
        F.sum(F.octet_length(null_to_empty(text_col)) + 1).alias("size"),
    )
    source_stats = materialize(source_stats)
    weight = mixture.weight(F.col("source"), F.col("size"))
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    rate = share * (mixture.epochs * (total_size or 0)) / F.col("size")
    return source_stats.withColumns({"target_share": share, "rate": rate})


def mix_sources(
    docs: DataFrame,
    mixture: Mixture = Mixture(),
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    annotate: bool = True,
) -> DataFrame:
    """Resample documents to the target mixture and return them in a global random order.

    All columns are preserved. ``annotate`` adds ``rate``, ``copy_num`` (1-based) and the
    ``shuffle_key`` by which the result is sorted, replacing any columns with those names. Sampling
    uses a hash of id, source and text, any of which may be null, so identical rows are sampled
    identically. The result is empty if the input is empty or the weights match none of its sources.
    Texts are never truncated, and ties on the shuffle key are broken by the document hash.
    """
    rates = repetition_rates(docs, mixture, source_col=source_col, text_col=text_col)
    doc_hash = F.xxhash64(F.lit(mixture.seed), id_col, source_col, text_col)
    rows = stash_columns(docs, source=F.col(source_col), draw=doc_hash)
    with_rates = lookup_join(rows, rates, ["source"], n_facts="n_docs")
    uniform = F.shiftrightunsigned("draw", 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )
    n_copies = poisson_quantile(uniform, F.col("rate"))
    sampled = with_rates.withColumn(
        "copy_num", F.explode(F.array_remove(F.sequence(F.lit(0), n_copies), 0))
    )

    # The hashes are uniform, so equal-width ranges balance the partitions without sampling bounds.
    n_tasks = task_count(docs.sparkSession)
    copy_hash = F.xxhash64("draw", "copy_num")
    shuffle_key = F.shiftrightunsigned(copy_hash, 1)
    partitioned = sampled.repartitionById(n_tasks, hash_range(copy_hash, n_tasks))
    shuffled = partitioned.sortWithinPartitions(shuffle_key, "draw", "copy_num")
    extra_cols = {
        "rate": F.col("rate"),
        "copy_num": F.col("copy_num"),
        "shuffle_key": shuffle_key,
    }
    return restore_columns(shuffled, docs, **(extra_cols if annotate else {}))


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``.

    Terms are computed in log space because the first ones underflow for a large mean. The sum is
    truncated where the remaining tail is negligible at double precision.
    """
    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 20).cast("int"))

    def make_state(log_pmf: Column, cdf: Column, quantile: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_term"), cdf.alias("below"), quantile.alias("quantile")
        )

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_term"])
        quantile = F.when(cdf <= uniform, count).otherwise(acc["quantile"])
        return make_state(acc["log_term"] + F.log(mean / count), cdf, quantile)

    return F.aggregate(counts, make_state(-mean, F.lit(0.0), F.lit(0)), update_state)[
        "quantile"
    ]
