"""Detect hot keys that cause data skew, such as a high-volume automatic sampler.

Hot key detection only affects how rows are partitioned across tasks. It never changes results.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A key is hot once it is larger than one split, a quarter of an average task. Each split gets
# several salts, because hashing may send multiple salts of a key to the same task.
PIECES_PER_TASK = 4
SALTS_PER_SPLIT = 4
MIN_HOT_ROWS = 5_000
PROBE_FRACTION = 0.02


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys in ``columns``, and the number of salts to split them across."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    n_salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """Whether a row has a hot key; never null."""
        return F.xxhash64(*self.columns).isin(*self.hashes)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks per shuffle for this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def split_count(spark: SparkSession) -> int:
    """Return the number of splits per shuffle for this session."""
    return PIECES_PER_TASK * task_count(spark)


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Estimate the hot keys in ``columns`` from a small random sample of ``rows``."""
    sampled = rows.select(*columns).sample(PROBE_FRACTION, seed=0)
    counts = sampled.groupBy(*columns).agg(
        (F.count("*") / PROBE_FRACTION).alias("estimate")
    )
    return find_hot_keys_from_counts(counts, columns, "estimate")


def find_hot_keys_from_counts(
    counts: DataFrame, columns: Sequence[str], size: str
) -> HotKeys:
    """Find the hot keys in ``columns``, given one row per key with its row count in ``size``.

    At most ``n_splits`` keys can each hold 1/``n_splits`` of all rows, so the result stays small
    regardless of the data volume.
    """
    n_splits = split_count(counts.sparkSession)
    # Keys too small to be hot only matter for the total, so combine them before the shuffle.
    key = F.when(F.col(size) >= MIN_HOT_ROWS, F.xxhash64(*columns)).alias("key")
    sizes = counts.rollup(key).agg(F.sum(size).alias("size"))
    largest = sizes.orderBy(F.desc("size")).take(n_splits + 1)
    total = largest[0].size if largest else 0
    hot_keys = [
        row for row in largest if row.key is not None and row.size * n_splits >= total
    ]
    if not hot_keys:
        return HotKeys(tuple(columns))
    n_salts = SALTS_PER_SPLIT * math.ceil(n_splits * hot_keys[0].size / total)
    log.info("%d hot values of %s will be split", len(hot_keys), ", ".join(columns))
    return HotKeys(tuple(columns), tuple(row.key for row in hot_keys), n_salts)
