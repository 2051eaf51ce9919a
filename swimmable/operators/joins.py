"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.operators.skew import find_hot_keys, find_hot_keys_from_counts


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe key equality.

    ``how`` is inner, left, full, semi or anti.
    """
    aliases = {key: f"{key}_right" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("semi", "anti"):
        return joined
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within the session's ``autoBroadcastJoinThreshold``.

    Stored tables are measured by their files. An unknown size counts as too large.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    n_facts: str | None = None,
) -> DataFrame:
    """Join a large ``facts`` table to a ``lookup`` with few rows per key, using null-safe equality.

    Broadcasts the lookup if it is small enough, and otherwise falls back to ``salted_join``.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, F.broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how, spread_by=spread_by, n_facts=n_facts)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    n_facts: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their fact rows across several tasks.

    Only the lookup rows of hot keys are replicated. The salt is a hash of the ``spread_by``
    columns, so it is deterministic across task retries; those columns should vary within a key.
    Without them, the salt comes from the input partition id, which also splits up duplicate rows.
    ``how`` is inner, left, semi or anti. If the lookup has one row for every frequent key and a
    column with that key's fact count, pass its name as ``n_facts`` to skip the hot-key probe.
    """
    hot_keys = (
        find_hot_keys_from_counts(lookup, keys, n_facts)
        if n_facts
        else find_hot_keys(facts, keys)
    )
    if not hot_keys:
        return null_safe_join(facts, lookup, keys, how)
    n_salts = F.when(hot_keys.matches, hot_keys.n_salts).otherwise(1)
    salt_source = F.xxhash64(*spread_by) if spread_by else F.spark_partition_id()
    salted_facts = facts.withColumn("salt", F.pmod(salt_source, n_salts).cast("int"))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(salted_facts, replicated_lookup, [*keys, "salt"], how).drop(
        "salt"
    )
