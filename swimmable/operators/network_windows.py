"""Geometric means under ``Quirk.WINDOW``, where window widths use network-wide sample counts.

A sample is dense if its pairing's window ending at that sample meets the minimum sample count. Its
mean is computed over the pairing's last N rows, where N is the total number of samples in the
window across all pairings that have dense samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimmable.functions.seasons import month_labels
from swimmable.functions.sums import sum_columns
from swimmable.functions.text import pairing_label
from swimmable.labels import PAIRING
from swimmable.operators import geometric_mean, rolling
from swimmable.operators.geometric_mean import (
    DAY_KEY,
    date_ordered_window,
    trailing_days_window,
)
from swimmable.operators.joins import lookup_join, null_safe_join
from swimmable.operators.samples import SAMPLE_COLUMNS
from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.workspace import materialize


def assess(
    samples: DataFrame,
    rules: Rules,
    quirks: Quirk,
    daily_totals: DataFrame | None = None,
) -> DataFrame:
    """Return each pairing's dense sample count, number of means, maximum mean and verdict.

    Pass precomputed ``daily_totals`` to avoid materializing and aggregating the samples.
    """
    term_exprs = geometric_mean.build_log_terms(quirks)
    terms = list(term_exprs)
    results = samples.select(*DAY_KEY, "measurement_id", "result_value")
    if daily_totals is None:
        scoped = _materialize_in_scope_samples(results, quirks)
        daily_totals = _aggregate_daily_totals(scoped, terms)
    else:
        scoped = results.filter(geometric_mean.in_scope(quirks)).withColumns(term_exprs)
    dense_days = _materialize_dense_days(daily_totals, rules)
    days = rolling.with_network_counts(dense_days, rules, reused=True)

    # Rank only pairings with enough samples to fill the window; a large network has few of them.
    fills_window = F.expr("bool_or(n_dense > 0 AND n_so_far >= n_all) AS reaches")
    pairings = materialize(
        days.groupBy(*PAIRING).agg(*sum_columns("n_dense"), fills_window)
    )
    eligible_pairings = materialize(pairings.filter("reaches").select(*PAIRING))
    sequenced = rolling.sequence_samples(
        lookup_join(
            scoped, eligible_pairings, PAIRING, "semi", spread_by=["measurement_id"]
        ),
        null_safe_join(days, eligible_pairings, PAIRING, "semi"),
        terms,
    )
    geomean = geometric_mean.mean(quirks)
    geomean_stats = (
        rolling.sum_trailing_rows(sequenced, "n_all", terms)
        .filter("place_in_day > n_day - n_dense")
        .groupBy(*PAIRING)
        .agg(F.count(geomean).alias("n_means"), F.max(geomean).alias("max_geomean"))
    )
    return null_safe_join(pairings, geomean_stats, PAIRING, "left").select(
        *PAIRING,
        "n_dense",
        F.coalesce("n_means", F.lit(0)).alias("n_means"),
        "max_geomean",
        geometric_mean.verdict("max_geomean", rules, quirks).alias("assessment"),
    )


def build_detail(samples: DataFrame, rules: Rules, quirks: Quirk) -> DataFrame:
    """Return each sample of the dense pairings with its span, plus width and mean if dense."""
    scoped = _materialize_in_scope_samples(samples, quirks)
    days = _materialize_dense_days(
        _aggregate_daily_totals(scoped, list(geometric_mean.build_log_terms(quirks))),
        rules,
    )
    return build_detail_for_days(
        scoped, rolling.with_network_counts(days, rules), rules, quirks
    )


def compute_window_widths(
    daily_totals: DataFrame, network_totals: DataFrame, rules: Rules
) -> DataFrame:
    """Filter ``daily_totals`` to dense pairings and add window widths from ``network_totals``."""
    return rolling.with_network_counts(
        _materialize_dense_days(daily_totals, rules),
        rules,
        _materialize_dense_days(network_totals, rules),
    )


def build_detail_for_days(
    samples: DataFrame, days: DataFrame, rules: Rules, quirks: Quirk
) -> DataFrame:
    """Build detail rows for ``days`` from ``compute_window_widths``, ranking only their samples."""
    term_exprs = geometric_mean.build_log_terms(quirks)
    scoped = samples.filter(geometric_mean.in_scope(quirks)).withColumns(term_exprs)
    terms = list(term_exprs)
    sequenced = rolling.sequence_samples(
        scoped, rolling.with_spans(days, rules), terms, ["ws_sqmi"]
    )
    lag_days = rolling.span_days("place_in_day")
    is_dense = lag_days <= rules.window_days
    detail_columns = {
        **month_labels("collection_date"),
        "season": F.col("season"),
        "pairing": pairing_label(),
        "sample_num": F.col("sample_num"),
        "lag_days": lag_days,
        "width": F.when(is_dense, F.col("n_all")),
        "roll_geo": F.when(is_dense, geometric_mean.mean(quirks)),
    }
    rolling_sums = rolling.sum_trailing_rows(sequenced, "n_all", terms)
    return rolling_sums.withColumns(detail_columns).select(
        *SAMPLE_COLUMNS, *detail_columns
    )


def _materialize_in_scope_samples(samples: DataFrame, quirks: Quirk) -> DataFrame:
    """Materialize the in-scope samples and add their log terms."""
    materialized = materialize(samples.filter(geometric_mean.in_scope(quirks)))
    return materialized.withColumns(geometric_mean.build_log_terms(quirks))


def _aggregate_daily_totals(samples: DataFrame, terms: list[str]) -> DataFrame:
    return samples.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n_day"), *sum_columns(*terms)
    )


def _materialize_dense_days(daily_totals: DataFrame, rules: Rules) -> DataFrame:
    """Materialize the daily totals of pairings that have dense samples.

    ``n_dense`` counts each day's dense samples, which always come last within the day.
    """
    n_window = F.sum("n_day").over(trailing_days_window(rules, ["hash"]))
    n_meeting_minimum = n_window - (rules.min_window_samples - 1)
    counts = {
        "n_dense": F.greatest(F.least("n_day", n_meeting_minimum), F.lit(0)),
        "n_so_far": F.sum("n_day").over(date_ordered_window(["hash"])),
    }
    return materialize(
        daily_totals.withColumn("hash", geometric_mean.pairing_hash())
        .withColumns(counts)
        .withColumn(
            "most_dense", F.max("n_dense").over(Window.partitionBy("hash", *PAIRING))
        )
        .filter("most_dense > 0")
        .drop("hash", "most_dense")
    )
