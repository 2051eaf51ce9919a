"""Rolling statistics over each pairing's samples, ordered by date and then by id.

A plain window function would process a whole pairing in one task. Instead, samples are ranked only
within their day, and values for earlier days come from a table of daily aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimmable.functions.geomean import LOG_TERMS, log_terms, geomean_from_log_terms
from swimmable.functions.seasons import month_labels
from swimmable.functions.text import pairing_label
from swimmable.labels import PAIRING
from swimmable.operators.geometric_mean import (
    DAY_KEY,
    date_ordered_window,
    aggregate_daily_totals,
    in_scope,
    pairing_hash,
    get_in_scope_terms,
    trailing_days_window,
    with_windows,
)
from swimmable.operators.joins import null_safe_join
from swimmable.operators.samples import SAMPLE_COLUMNS
from swimmable.operators.skew import find_hot_keys_from_counts
from swimmable.operators.windows import (
    running_sums,
    with_range_partitioned_running_sums,
)
from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.workspace import materialize

STRETCH_ROWS = 4_000

DETAIL_COLUMNS = (
    *SAMPLE_COLUMNS,
    "month_num",
    "month_day",
    "season",
    "pairing",
    "lag_days",
    "roll_geo",
)


def with_prior_day_sums(days: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add ``<term>_before``: the sum of each term over the pairing's earlier days."""
    prior_days = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns(
        {
            f"{term}_before": F.coalesce(F.sum(term).over(prior_days), F.lit(0))
            for term in terms
        }
    )


def with_spans(days: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Add ``spans``: for each position in a day, the days since the sample four rows earlier.

    Four is ``rules.min_window_samples - 1``. Every sampling day has a sample, so looking back four
    sampling days is enough. The last element is 0 and applies to all remaining positions.
    """
    lookback = rules.min_window_samples - 1
    window = date_ordered_window(by)
    offsets = range(1, lookback + 1)
    lag_columns = {
        f"{name}_back{offset}": F.lag(name, offset).over(window)
        for name in ("collection_date", "n_day")
        for offset in offsets
    }

    def build_span_sql(nth_last: int) -> str:
        cases = (
            f"WHEN {' + '.join(f'n_day_back{lag}' for lag in offsets[:offset])} >= {nth_last}"
            f" THEN datediff(collection_date, collection_date_back{offset})"
            for offset in offsets[:nth_last]
        )
        return f"CASE {' '.join(cases)} END"

    spans = ", ".join([*map(build_span_sql, reversed(offsets)), "0"])
    return (
        days.withColumns(lag_columns)
        .withColumn("spans", F.expr(f"array({spans})"))
        .drop(*lag_columns)
    )


def span_days(place_in_day: str) -> Column:
    """Look up ``spans`` by a sample's position in its day; null if too few samples precede it."""
    return F.expr(f"element_at(spans, int(least({place_in_day}, size(spans))))")


def rank_within_days(
    samples: DataFrame,
    days: DataFrame,
    terms: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each sample to its row in ``days`` and add its 1-based rank as ``place_in_day``.

    Also adds ``<term>_in_day``, the running sum of each of ``terms`` within the day. Unmatched
    samples are dropped before ranking. ``days`` must hold each day's sample count in ``n_day``.
    """
    # A single struct key is null-safe and lets the join and the ranking share one shuffle.
    day_key = F.struct(*DAY_KEY)
    samples = samples.withColumn("day", day_key)
    days = materialize(days).withColumn("day", day_key).drop(*DAY_KEY)
    sort_keys = [F.asc_nulls_last(name) for name in ("measurement_id", *tie_break)]
    sums = {
        "place_in_day": F.lit(1),
        **{f"{term}_in_day": F.col(term) for term in terms},
    }

    hot_keys = find_hot_keys_from_counts(days, ["day"], "n_day")
    samples = materialize(samples) if hot_keys else samples
    # A leading hash key lets the join and window sorts skip most struct comparisons.
    hash_column = {"hash": F.xxhash64("day")}
    keys = ["hash", "day"]
    ranked = (
        samples.filter(~hot_keys.matches)
        .withColumns(hash_column)
        .join(days.withColumns(hash_column), keys)
    )
    ranked = ranked.withColumns(running_sums(keys, sort_keys, sums)).drop("hash")
    if hot_keys:
        hot_samples = samples.filter(hot_keys.matches).join(
            F.broadcast(days.filter(hot_keys.matches)), "day"
        )
        ranked = ranked.unionByName(
            with_range_partitioned_running_sums(hot_samples, ["day"], sort_keys, sums)
        )
    return ranked.drop("day")


def sequence_samples(
    samples: DataFrame,
    days: DataFrame,
    terms: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Number each pairing's samples as ``sample_num`` and add running sums of ``terms``.

    ``days`` holds the daily totals of the same terms. The sums are named ``<term>_so_far``.
    """
    days = with_prior_day_sums(days, ["n_day", *terms]).drop(*terms)
    ranked = rank_within_days(samples, days, terms, tie_break)
    return ranked.selectExpr(
        "*",
        "n_day_before + place_in_day AS sample_num",
        *(f"{term}_before + {term}_in_day AS {term}_so_far" for term in terms),
    ).drop(*(f"{term}_{suffix}" for term in terms for suffix in ("before", "in_day")))


def sum_trailing_rows(
    sequenced: DataFrame, width: str, terms: Sequence[str]
) -> DataFrame:
    """Replace each of ``terms`` with its sum over the pairing's last ``width`` samples.

    The sums are null where fewer than ``width`` samples are available. Spark's window frames cannot
    vary in width per row, so this takes the difference of two running sums instead. The cost is
    independent of the width.
    """
    sequenced = materialize(sequenced)
    prefix_sums = sequenced.selectExpr(
        *PAIRING,
        "sample_num AS first_num",
        *(f"{term}_so_far - {term} AS {term}_opening" for term in terms),
    )
    with_frame_start = sequenced.withColumn(
        "first_num", F.expr(f"sample_num - {width} + 1")
    )
    joined = null_safe_join(
        with_frame_start, prefix_sums, [*PAIRING, "first_num"], "left"
    )
    return joined.withColumns(
        {term: F.expr(f"{term}_so_far - {term}_opening") for term in terms}
    )


def with_network_counts(
    days: DataFrame,
    rules: Rules,
    network_days: DataFrame | None = None,
    *,
    reused: bool = False,
) -> DataFrame:
    """Add ``n_all``: the sample count across all pairings in the window ending on each day.

    If ``days`` is a subset, pass the full set as ``network_days``. Set ``reused`` to materialize
    the counts, so that each use of the result scans the days once instead of twice.
    """
    network_days = days if network_days is None else network_days
    daily_totals = network_days.groupBy("collection_date").agg(
        F.sum("n_day").alias("n_day")
    )
    window_ends = F.sequence(
        "collection_date", F.date_add("collection_date", rules.window_days)
    )
    counts = (
        daily_totals.withColumn("collection_date", F.explode(window_ends))
        .groupBy("collection_date")
        .agg(F.sum("n_day").alias("n_all"))
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of samples.
    counts = materialize(counts) if reused else counts
    return days.join(F.broadcast(counts), "collection_date")


def get_dense_days(
    days: DataFrame, rules: Rules, quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Add spans and means to daily totals, keeping pairings with at least one valid window."""
    is_dense = (
        F.max("n_window").over(Window.partitionBy("hash", *PAIRING))
        >= rules.min_window_samples
    )
    days = with_windows(
        days.withColumn("hash", pairing_hash()), rules, ["hash"], quirks
    )
    days = with_spans(days, rules, ["hash"]).withColumn("dense", is_dense)
    return days.filter("dense").select(*DAY_KEY, "n_day", "spans", "geomean")


def get_dense_samples(
    samples: DataFrame, days: DataFrame, rules: Rules, quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Return each sample on the days from ``get_dense_days``, with its span and window mean."""
    lag_days = span_days("place_in_day")
    rolling_geomean = F.when(lag_days <= rules.window_days, F.col("geomean"))
    return rank_within_days(
        samples.filter(in_scope(quirks)), days, tie_break=["ws_sqmi"]
    ).select(
        *SAMPLE_COLUMNS,
        "season",
        lag_days.alias("lag_days"),
        rolling_geomean.alias("roll_geo"),
    )


def detail_labels() -> dict[str, Column]:
    """Return the human-readable label columns for the output of ``get_dense_samples``."""
    return {"pairing": pairing_label(), **month_labels("collection_date")}


def build_detail(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return the output of ``get_dense_samples`` with labels. Scans ``samples`` twice."""
    days = get_dense_days(aggregate_daily_totals(samples), rules)
    return (
        get_dense_samples(samples, days, rules)
        .withColumns(detail_labels())
        .select(*DETAIL_COLUMNS)
    )


def compute_variable_window_means(samples: DataFrame, rules: Rules) -> DataFrame:
    """Compute the geometric mean of the ``width`` rows ending at each sample.

    ``width`` is the pairing's sample count in the trailing date window.
    """
    results = _materialize_in_scope_results(samples)
    days = aggregate_daily_totals(results).withColumn(
        "width", F.sum("n_day").over(trailing_days_window(rules))
    )
    rolling_sums = sum_trailing_rows(
        sequence_samples(get_in_scope_terms(results), days, LOG_TERMS),
        "width",
        LOG_TERMS,
    )
    return _select_sample_statistics(
        rolling_sums, {"width": F.col("width"), "roll_geo": geomean_from_log_terms()}
    )


def compute_fixed_window_means(samples: DataFrame, rules: Rules) -> DataFrame:
    """Compute the geometric mean of each sample and the previous four, if all fit in one window.

    Each pairing is split into overlapping chunks: the last four rows of one also start the next.
    """
    results = _materialize_in_scope_results(samples)
    lookback = rules.min_window_samples - 1
    sequenced = sequence_samples(
        results, aggregate_daily_totals(results).select(*DAY_KEY, "n_day")
    )
    primary_chunk, overlap_chunk = (
        F.expr(f"(sample_num + {offset}) div {STRETCH_ROWS}")
        for offset in (0, lookback)
    )
    chunk_window = Window.partitionBy(*PAIRING, "stretch").orderBy("sample_num")
    trailing_frame = chunk_window.rowsBetween(-lookback, 0)
    rolling_sums = (
        sequenced.withColumn(
            "stretch", F.explode(F.sequence(primary_chunk, overlap_chunk))
        )
        .withColumn("first_date", F.lag("collection_date", lookback).over(chunk_window))
        .withColumns(
            {
                name: F.sum(term).over(trailing_frame)
                for name, term in log_terms().items()
            }
        )
        .filter(F.col("stretch") == primary_chunk)
    )
    lag_days = F.datediff("collection_date", "first_date")
    geomean = F.when(lag_days <= rules.window_days, geomean_from_log_terms())
    return _select_sample_statistics(
        rolling_sums, {"lag_days": lag_days, "last5_geo": geomean}
    )


def count_trailing_samples(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return each pairing's window bounds, with per-pairing and network-wide sample counts."""
    days = materialize(aggregate_daily_totals(samples).select(*DAY_KEY, "n_day"))
    return with_network_counts(days, rules).select(
        *PAIRING,
        F.col("collection_date").alias("window_end"),
        F.date_sub("collection_date", rules.window_days).alias("window_start"),
        F.sum("n_day").over(trailing_days_window(rules)).alias("n_own"),
        "n_all",
    )


def check_data_sufficiency(samples: DataFrame, rules: Rules) -> DataFrame:
    """Check whether each in-scope pairing meets the minimum sample count in at least one window."""
    # The last sample of each day has that day's shortest span.
    pairings = (
        with_spans(aggregate_daily_totals(samples), rules)
        .groupBy(*PAIRING)
        .agg(
            F.sum("n_day").alias("n_sample"),
            F.min(span_days("n_day")).alias("min_span_days"),
        )
    )
    status = (
        F.when(F.col("n_sample") < rules.min_window_samples, "TOO_FEW")
        .when(F.col("min_span_days") > rules.window_days, "TOO_SPARSE")
        .otherwise("DENSE")
    )
    return pairings.withColumn("status", status)


def _materialize_in_scope_results(samples: DataFrame) -> DataFrame:
    """Materialize the keys and results of in-scope samples so the station join runs only once."""
    return materialize(
        samples.filter(in_scope()).select(*DAY_KEY, "measurement_id", "result_value")
    )


def _select_sample_statistics(
    sequenced: DataFrame, statistics: Mapping[str, Column]
) -> DataFrame:
    return sequenced.select(
        *PAIRING,
        "sample_num",
        "measurement_id",
        F.col("collection_date").alias("date_sampled"),
        *(statistic.alias(name) for name, statistic in statistics.items()),
    )
