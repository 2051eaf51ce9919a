"""Seasonal Kendall trends per unit, comparing the same calendar month across years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.operators.joins import lookup_join
from swimmable.operators.skew import find_hot_keys
from swimmable.operators.windows import with_group_totals, with_running_sums
from swimmable.workspace import materialize

MIN_PAIRS = 10

# Pairwise slopes between a calendar month's yearly levels, which must be sorted by year.
_PAIRWISE_SLOPES_EXPR = """
    flatten(transform(levels, (earlier, i) -> transform(
        slice(levels, i + 2, size(levels)),
        later -> (later.level - earlier.level) / (later.year - earlier.year)
    )))
"""


def compute_lower_medians(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the exact ceil(n/2)-th smallest value of ``column`` per group, for any group size.

    Duplicate values are pre-aggregated only for hot keys. Other groups have few duplicates, so
    aggregating them would buffer nearly every row that a task reads.
    """
    # Adding zero normalizes -0.0 to 0.0.
    rows = materialize(rows.select(*keys, (F.col(column) + 0).alias(column)))
    hot_keys = find_hot_keys(rows, keys)
    counts = rows.withColumn("n_equal", F.lit(1))
    if hot_keys:
        hot_counts = (
            rows.filter(hot_keys.matches)
            .groupBy(*keys, column)
            .agg(F.count("*").alias("n_equal"))
        )
        counts = counts.filter(~hot_keys.matches).unionByName(materialize(hot_counts))
    with_totals = with_group_totals(counts, hot_keys, {"n_all": F.sum("n_equal")})
    ranked = with_running_sums(
        with_totals, hot_keys, [F.col(column)], {"n_so_far": F.col("n_equal")}
    )
    medians = ranked.filter(
        "2 * n_so_far >= n_all AND 2 * (n_so_far - n_equal) < n_all"
    )
    return medians.select(*keys, column)


def compute_unit_trends(results: DataFrame, station_units: DataFrame) -> DataFrame:
    """Compute Kendall's S and Sen's slope over each unit's monthly medians.

    Only medians are paired, one per year and month, so the number of slopes is bounded by the
    date range: ten years give at most 540, regardless of how many results the unit has.
    """
    unit_lookup = station_units.select("station_id", "au").dropna().distinct()
    unit_results = lookup_join(
        results, unit_lookup, ["station_id"], spread_by=["measurement_id"]
    ).selectExpr(
        "au",
        "month(date_sampled) AS month",
        "year(date_sampled) AS year",
        "result_value AS level",
    )
    unit_slopes = (
        compute_lower_medians(unit_results, ["au", "month", "year"], "level")
        .repartition("au")
        .groupBy("au", "month")
        .agg(F.expr("sort_array(collect_list(struct(year, level)))").alias("levels"))
        .groupBy("au")
        .agg(
            F.expr(f"sort_array(flatten(collect_list({_PAIRWISE_SLOPES_EXPR})))").alias(
                "slopes"
            )
        )
    )
    return unit_slopes.filter(F.size("slopes") >= MIN_PAIRS).selectExpr(
        "au",
        "bigint(size(slopes)) AS n_pairs",
        "aggregate(slopes, 0L, (total, slope) -> total + bigint(sign(slope))) AS kendall_s",
        "slopes[int((size(slopes) - 1) div 2)] AS sen_slope",
    )
