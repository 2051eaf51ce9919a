"""Descriptive statistics for results and sampling activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimmable.functions.geomean import LOG_TERMS, log_terms, geomean_from_log_terms
from swimmable.functions.results import is_valid
from swimmable.functions.seasons import instance_label
from swimmable.functions.sums import sum_columns
from swimmable.operators import individual_sample
from swimmable.operators.periods import with_instance
from swimmable.rules import Rules

# A percentile's rank error is at most the group's sample count divided by this value.
PERCENTILE_ACCURACY = 1_000

# Distinct counts use 2^16 HyperLogLog registers, for a standard error of about 0.4%.
SKETCH_LOG2_REGISTERS = 16

MIN_REGRESSION_PAIRS = 8
MIN_REGRESSION_SPAN = 0.01


def compute_instance_geomeans(samples: DataFrame, rules: Rules) -> DataFrame:
    """Compute the geometric mean per unit and season instance, ignoring invalid results."""
    valid_result = F.when(is_valid(), F.col("result_value"))
    totals = (
        with_instance(samples, "collection_date", rules)
        .withColumns(log_terms())
        .groupBy("au", "instance")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(valid_result).alias("smallest"),
            F.max(valid_result).alias("largest"),
            *sum_columns(*LOG_TERMS),
        )
    )
    # Clamp to the observed range so that rounding error cannot shift the mean of equal results.
    geomean = F.greatest("smallest", F.least("largest", geomean_from_log_terms()))
    label = instance_label(rules).alias("season_instance")
    return totals.select(
        "au", label, "n_rows", "n_valid", "n_zero", geomean.alias("geomean")
    )


def estimate_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile per unit and season using mergeable sketches."""
    estimates = F.percentile_approx("result_value", [0.5, 0.9], PERCENTILE_ACCURACY)
    return samples.groupBy("au", "season").agg(
        F.count("*").alias("n_sample"),
        estimates[0].alias("p50"),
        estimates[1].alias("p90"),
    )


def estimate_coverage(measurements: DataFrame) -> DataFrame:
    """Estimate distinct stations and visits per year, plus an overall row with a null year."""
    distinct_keys = {
        "n_stations": ["station_id"],
        "n_visits": ["station_id", "date_sampled"],
    }
    yearly = measurements.groupBy(F.year("date_sampled").alias("sample_year")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_LOG2_REGISTERS).alias(name)
            for name, columns in distinct_keys.items()
        ),
    )
    overall = yearly.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in distinct_keys),
    )
    sketches = yearly.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in distinct_keys}
    )


def compute_follow_up_intervals(samples: DataFrame, rules: Rules) -> DataFrame:
    """For each visit with an exceedance, compute days to the next visit and next clean visit."""
    visits = (
        individual_sample.classify(samples, rules)
        .dropna(subset="limit")
        .withColumnsRenamed(
            {"site_id": "station_id", "collection_date": "date_sampled"}
        )
        .groupBy("au", "station_id", "date_sampled")
        .agg(
            F.max("result_value").alias("max_result"),
            (F.max("n_exceed") > 0).alias("high"),
        )
    )
    # In descending date order, the next visit is a running minimum, computed in a single pass.
    later_visits = (
        Window.partitionBy("au", "station_id")
        .orderBy(F.desc("date_sampled"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    visit_date = F.col("date_sampled")
    intervals = {
        "days_to_next": F.datediff(F.min(visit_date).over(later_visits), visit_date),
        "days_to_clean": F.datediff(
            F.min(F.when(~F.col("high"), visit_date)).over(later_visits), visit_date
        ),
    }
    return visits.withColumns(intervals).filter("high").drop("high")


def regress_on_indicators(
    results: DataFrame, analyte: str, indicators: Sequence[str]
) -> DataFrame:
    """Fit a least-squares line of the analyte's daily log level on each indicator's, by station."""
    analyte, indicators = analyte.lower(), [name.lower() for name in indicators]
    log_results = results.selectExpr(
        "station_id",
        "date_sampled",
        "lower(parameter_name) AS name",
        "log10(result_value) AS log",
    ).filter(F.col("name").isin(analyte, *indicators))

    mean_logs = {
        name: F.avg(F.when(F.col("name") == name, F.col("log")))
        for name in (analyte, *indicators)
    }
    readings = [
        F.struct(F.lit(name).alias("indicator"), mean_logs[name].alias("x"))
        for name in indicators
    ]
    pairs = (
        log_results.groupBy("station_id", "date_sampled")
        .agg(mean_logs[analyte].alias("y"), F.array(*readings).alias("readings"))
        .select("station_id", "y", F.inline("readings"))
        .dropna(subset=["x", "y"])
    )
    regressions = pairs.groupBy("station_id", "indicator").agg(
        F.count("*").alias("n_pairs"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))").alias(
            "correlation"
        ),
        F.expr("least(max(x) - min(x), max(y) - min(y))").alias("span"),
    )
    has_enough_data = (F.col("n_pairs") >= MIN_REGRESSION_PAIRS) & (
        F.col("span") > MIN_REGRESSION_SPAN
    )
    return regressions.filter(has_enough_data).drop("span")
