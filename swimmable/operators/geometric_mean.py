"""The geometric-mean method: a lake or outstanding water fails if any window exceeds the limit.

A trailing 30-day window ends on each sampling date. Samples are pre-aggregated to one row per
pairing and day, so a window partition has at most one row per calendar day, however heavily the
water is sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swimmable.functions.geomean import LOG_TERMS, log_terms, geomean_from_log_terms
from swimmable.functions.results import INFINITY
from swimmable.functions.sums import sum_columns
from swimmable.functions.verdicts import mean_verdict, worst_verdict
from swimmable.labels import FAIL, LAKE, OLD_LAKE, OUTSTANDING, PAIRING, SECONDARY
from swimmable.operators.joins import lookup_join
from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.workspace import materialize

DAY_KEY = (*PAIRING, "collection_date")

# Windows whose means match to this many decimal places are treated as tied.
WORST_WINDOW_DECIMALS = 6


def in_scope(quirks: Quirk = Quirk.NONE) -> Column:
    """Return a filter for the waters that this method applies to."""
    lake_label = OLD_LAKE if Quirk.LAKE_LABEL in quirks else LAKE
    return (F.col("site_type") == lake_label) | (F.col("orw") == OUTSTANDING)


def build_log_terms(quirks: Quirk) -> dict[str, Column]:
    """Build the per-sample terms to sum per window. Results with no finite log are only counted."""
    terms = log_terms()
    if Quirk.MISSING in quirks:
        terms["n_invalid"] = 1 - terms["n_valid"]
        terms["n_infinite"] = F.expr(f"if(result_value = {INFINITY}, 1, 0)")
    return terms


def mean(quirks: Quirk, prefix: str = "") -> Column:
    """Compute the geometric mean from summed ``build_log_terms`` columns."""
    if Quirk.MISSING not in quirks:
        return geomean_from_log_terms(prefix)
    is_infinite = F.expr(f"{prefix}n_infinite > 0 AND {prefix}n_zero = 0")
    return F.when(is_infinite, F.expr(INFINITY)).otherwise(
        geomean_from_log_terms(prefix)
    )


def verdict(geomean_col: str, rules: Rules, quirks: Quirk) -> Column:
    """Return the verdict for a mean, or null if a quirk leaves the row's season without a limit."""
    result = mean_verdict(geomean_col, rules)
    return (
        F.when(F.col("season") != SECONDARY, result)
        if Quirk.WINTER in quirks
        else result
    )


def get_in_scope_terms(samples: DataFrame) -> DataFrame:
    """Filter to in-scope samples and add their log terms."""
    return samples.filter(in_scope()).withColumns(log_terms())


def aggregate_daily_totals(samples: DataFrame) -> DataFrame:
    """Sum log terms per in-scope pairing and sampling day, with the sample count in ``n_day``."""
    daily_totals = (
        get_in_scope_terms(samples).groupBy(*DAY_KEY).agg(*sum_columns(*LOG_TERMS))
    )
    return daily_totals.withColumn("n_day", F.col("n_valid"))


def pairing_hash(by: Sequence[str] = ()) -> Column:
    """Return a hash to use as the first window key; labels that share a prefix sort much slower."""
    return F.xxhash64(*by, *PAIRING)


def date_ordered_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a per-pairing window ordered by date. Intended for daily totals, not raw samples."""
    return Window.partitionBy(*by, *PAIRING).orderBy(F.unix_date("collection_date"))


def trailing_days_window(rules: Rules, by: Sequence[str] = ()) -> WindowSpec:
    return date_ordered_window(by).rangeBetween(-rules.window_days, 0)


def with_windows(
    daily_totals: DataFrame,
    rules: Rules,
    by: Sequence[str] = (),
    quirks: Quirk = Quirk.NONE,
    **extra_columns: Column,
) -> DataFrame:
    """Add ``n_window`` and ``geomean`` for the trailing window that ends on each day.

    The mean is null if the window has too few samples to be valid. Any ``extra_columns`` over
    ``date_ordered_window`` are computed in the same pass.
    """
    frame = trailing_days_window(rules, by)
    window_sums = {
        f"window_{term}": F.sum(term).over(frame) for term in build_log_terms(quirks)
    }
    n_window = F.col("window_n_valid")
    if Quirk.MISSING in quirks:
        n_window += F.col("window_n_invalid")
    geomean = F.when(
        n_window >= rules.min_window_samples, mean(quirks, prefix="window_")
    )
    windows = daily_totals.withColumns(window_sums | extra_columns)
    return windows.withColumns({"n_window": n_window, "geomean": geomean}).drop(
        *window_sums
    )


def assess_windows(windows: DataFrame, rules: Rules) -> DataFrame:
    """Filter to valid windows and add their ``assessment``."""
    valid_windows = windows.filter(F.col("n_window") >= rules.min_window_samples)
    return valid_windows.withColumn("assessment", mean_verdict("geomean", rules))


def list_valid_windows(windows: DataFrame, rules: Rules) -> DataFrame:
    """Return the end date, sample count, mean and verdict of each valid window."""
    return assess_windows(windows, rules).selectExpr(
        *PAIRING,
        "collection_date AS window_end",
        "n_window AS n_sample",
        "geomean",
        "assessment",
    )


def assess(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return window counts, maximum mean and verdict for each pairing with a valid window."""
    return (
        assess_windows(with_windows(aggregate_daily_totals(samples), rules), rules)
        .groupBy(*PAIRING)
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if(F.col("assessment") == FAIL).alias("n_failing"),
            F.max("geomean").alias("max_geomean"),
            worst_verdict().alias("assessment"),
        )
    )


def find_failure_episodes(daily_totals: DataFrame, rules: Rules) -> DataFrame:
    """Sessionize failing windows, splitting on a passing window or a gap longer than a window."""
    date_window = date_ordered_window()
    is_failing = F.col("assessment") == FAIL
    gap_days = F.datediff("collection_date", F.lag("collection_date").over(date_window))
    continues_episode = F.lag(is_failing).over(date_window) & (
        gap_days <= rules.window_days
    )
    return (
        assess_windows(with_windows(daily_totals, rules), rules)
        .withColumn("opens", F.when(continues_episode, 0).otherwise(1))
        .withColumn("episode", F.sum("opens").over(date_window))
        .filter(is_failing)
        .groupBy(*PAIRING, "episode")
        .agg(
            F.min("collection_date").alias("start_date"),
            F.max("collection_date").alias("end_date"),
            F.count("*").alias("n_windows"),
            F.max("geomean").alias("peak_geomean"),
        )
        .drop("episode")
    )


def get_worst_window_samples(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return the measurements in each failing pairing's highest-mean window (earliest on ties)."""
    pairing_window = Window.partitionBy(*PAIRING)
    geomean_desc = F.round("geomean", WORST_WINDOW_DECIMALS).desc()
    ranked = assess_windows(
        with_windows(aggregate_daily_totals(samples), rules), rules
    ).withColumns(
        {
            "place": F.row_number().over(
                pairing_window.orderBy(geomean_desc, "collection_date")
            ),
            "fails": F.bool_or(F.col("assessment") == FAIL).over(pairing_window),
            "size": F.sum("n_day").over(pairing_window),
        }
    )
    worst = materialize(
        ranked.filter("place = 1").selectExpr(
            *PAIRING, "collection_date AS window_end", "geomean", "fails", "size"
        )
    )
    matched = lookup_join(
        samples.filter(in_scope()),
        worst,
        PAIRING,
        spread_by=["measurement_id"],
        n_facts="size",
    ).filter("fails")
    measurement_cols = [
        *PAIRING,
        "measurement_id",
        "site_id",
        "collection_date",
        "result_value",
    ]
    return (
        matched.filter(
            F.datediff("window_end", "collection_date").between(0, rules.window_days)
        )
        .groupBy(*measurement_cols, "window_end", "geomean")
        .agg(F.count("*").alias("n_copies"))
        .select(*measurement_cols, "n_copies", "window_end", "geomean")
        .withColumnsRenamed(
            {"site_id": "station_id", "collection_date": "date_sampled"}
        )
    )


def compare_with_every_window(daily_totals: DataFrame, rules: Rules) -> DataFrame:
    """Compare counts and verdicts for windows ending on sampling dates versus on every day.

    A daily window changes only when a sampled day enters or leaves it, so only those change points
    are evaluated, each weighted by the number of days until the next one.
    """
    days_later = F.explode(F.lit([0, rules.window_days + 1]))
    boundary_events = daily_totals.withColumn("days_later", days_later).selectExpr(
        *PAIRING,
        "date_add(collection_date, days_later) AS collection_date",
        *(f"if(days_later = 0, {term}, 0) AS {term}" for term in LOG_TERMS),
    )
    next_change_date = F.lead("collection_date").over(date_ordered_window())
    change_points = boundary_events.groupBy(*DAY_KEY).agg(*sum_columns(*LOG_TERMS))
    intervals = with_windows(change_points, rules).withColumn(
        "n_days", F.datediff(next_change_date, "collection_date")
    )
    failing_days = F.when(F.col("assessment") == FAIL, F.col("n_days")).otherwise(0)
    return (
        assess_windows(intervals, rules)
        .withColumn("sampled", F.col("n_valid") > 0)
        .groupBy(*PAIRING)
        .agg(
            F.count_if("sampled").alias("n_sample_windows"),
            worst_verdict(among="sampled").alias("sample_assessment"),
            F.sum("n_days").alias("n_daily_windows"),
            F.sum(failing_days).alias("n_daily_failing"),
            worst_verdict().alias("daily_assessment"),
        )
    )
