"""Select verdicts and samples for manual review before a cycle is adopted."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swimmable.labels import FAIL
from swimmable.operators import individual_sample, network_windows, rolling, skew
from swimmable.operators.assessment import aggregate_daily_sums, sample_sums
from swimmable.operators.individual_sample import COUNTS, INSTANCE_KEY
from swimmable.operators.joins import null_safe_join
from swimmable.operators.numbering import number_rows
from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.workspace import materialize

_TIE_BREAK_COLUMNS = ("measurement_id", "site_type", "orw", "ws_sqmi")


def build_review_listing(
    verdicts: DataFrame, prior_listings: DataFrame, rules: Rules
) -> DataFrame:
    """Return one row per verdict and review reason: a failure or a previously listed unit."""
    listed_units = prior_listings.select("au", F.lit(True).alias("listed")).distinct()
    reasons = F.array(
        F.when(F.col("assessment") == FAIL, f"{rules.cycle_year} Failure"),
        F.when(F.col("listed"), f"AUs In {rules.previous_cycle_year} List"),
    )
    flagged = null_safe_join(verdicts, listed_units, ["au"], "left")
    return flagged.select(
        *verdicts.columns, F.explode(F.array_compact(reasons)).alias("qc_type")
    )


def get_units_under_review(verdicts: DataFrame, prior_listings: DataFrame) -> DataFrame:
    """Return the units that fail, plus previously listed units that have any verdict."""
    failure_flags = verdicts.select(
        "au", F.col("assessment").eqNullSafe(FAIL).alias("fails")
    )
    listed_units = prior_listings.select("au", F.lit(True).alias("listed"))
    units = failure_flags.unionByName(listed_units, allowMissingColumns=True).groupBy(
        "au"
    )
    needs_review = F.expr("bool_or(fails) OR bool_or(listed) AND count(fails) > 0")
    return units.agg(needs_review.alias("reviewed")).filter("reviewed").select("au")


@dataclass(frozen=True)
class Evidence:
    """Supporting data for a set of units' verdicts, with the rules and quirks that produced them.

    Attributes:
        samples: The units' assessable samples. Each extract scans them once.
        summed: Their ``sample_sums``, used to compute windows and row numbers.
        network_sums: The sums for all units. Required only for ``Quirk.WINDOW`` window widths.
    """

    samples: DataFrame
    summed: DataFrame
    rules: Rules
    quirks: Quirk = Quirk.NONE
    network_sums: DataFrame | None = None

    def __post_init__(self) -> None:
        if Quirk.WINDOW in self.quirks and self.network_sums is None:
            raise ValueError("windows that count the whole network need network_sums")

    def stored(self) -> Evidence:
        """Return a copy with the samples and their sums materialized for reuse across extracts."""
        samples = materialize(self.samples)
        sums = materialize(sample_sums(samples, self.rules, quirks=self.quirks))
        return replace(self, samples=samples, summed=sums)

    def pooled_samples(self) -> DataFrame:
        return individual_sample.pooled_samples(
            self.samples, self.rules, self.summed, self.quirks
        )

    def pooled_extract(self) -> DataFrame:
        """Return the pooled individual samples, numbered in unit and date order.

        Labels are added last to keep them out of the shuffle and sort.
        """
        pooled_sums = materialize(
            _aggregate_pooled_sums(self.summed, self.rules, self.quirks)
        )
        pooled = replace(self, summed=pooled_sums).pooled_samples()
        row_counts = [
            pooled_sums.filter("by_day").selectExpr(
                "au", "collection_date", "n_sample AS n_rows"
            ),
            pooled_sums.filter("NOT by_day").selectExpr("au", "n_sample AS n_rows"),
        ]
        numbered = number_rows(
            pooled, ["au", "collection_date", *_TIE_BREAK_COLUMNS], row_counts
        )
        labelled = numbered.withColumns(individual_sample.detail_labels(self.rules))
        return labelled.select("row_num", *individual_sample.DETAIL_COLUMNS)

    def window_extract(self) -> DataFrame:
        """Return the samples with their window means, numbered in date and unit order."""
        rules, quirks = self.rules, self.quirks
        daily_totals = aggregate_daily_sums(self.summed, quirks)
        sort_keys = ["collection_date", "au", *_TIE_BREAK_COLUMNS, "lag_days"]
        if Quirk.WINDOW in quirks:
            # Each duplicate of a sample ends a different row frame, so their means differ.
            sort_keys.append("roll_geo")
            network_totals = aggregate_daily_sums(self.network_sums, quirks)
            days = materialize(
                network_windows.compute_window_widths(
                    daily_totals, network_totals, rules
                )
            )
            dense_samples = network_windows.build_detail_for_days(
                self.samples, days, rules, quirks
            )
        else:
            days = materialize(rolling.get_dense_days(daily_totals, rules, quirks))
            dense_samples = rolling.get_dense_samples(self.samples, days, rules, quirks)
        numbered = number_rows(dense_samples, sort_keys, _count_samples_by_date(days))
        labelled = numbered.withColumns(rolling.detail_labels())
        return labelled.select("row_num", *rolling.DETAIL_COLUMNS)


def draw_spot_check_sample(samples: DataFrame, size: int) -> DataFrame:
    """Draw a deterministic stratified sample of up to ``size`` measurements per unit and season.

    Rows are ranked by the SHA-256 of their id. Spark limits each task to ``size`` rows per
    stratum before the shuffle, so no single task has to rank all of a large stratum.
    """
    stratum_keys = ["au", "season"]
    population = samples.select(
        *stratum_keys, "measurement_id", "site_id", "collection_date", "result_value"
    ).distinct()
    id_hash = F.sha2(F.col("measurement_id").cast("string"), 256)
    draw_num = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(id_hash, "measurement_id")
    )
    sampled = population.withColumn("draw_num", draw_num).filter(
        F.col("draw_num") <= size
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return null_safe_join(sampled, stratum_sizes, stratum_keys)


def _count_samples_by_date(days: DataFrame) -> list[DataFrame]:
    """Count samples by date, and also by unit for hot dates that may be split across tasks."""
    date_counts = materialize(
        days.groupBy("collection_date").agg(F.sum("n_day").alias("n_rows"))
    )
    hot_keys = skew.find_hot_keys_from_counts(
        date_counts, ["collection_date"], "n_rows"
    )
    unit_counts = days.filter(hot_keys.matches).selectExpr(
        "collection_date", "au", "n_day AS n_rows"
    )
    return [date_counts.filter(~hot_keys.matches), unit_counts]


def _aggregate_pooled_sums(sums: DataFrame, rules: Rules, quirks: Quirk) -> DataFrame:
    """Roll up the sums of each eligible instance onto the row for its last day.

    A unit keeps daily granularity (``by_day``) if all of its rows have a date and it is large
    enough that it may need to be split across tasks.
    """
    instance_window = Window.partitionBy("hash", *INSTANCE_KEY)
    unit_window = Window.partitionBy("hash", "au")
    instance_size = F.sum("n_sample").over(instance_window)
    if Quirk.UNIT_MINIMUM in quirks:
        instance_size = F.max(instance_size).over(
            Window.partitionBy("hash", "au", "instance")
        )
    totals = {f"{name}_total": F.sum(name).over(instance_window) for name in COUNTS}
    last_day = F.max("collection_date").over(instance_window)
    is_large = (
        F.sum("n_sample").over(unit_window) * skew.PIECES_PER_TASK >= skew.MIN_HOT_ROWS
    )
    by_day = F.bool_and(F.isnotnull("collection_date")).over(unit_window) & is_large
    count_exprs = (f"if(by_day, {name}, {name}_total) AS {name}" for name in COUNTS)
    return (
        sums.select(*INSTANCE_KEY, "collection_date", *COUNTS)
        .repartition("au")
        # A numeric hash sorts much faster than strings with a common prefix.
        .withColumn("hash", F.xxhash64("au"))
        .withColumns({"in_instance": instance_size, "last_day": last_day, **totals})
        .filter(F.col("in_instance") >= rules.min_season_samples)
        .withColumn("by_day", by_day)
        .filter("by_day OR collection_date <=> last_day")
        .selectExpr(*INSTANCE_KEY, "collection_date", "by_day", *count_exprs)
    )
