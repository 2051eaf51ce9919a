"""Aggregate pairing verdicts into unit and basin statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.seasons import calendar_season
from swimmable.functions.verdicts import worst_verdict
from swimmable.labels import (
    ATTAIN,
    FAIL,
    GEOMETRIC_MEAN,
    INDIVIDUAL_SAMPLE,
    NONE,
    PAIRING,
    PRIMARY,
    SECONDARY,
)
from swimmable.operators import assessment, individual_sample
from swimmable.rules import Rules

UNKNOWN_BASIN = "unknown"

# Unit IDs have the form WB_<basin>_<reach>. The basin's first two digits are its region code.
_BASIN_PATTERN = r"\AWB_([0-9]{8})_"
_REGION_DIGITS = 2


def get_known_units(station_units: DataFrame) -> DataFrame:
    return station_units.select("au").dropna().distinct()


def unit_status(verdicts: DataFrame, station_units: DataFrame) -> DataFrame:
    """Return each known unit's worst verdict by method and overall, flagging disagreements."""
    verdict = F.col("assessment")
    pairings = verdicts.groupBy(*PAIRING).agg(
        worst_verdict(among=f"method = '{INDIVIDUAL_SAMPLE}'").alias("is_status"),
        worst_verdict(among=f"method = '{GEOMETRIC_MEAN}'").alias("gm_status"),
        worst_verdict().alias("status"),
        (F.bool_or(verdict == FAIL) & F.bool_or(verdict == ATTAIN)).alias("disagree"),
    )
    status_columns = ("is_status", "gm_status", "status")
    failing_seasons = F.collect_set(F.when(F.col("status") == FAIL, F.col("season")))
    units = pairings.groupBy("au").agg(
        *(worst_verdict(name).alias(name) for name in status_columns),
        F.bool_or("disagree").alias("methods_disagree"),
        F.array_join(F.sort_array(failing_seasons), ",").alias("failing_seasons"),
    )
    defaults = {
        **dict.fromkeys(status_columns, NONE),
        "methods_disagree": False,
        "failing_seasons": "",
    }
    return get_known_units(station_units).join(units, "au", "left").fillna(defaults)


def roll_up_by_basin(verdicts: DataFrame, station_units: DataFrame) -> DataFrame:
    """Count failing, attaining and unassessed units by basin, by region and in total."""
    units = (
        station_units.select("au")
        .unionByName(verdicts.select("au", "assessment"), allowMissingColumns=True)
        .dropna(subset="au")
        .groupBy("au")
        .agg(worst_verdict().alias("status"))
    )
    basin = F.regexp_extract("au", _BASIN_PATTERN, 1)
    codes = {"region_code": F.substring(basin, 1, _REGION_DIGITS), "basin_code": basin}
    units_with_codes = units.withColumns(
        {
            name: F.when(basin == "", UNKNOWN_BASIN).otherwise(code)
            for name, code in codes.items()
        }
    )
    # A rollup of empty input has no grand total, so add a placeholder row that affects no count.
    placeholder = verdicts.sparkSession.range(0, 1, numPartitions=1).drop("id")
    status = F.col("status")
    counts = (
        units_with_codes.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*codes)
        .agg(
            F.expr("decode(grouping_id(), 0, 'BASIN', 1, 'REGION', 'ALL')").alias(
                "grain"
            ),
            F.count(status).alias("n_units"),
            F.count_if(status == FAIL).alias("n_fail"),
            F.count_if(status == ATTAIN).alias("n_attain"),
            F.count_if(status == NONE).alias("n_unassessed"),
        )
    )
    return counts.filter("n_units > 0 OR grain = 'ALL'").selectExpr(
        "grain",
        "* EXCEPT (grain)",
        "try_divide(n_fail, n_fail + n_attain) AS fail_share",
    )


def find_data_gaps(
    samples: DataFrame, station_units: DataFrame, rules: Rules
) -> DataFrame:
    """Return each known unit's seasons that have no ATTAIN or FAIL verdict, with the reason."""
    has_rate = individual_sample.has_enough_samples(rules) & F.isnotnull("n_exceed")
    season_stats = (
        assessment.summarize_instances(assessment.sample_sums(samples, rules), rules)
        .groupBy("au", calendar_season().alias("season"))
        .agg(
            F.sum("n_sample").alias("n_sample"),
            F.max("n_sample").alias("best_count"),
            F.bool_or(has_rate | F.isnotnull("max_geomean")).alias("decided"),
        )
    )
    reason = (
        F.when(F.col("n_sample") == 0, "NO_SAMPLES")
        .when(F.col("best_count") < rules.min_season_samples, "TOO_FEW")
        .otherwise("NO_CRITERION")
    )
    return (
        get_known_units(station_units)
        .withColumn("season", F.explode(F.lit([PRIMARY, SECONDARY])))
        .join(season_stats, ["au", "season"], "left")
        .filter("decided IS NOT TRUE")
        .fillna(0)
        .select("au", "season", "n_sample", "best_count", reason.alias("reason"))
    )
