"""Maintain the register of failing units across assessment cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.labels import ATTAIN, FAIL

REGISTER_SCHEMA = "au string, status string, first_listed int, n_fail bigint, n_attain bigint, added_in int"


def initialize_register(prior_listings: DataFrame) -> DataFrame:
    """Build the initial register from manually maintained listings, with one row per unit."""
    units = prior_listings.dropna(subset="au").groupBy("au")
    return units.agg(F.min("first_listed").alias("first_listed")).selectExpr(
        "au",
        "'CARRIED' AS status",
        "first_listed",
        "0L AS n_fail",
        "0L AS n_attain",
        "cast(NULL AS int) AS added_in",
    )


def apply_cycle_to_register(
    register: DataFrame, verdicts: DataFrame, cycle_year: int
) -> DataFrame:
    """Merge a cycle's verdicts into the register.

    Previously listed units are never dropped, because delisting is a manual decision.

    ``added_in`` is the cycle that added a unit to the register. Units added in ``cycle_year``
    are not treated as previously listed, which makes the merge idempotent.
    """
    previously_listed = register.filter(
        ~F.col("added_in").eqNullSafe(cycle_year)
    ).selectExpr("au", "first_listed", "added_in", "true AS listed")
    verdict = F.col("assessment")
    verdict_counts = (
        verdicts.dropna(subset="au")
        .groupBy("au")
        .agg(
            F.count_if(verdict == FAIL).alias("n_fail"),
            F.count_if(verdict == ATTAIN).alias("n_attain"),
        )
    )
    units = previously_listed.join(verdict_counts, "au", "full").fillna(
        0, ["n_fail", "n_attain"]
    )
    is_new = F.isnull("listed")
    has_failure = F.col("n_fail") > 0
    status = (
        F.when(is_new, "NEW")
        .when(has_failure, "RETAINED")
        .when(F.col("n_attain") > 0, "DELIST_CANDIDATE")
        .otherwise("CARRIED")
    )
    return units.filter(has_failure | ~is_new).select(
        "au",
        status.alias("status"),
        F.when(is_new, cycle_year)
        .otherwise(F.col("first_listed"))
        .alias("first_listed"),
        "n_fail",
        "n_attain",
        F.when(is_new, cycle_year).otherwise(F.col("added_in")).alias("added_in"),
    )
