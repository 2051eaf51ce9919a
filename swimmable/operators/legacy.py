"""Parse and reconcile the legacy flat sample table from earlier cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.results import is_analyte, is_finite, nan_to_null
from swimmable.functions.seasons import in_period
from swimmable.functions.text import month_first_date, strip_whitespace
from swimmable.rules import Rules
from swimmable.workspace import materialize

PLACEHOLDER_COLUMNS = ("measurement_id", "usability")


def parse_flat_samples(flat_samples: DataFrame) -> DataFrame:
    """Convert the flat table to the sample schema. Unparseable dates become null; rows are kept."""
    return flat_samples.select(
        "au",
        "site_id",
        month_first_date("date_text").alias("collection_date"),
        strip_whitespace("parameter_name").alias("parameter_name"),
        nan_to_null("result_value"),
        "site_type",
        "orw",
        nan_to_null("ws_sqmi"),
    )


def with_placeholder_columns(samples: DataFrame) -> DataFrame:
    """Add ``PLACEHOLDER_COLUMNS``, which detail listings expect and the flat table lacks.

    The surrogate key sorts samples by value, so listings are deterministic. Its serial number only
    distinguishes duplicate rows, so that any number of them can be distributed across tasks.
    """
    value_cols = (
        "result_value",
        "site_id",
        "site_type",
        "orw",
        "ws_sqmi",
        "parameter_name",
    )
    surrogate_key = F.struct(
        *value_cols, F.monotonically_increasing_id().alias("serial")
    )
    null_string = F.lit(None).cast("string")
    return materialize(
        samples.withColumns({"measurement_id": surrogate_key, "usability": null_string})
    )


def reconcile(
    flat_samples: DataFrame, measurements: DataFrame, rules: Rules
) -> DataFrame:
    """Reconcile each station's legacy rows with its measurements within the period of record.

    Rows are matched one to one, first on date and result, then the remainder on date alone.
    Matches are derived from row counts on each side, so duplicates never cause a fan-out.
    """
    legacy = parse_flat_samples(flat_samples).selectExpr(
        "site_id AS station_id",
        "collection_date AS date_sampled",
        "result_value",
        "true AS legacy",
    )
    current = measurements.filter(is_analyte(rules)).selectExpr(
        "station_id", "date_sampled", "result_value", "false AS legacy"
    )
    is_comparable = (
        F.isnotnull("station_id")
        & is_finite()
        & in_period("date_sampled", rules.period)
    )
    result_counts = (
        legacy.unionByName(current)
        .filter(is_comparable)
        .groupBy("station_id", "date_sampled", "result_value")
        .agg(
            F.count_if("legacy").alias("n_legacy"),
            F.expr("count_if(NOT legacy) AS n_current"),
        )
    )
    n_pairs = F.least("n_legacy", "n_current")
    unmatched_legacy = F.sum(F.col("n_legacy") - n_pairs)
    unmatched_current = F.sum(F.col("n_current") - n_pairs)
    daily_counts = result_counts.groupBy("station_id", "date_sampled").agg(
        F.sum(n_pairs).alias("n_matched"),
        unmatched_legacy.alias("n_legacy"),
        unmatched_current.alias("n_current"),
    )
    return daily_counts.groupBy("station_id").agg(
        F.sum("n_matched").alias("n_matched"),
        F.sum(n_pairs).alias("n_revised"),
        unmatched_legacy.alias("n_legacy_only"),
        unmatched_current.alias("n_current_only"),
    )
