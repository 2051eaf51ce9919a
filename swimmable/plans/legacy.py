"""Jobs for an earlier cycle's flat sample table, which has no primary key or station tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from swimmable.labels import GEOMETRIC_MEAN, INDIVIDUAL_SAMPLE
from swimmable.operators import assessment, legacy, review
from swimmable.operators.joins import lookup_join
from swimmable.operators.samples import prepare_assessable_samples
from swimmable.operators.screening import exclude_units
from swimmable.plans.inputs import read_failed_units, read_listings
from swimmable.quirks import Quirk
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder
from swimmable.sources.rule_files import CycleFlags
from swimmable.sources.tables import (
    LEGACY_LISTINGS,
    MEASUREMENTS,
    conform_legacy_samples,
    read_legacy_samples,
)
from swimmable.workspace import materialize, resolve_output_folder


def clean_legacy_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    flat_table: str | None = None,
    failures_csv: str | None = None,
) -> DataFrame:
    """Parse the flat table into typed samples, excluding the units that failed QC.

    ``flat_table`` (Parquet) and ``failures_csv`` override the tables in ``data_dir``.
    """
    if flat_table:
        raw_samples = conform_legacy_samples(spark.read.parquet(flat_table))
    else:
        raw_samples = read_legacy_samples(spark, data_dir)
    failed_units = read_failed_units(spark, data_dir, rules, failures_csv)
    return legacy.parse_flat_samples(exclude_units(raw_samples, failed_units))


def assess_legacy_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    flat_table: str | None = None,
    failures_csv: str | None = None,
    quirks: Quirk = Quirk.NONE,
) -> DataFrame:
    """Assess the cleaned flat table with both methods and write the verdict and rate files.

    All dated samples are included. Those outside the period of record are grouped into one extra
    season instance per pairing. The inputs are the same as for ``clean_legacy_samples``.

    ``quirks`` reproduces selected bugs in the original rules, to audit the verdicts issued from
    this table. It has no primary key, so ``Quirk.WINDOW`` sorts each day by ascending result.
    """
    cleaned_samples = clean_legacy_samples(
        spark, data_dir, rules=rules, flat_table=flat_table, failures_csv=failures_csv
    )
    results = _assess_samples(
        prepare_assessable_samples(cleaned_samples, rules, quirks), rules, quirks
    )
    files = CycleFiles(resolve_output_folder(spark, output_dir, "legacy-cycle"))
    return files.publish(results, rules, CycleFlags(quirks))


def legacy_review_extract_is(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    flat_table: str | None = None,
    failures_csv: str | None = None,
    quirks: Quirk = Quirk.NONE,
    cycle_dir: str | None = None,
    listings_csv: str | None = None,
    with_csv: bool = False,
) -> DataFrame:
    """Export the flat table's pooled samples for its failing or previously listed units.

    Reads the same inputs as ``clean_legacy_samples``, plus that cycle's prior listings or
    ``listings_csv``. Verdicts are read from ``cycle_dir`` if set, and recomputed otherwise.
    See ``assess_legacy_cycle`` for ``quirks``; a published cycle uses its recorded quirks.
    """
    cleaned_samples = clean_legacy_samples(
        spark, data_dir, rules=rules, flat_table=flat_table, failures_csv=failures_csv
    )
    evidence = _build_review_evidence(
        cleaned_samples, data_dir, rules, quirks, cycle_dir, listings_csv
    )
    extracts = {
        INDIVIDUAL_SAMPLE: evidence.pooled_extract().drop(*legacy.PLACEHOLDER_COLUMNS)
    }
    files = CycleFiles(resolve_output_folder(spark, output_dir, "legacy-review"))
    return files.write_extracts(extracts, with_csv)[INDIVIDUAL_SAMPLE]


def legacy_review_extract_gm(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    flat_table: str | None = None,
    failures_csv: str | None = None,
    quirks: Quirk = Quirk.NONE,
    cycle_dir: str | None = None,
    listings_csv: str | None = None,
    with_csv: bool = False,
) -> DataFrame:
    """Export the flat table's samples and rolling geometric means for its failing or listed units.

    Takes the same parameters as ``legacy_review_extract_is``.
    """
    cleaned_samples = clean_legacy_samples(
        spark, data_dir, rules=rules, flat_table=flat_table, failures_csv=failures_csv
    )
    evidence = _build_review_evidence(
        cleaned_samples, data_dir, rules, quirks, cycle_dir, listings_csv
    )
    extracts = {
        GEOMETRIC_MEAN: evidence.window_extract().drop(*legacy.PLACEHOLDER_COLUMNS)
    }
    files = CycleFiles(resolve_output_folder(spark, output_dir, "legacy-review"))
    return files.write_extracts(extracts, with_csv)[GEOMETRIC_MEAN]


def reconcile_legacy_samples(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the previous cycle's samples against the current measurements, by station."""
    return legacy.reconcile(
        read_legacy_samples(spark, data_dir),
        MEASUREMENTS.read(spark, data_dir),
        rules.for_cycle(rules.previous_cycle_year),
    )


def _assess_samples(samples: DataFrame, rules: Rules, quirks: Quirk) -> DataFrame:
    prepared_samples = (
        legacy.with_placeholder_columns(samples) if Quirk.WINDOW in quirks else samples
    )
    return assessment.results(prepared_samples, rules, quirks=quirks)


def _build_review_evidence(
    cleaned_samples: DataFrame,
    data_dir: str,
    rules: Rules,
    quirks: Quirk,
    cycle_dir: str | None,
    listings_csv: str | None,
) -> review.Evidence:
    spark = cleaned_samples.sparkSession
    published_cycle = CycleFiles(Folder(spark, cycle_dir)) if cycle_dir else None
    quirks = (
        published_cycle.quirks_for_review(CycleFlags(quirks))
        if published_cycle
        else quirks
    )
    samples = prepare_assessable_samples(cleaned_samples, rules, quirks)
    verdicts = (
        published_cycle.read_verdicts(rules)
        if published_cycle
        else _assess_samples(samples, rules, quirks)
    )
    listings = read_listings(spark, data_dir, LEGACY_LISTINGS, listings_csv)
    review_units = materialize(review.get_units_under_review(verdicts, listings))
    review_samples = legacy.with_placeholder_columns(
        lookup_join(samples, review_units, ["au"], "semi")
    )
    compute_sums = functools.partial(assessment.sample_sums, rules=rules, quirks=quirks)
    return review.Evidence(
        review_samples,
        compute_sums(review_samples),
        rules,
        quirks,
        compute_sums(samples),
    )
