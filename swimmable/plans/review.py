"""Manual review jobs for a cycle: the verdicts to check and their supporting samples.

A unit is under review if it fails, or if it has any verdict and was previously listed. Units are
selected first, so only their stations' measurements go through the detail transformations. An
extract scans the measurements twice: once for the aggregates that determine its units, windows and
row numbers, and once for its rows. A published cycle must be reviewed with its own period, calendar
and minimum counts. Its quirks are applied automatically, so the extracts contain exactly the
samples and means that produced its verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.labels import GEOMETRIC_MEAN, INDIVIDUAL_SAMPLE
from swimmable.operators import review
from swimmable.operators.assessment import results, sample_sums
from swimmable.operators.joins import null_safe_join
from swimmable.operators.samples import (
    get_cycle_samples,
    filter_to_units,
    get_reusable_samples,
    materialize_if_rescanned,
)
from swimmable.plans.cycle import assess_cycle
from swimmable.plans.inputs import (
    FULL_CLEANUP,
    CleanupOptions,
    read_listings,
    read_monitoring,
)
from swimmable.quirks import Quirk
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder
from swimmable.sources.rule_files import CycleFlags
from swimmable.sources.tables import PRIOR_LISTINGS
from swimmable.workspace import materialize, resolve_output_folder


def review_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    clean_up: CleanupOptions = CleanupOptions(),
    quirks: Quirk = Quirk.NONE,
    cycle_dir: str | None = None,
    listings_csv: str | None = None,
) -> DataFrame:
    """List the published verdicts to review: failures, and all verdicts of previously listed units.

    Verdicts are read from ``cycle_dir``, the output of an earlier cycle run. If it is omitted, the
    cycle is run with ``quirks`` and published. ``listings_csv`` overrides the stored listings.
    """
    if not cycle_dir:
        cycle_dir = resolve_output_folder(spark, output_dir, "review").path
        assess_cycle(
            spark,
            data_dir,
            output_dir=cycle_dir,
            rules=rules,
            clean_up=clean_up,
            quirks=quirks,
        )
    verdicts = CycleFiles(Folder(spark, cycle_dir)).read_verdicts(rules)
    listings = read_listings(spark, data_dir, PRIOR_LISTINGS, listings_csv)
    return review.build_review_listing(verdicts, listings, rules)


def review_extract_is(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    clean_up: CleanupOptions = CleanupOptions(),
    quirks: Quirk = Quirk.NONE,
    cycle_dir: str | None = None,
    listings_csv: str | None = None,
    with_csv: bool = False,
) -> DataFrame:
    """Export the pooled samples of the units under review, numbered by unit and date.

    Units are selected from the verdict file in ``cycle_dir``, or from a new assessment if it is
    omitted. Pass the cleanup options that the cycle was run with. ``listings_csv`` overrides the
    stored listings. The extract is written as sorted Parquet, and ``with_csv`` adds a CSV copy.

    ``quirks`` re-enables bugs in the original rules, to reproduce an extract that was issued with
    them. A published cycle is always reviewed with its own quirks.
    """
    evidence = _build_review_evidence(
        spark, data_dir, rules, clean_up, quirks, cycle_dir, listings_csv
    )
    extracts = {INDIVIDUAL_SAMPLE: evidence.pooled_extract()}
    files = CycleFiles(resolve_output_folder(spark, output_dir, "review"))
    return files.write_extracts(extracts, with_csv)[INDIVIDUAL_SAMPLE]


def review_extract_gm(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    clean_up: CleanupOptions = CleanupOptions(),
    quirks: Quirk = Quirk.NONE,
    cycle_dir: str | None = None,
    listings_csv: str | None = None,
    with_csv: bool = False,
) -> DataFrame:
    """Export the samples and window means of the units under review, numbered by date.

    Takes the same options as ``review_extract_is``.
    """
    evidence = _build_review_evidence(
        spark, data_dir, rules, clean_up, quirks, cycle_dir, listings_csv
    )
    extracts = {GEOMETRIC_MEAN: evidence.window_extract()}
    files = CycleFiles(resolve_output_folder(spark, output_dir, "review"))
    return files.write_extracts(extracts, with_csv)[GEOMETRIC_MEAN]


def review_published_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    clean_up: CleanupOptions = FULL_CLEANUP,
    quirks: Quirk = Quirk.NONE,
    cycle_dir: str | None = None,
    listings_csv: str | None = None,
    with_csv: bool = False,
) -> DataFrame:
    """Export both extracts for a published cycle and return their union, tagged by ``method``.

    Units are selected from the verdict file in ``cycle_dir``, even if the data has since changed.
    The job fails if that file is missing or incomplete. Without ``cycle_dir`` the cycle is first
    published to the subfolder ``cycle``. Other options are the same as for ``review_extract_is``.
    """
    folder = resolve_output_folder(spark, output_dir, "review")
    if not cycle_dir:
        cycle_dir = (folder / "cycle").path
        assess_cycle(
            spark,
            data_dir,
            output_dir=cycle_dir,
            rules=rules,
            clean_up=clean_up,
            quirks=quirks,
        )
    evidence = _build_review_evidence(
        spark, data_dir, rules, clean_up, quirks, cycle_dir, listings_csv
    )
    evidence = evidence.stored()
    extracts = {
        INDIVIDUAL_SAMPLE: evidence.pooled_extract(),
        GEOMETRIC_MEAN: evidence.window_extract(),
    }
    pooled, windows = (
        df.select(F.lit(method).alias("method"), "*")
        for method, df in CycleFiles(folder).write_extracts(extracts, with_csv).items()
    )
    return pooled.unionByName(windows, allowMissingColumns=True)


def review_spot_check_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    clean_up: CleanupOptions = CleanupOptions(),
    quirks: Quirk = Quirk.NONE,
    cycle_dir: str | None = None,
    listings_csv: str | None = None,
    size: int = 10,
) -> DataFrame:
    """Draw a deterministic sample of pooled measurements, stratified by reviewed unit and season.

    Units are selected as in ``review_extract_is``.
    """
    evidence = _build_review_evidence(
        spark, data_dir, rules, clean_up, quirks, cycle_dir, listings_csv
    )
    return review.draw_spot_check_sample(evidence.pooled_samples(), size)


def _build_review_evidence(
    spark: SparkSession,
    data_dir: str,
    rules: Rules,
    clean_up: CleanupOptions,
    quirks: Quirk,
    cycle_dir: str | None,
    listings_csv: str | None,
) -> review.Evidence:
    """Build the supporting samples and aggregates for the units under review."""
    monitoring = read_monitoring(spark, data_dir, rules, clean_up)
    listings = read_listings(spark, data_dir, PRIOR_LISTINGS, listings_csv)
    published_cycle = CycleFiles(Folder(spark, cycle_dir)) if cycle_dir else None
    if published_cycle:
        verdicts = published_cycle.read_verdicts(rules)
        quirks = published_cycle.quirks_for_review(CycleFlags(quirks, clean_up.names))
    network_sums = None
    if not published_cycle or Quirk.WINDOW in quirks:
        network_samples = get_cycle_samples(monitoring, rules, quirks)
        network_sums = materialize(sample_sums(network_samples, rules, quirks=quirks))
    if not published_cycle:
        verdicts = results(network_samples, rules, quirks=quirks, summed=network_sums)

    review_tables = filter_to_units(
        monitoring, review.get_units_under_review(verdicts, listings)
    )
    samples = get_reusable_samples(
        materialize_if_rescanned(review_tables, rules), rules, quirks=quirks
    )
    if network_sums is None:
        review_sums = sample_sums(samples, rules, quirks=quirks)
    else:
        review_sums = null_safe_join(
            network_sums, review_tables.station_units.select("au"), ["au"], "semi"
        )
    return review.Evidence(samples, review_sums, rules, quirks, network_sums)
