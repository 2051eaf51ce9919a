"""The individual-sample method: a pairing fails when too many of its samples exceed the limit.

Only season instances with enough samples are eligible, and these are pooled across years. The
method needs just two counts per instance, so samples are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swimmable.functions.seasons import instance_label, month_labels, watershed_season
from swimmable.functions.sums import sum_columns
from swimmable.functions.text import pairing_label
from swimmable.functions.verdicts import rate_verdict, sample_limit
from swimmable.labels import ATTAIN, PAIRING, SMALL_WATERSHED, UNASSESSED
from swimmable.operators.joins import lookup_join
from swimmable.operators.periods import with_instance
from swimmable.operators.samples import SAMPLE_COLUMNS
from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.workspace import materialize

INSTANCE_KEY = (*PAIRING, "instance")
COUNTS = ("n_sample", "n_exceed")
DETAIL_COLUMNS = (
    *SAMPLE_COLUMNS,
    "season_instance",
    "month_num",
    "month_day",
    "season",
    "pairing",
)


def classify(samples: DataFrame, rules: Rules, quirks: Quirk = Quirk.NONE) -> DataFrame:
    """Add this method's ``season``, ``instance``, ``limit`` and count columns to each sample.

    ``n_sample`` is 1, and ``n_exceed`` is 1 or 0, or null where no limit applies. An existing
    ``instance`` column, assigned from one of several calendars, is preserved.
    """
    if "instance" not in samples.columns:
        samples = with_instance(samples, "collection_date", rules)
    limit = sample_limit(rules)
    if Quirk.WATERSHED in quirks:
        limit = F.when(F.col("season") != SMALL_WATERSHED, limit)
    exceeds_limit = F.col("result_value") > limit
    return samples.withColumn("season", watershed_season(rules)).withColumns(
        {"limit": limit, "n_sample": F.lit(1), "n_exceed": exceeds_limit.cast("int")}
    )


def build_count_aggregates(quirks: Quirk = Quirk.NONE) -> list[Column]:
    """Build the ``COUNTS`` aggregates. Under ``Quirk.MISSING``, nulls propagate to ``n_exceed``."""
    if Quirk.MISSING not in quirks:
        return sum_columns(*COUNTS)
    has_no_nulls = F.count("n_exceed") == F.count("*")
    return [
        *sum_columns("n_sample"),
        F.when(has_no_nulls, F.sum("n_exceed")).alias("n_exceed"),
    ]


def aggregate_counts(
    counts: DataFrame, keys: Sequence[str], quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Sum counts by ``keys``, from classified samples or finer-grained aggregates."""
    return counts.groupBy(*keys).agg(*build_count_aggregates(quirks))


def has_enough_samples(
    rules: Rules, by: Sequence[str] = (), quirks: Quirk = Quirk.NONE
) -> Column:
    """Return whether a row's season instance meets the minimum sample count for pooling."""
    n_sample = F.col("n_sample")
    if Quirk.UNIT_MINIMUM in quirks:
        n_sample = F.max(n_sample).over(Window.partitionBy(*by, "au", "instance"))
    return n_sample >= rules.min_season_samples


def get_eligible_instances(
    counts: DataFrame, rules: Rules, by: Sequence[str] = (), quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Return counts for each pairing's season instances that meet the minimum sample count."""
    instances = aggregate_counts(counts, [*by, *INSTANCE_KEY], quirks)
    flagged = instances.withColumn("pooled", has_enough_samples(rules, by, quirks))
    return flagged.filter("pooled").drop("pooled")


def with_verdict(
    totals: DataFrame, rules: Rules, quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Add ``exceed_rate`` and ``assessment`` to aggregated counts."""
    default_verdict = ATTAIN if Quirk.MISSING in quirks else UNASSESSED
    rates = totals.withColumn("exceed_rate", F.try_divide("n_exceed", "n_sample"))
    return rates.withColumn(
        "assessment", rate_verdict("exceed_rate", rules, default_verdict)
    )


def summarize(
    counts: DataFrame, rules: Rules, by: Sequence[str] = (), quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Return pooled counts, exceedance rate and verdict for each pairing with an eligible instance.

    ``by`` lists additional grouping columns that separate assessments, such as the cycle.
    """
    pooled = aggregate_counts(
        get_eligible_instances(counts, rules, by, quirks), [*by, *PAIRING], quirks
    )
    return with_verdict(pooled, rules, quirks)


def assess(
    samples: DataFrame, rules: Rules, by: Sequence[str] = (), quirks: Quirk = Quirk.NONE
) -> DataFrame:
    """Evaluate assessable samples using only the individual-sample method."""
    return summarize(classify(samples, rules, quirks), rules, by, quirks)


def pooled_samples(
    samples: DataFrame,
    rules: Rules,
    counts: DataFrame | None = None,
    quirks: Quirk = Quirk.NONE,
) -> DataFrame:
    """Return the samples in eligible instances, with their season.

    ``samples`` is scanned twice unless ``counts`` is supplied at instance granularity or finer.
    """
    classified = classify(samples, rules, quirks)
    eligible = get_eligible_instances(
        classified if counts is None else counts, rules, quirks=quirks
    )
    instances = eligible.selectExpr(*INSTANCE_KEY, "n_sample AS size")
    pooled = lookup_join(
        classified, materialize(instances), INSTANCE_KEY, "semi", n_facts="size"
    )
    return pooled.select(*SAMPLE_COLUMNS, "season", "instance")


def detail_labels(rules: Rules) -> dict[str, Column]:
    """Return the human-readable label columns for a pooled sample."""
    return {
        "season_instance": instance_label(rules),
        "pairing": pairing_label(),
        **month_labels("collection_date"),
    }


def build_detail(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return the pooled samples with their labels. Scans ``samples`` twice."""
    return (
        pooled_samples(samples, rules)
        .withColumns(detail_labels(rules))
        .select(*DETAIL_COLUMNS)
    )
