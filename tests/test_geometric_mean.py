"""Edge-case tests for the geometric-mean method, in its standard and as-written variants."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from swimmable import DEFAULT_RULES, Limit
from swimmable.labels import LAKE
from swimmable.operators import as_written, assessment, geometric_mean, rolling
from swimmable.operators.samples import prepare_assessable_samples
from tests.compare import assert_rows
from tests.made_up import make_samples_df, make_sample_series


def make_orw_series(values, days=(0, 7, 14, 21, 30), **overrides):
    return make_sample_series(values, days, **{"orw": "Y", **overrides})


# Each case is (samples, expected standard results, expected as-written results or None if equal).
CASES = {
    "day 30 is inside the window and day 31 is not": (
        make_orw_series([10, 20, 40, 80, 160])
        + make_orw_series([999] * 5, (0, 7, 14, 21, 31), au="B"),
        [("A", 40, "ATTAIN")],
        None,
    ),
    "winter": (
        make_orw_series([700] * 5, start=date(2021, 11, 1)),
        [("A", 700, "FAIL")],
        [],
    ),
    "a lake": (
        make_orw_series([200] * 5, site_type=LAKE, orw="N"),
        [("A", 200, "FAIL")],
        [],
    ),
    "an ordinary stream": (make_orw_series([200] * 5, orw="N"), [], None),
    "two units sampled on the same days": (
        make_orw_series([200] * 5) + make_orw_series([200] * 5, au="B"),
        [("A", 200, "FAIL"), ("B", 200, "FAIL")],
        [],
    ),
    "one zero makes the mean zero": (
        make_orw_series([0] + [9999] * 4),
        [("A", 0, "ATTAIN")],
        None,
    ),
    "a mean at the limit fails": (
        make_orw_series([126] * 5),
        [("A", 126, "FAIL")],
        None,
    ),
    "a window may hold more than five samples": (
        make_orw_series([100] * 5 + [6400], range(0, 30, 5)),
        [("A", 200, "FAIL")],
        None,
    ),
    "two samples on one day": (
        make_orw_series([6400] + [100] * 6, (0, 40, 45, 50, 55, 60, 60)),
        [("A", 100, "ATTAIN")],
        [("A", 200, "FAIL")],
    ),
    "a window stops at the end of the season": (
        make_orw_series([999] * 5, range(0, 25, 5), start=date(2021, 9, 20)),
        [],
        None,
    ),
    "small and large watersheds share their windows": (
        make_orw_series([200] * 3, (0, 1, 2), ws_sqmi=5.0)
        + make_orw_series([200] * 2, (2, 3)),
        [("A", 200, "FAIL")],
        None,
    ),
}

RESULT_COLUMNS = ("au", "max_geomean", "assessment")


def make_assessable_df(spark, samples, rules=DEFAULT_RULES):
    return prepare_assessable_samples(make_samples_df(spark, samples), rules)


@pytest.mark.parametrize("case", CASES)
def test_standard_assessment(spark, case):
    rows, expected, _ = CASES[case]
    samples_df = make_assessable_df(spark, rows)
    assert_rows(
        geometric_mean.assess(samples_df, DEFAULT_RULES).select(*RESULT_COLUMNS),
        expected,
    )
    combined_gm_df = assessment.results(samples_df, DEFAULT_RULES).filter(
        "method = 'GM'"
    )
    assert_rows(combined_gm_df.select(*RESULT_COLUMNS), expected)


@pytest.mark.parametrize("case", [case for case in CASES if CASES[case][2] is not None])
def test_as_written_assessment(spark, case):
    rows, _, expected = CASES[case]
    means_df = as_written.compute_geometric_means(
        make_samples_df(spark, rows), DEFAULT_RULES
    )
    assert_rows(means_df.dropna(subset="assessment").select(*RESULT_COLUMNS), expected)


def test_geomean_at_limit_stays_precise_over_millions_of_rows(spark):
    template_row = make_assessable_df(
        spark, make_orw_series([630], [0], start=date(2021, 11, 1))
    ).first()
    repeated_df = spark.range(0, 3_000_000, numPartitions=1).select(
        *(
            F.lit(value).alias(name)
            for name, value in template_row.asDict().items()
            if value is not None
        )
    )
    result_df = geometric_mean.assess(repeated_df, DEFAULT_RULES).select(
        *RESULT_COLUMNS
    )
    assert_rows(result_df, [("A", 630, "FAIL")], tolerance=1e-14)


def test_failure_episode_ends_at_passing_window_or_long_gap(spark):
    days = [0] * 5 + [30] * 5 + [61] * 5 + [62] + [63] * 5
    samples_df = make_assessable_df(
        spark, make_orw_series([200] * 15 + [0.001] + [1e6] * 5, days)
    )
    episodes_df = geometric_mean.find_failure_episodes(
        geometric_mean.aggregate_daily_totals(samples_df), DEFAULT_RULES
    )
    expected = [
        (date(2021, 5, 1), date(2021, 5, 31), 2),
        (date(2021, 7, 1), date(2021, 7, 1), 1),
        (date(2021, 7, 3), date(2021, 7, 3), 1),
    ]
    assert_rows(episodes_df.select("start_date", "end_date", "n_windows"), expected)


def test_daily_window_can_fail_when_all_sample_date_windows_pass(spark):
    samples_df = make_assessable_df(
        spark, make_orw_series([1] + [200] * 5, [0] + [10] * 5)
    )
    daily_totals_df = geometric_mean.aggregate_daily_totals(samples_df)
    comparison_df = geometric_mean.compare_with_every_window(
        daily_totals_df, DEFAULT_RULES
    )
    assert_rows(
        comparison_df.select(comparison_df.columns[4:]), [(1, "ATTAIN", 31, 10, "FAIL")]
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(("minimum", "window_days"), [(1, 0), (3, 7), (7, 45)])
def test_lag_days_and_rolling_geomean_respect_window_settings(
    spark, minimum, window_days
):
    rules = replace(DEFAULT_RULES, min_window_samples=minimum, window_days=window_days)
    rng = random.Random(minimum)
    days = sorted(rng.choices(range(150), k=30) + [70] * 12)
    values = [rng.uniform(1, 500) for _ in days]

    expected = []
    for i, day in enumerate(days):
        lag_days = day - days[i - minimum + 1] if i >= minimum - 1 else None
        window = [
            v for d, v in zip(days, values, strict=True) if 0 <= day - d <= window_days
        ]
        has_min_samples = lag_days is not None and lag_days <= window_days
        expected.append(
            (
                i + 1,
                lag_days,
                math.prod(window) ** (1 / len(window)) if has_min_samples else None,
            )
        )

    detail_df = rolling.build_detail(
        make_assessable_df(spark, make_orw_series(values, days), rules), rules
    )
    assert_rows(detail_df.select("measurement_id", "lag_days", "roll_geo"), expected)


def test_geomean_limit_is_configurable_per_site_type(spark):
    limits = (Limit(100, "PRIMARY", LAKE), *DEFAULT_RULES.geomean_limits)
    rules = replace(DEFAULT_RULES, geomean_limits=limits)
    rows = make_orw_series([110] * 5) + make_orw_series(
        [110] * 5, au="B", site_type=LAKE
    )
    result_df = geometric_mean.assess(make_assessable_df(spark, rows), rules)
    assert_rows(
        result_df.select(*RESULT_COLUMNS), [("A", 110, "ATTAIN"), ("B", 110, "FAIL")]
    )
