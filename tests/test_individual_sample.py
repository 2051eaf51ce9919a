"""Edge-case tests for the individual-sample method, in its standard and as-written variants."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from swimmable import DEFAULT_RULES, Limit, SeasonCalendar
from swimmable.labels import LAKE, OLD_LAKE, STREAM
from swimmable.operators import as_written, individual_sample
from swimmable.operators.samples import prepare_assessable_samples
from tests.compare import assert_rows
from tests.made_up import make_samples_df, make_sample_series

RESULT_COLUMNS = ("au", "season", "n_exceed", "n_sample", "assessment")

# Each case is (samples, expected standard results, expected as-written results or None if equal).
CASES = {
    "a result at the limit is no exceedance, but a quarter above it fails": (
        make_sample_series([411] * 2 + [410] * 6),
        [("A", "PRIMARY", 2, 8, "FAIL")],
        None,
    ),
    "just under a quarter attains": (
        make_sample_series([411] * 2 + [410] * 7),
        [("A", "PRIMARY", 2, 9, "ATTAIN")],
        None,
    ),
    "seven samples are too few": (make_sample_series([9999] * 7), [], None),
    "years are pooled, but not a thin one": (
        make_sample_series([500] * 3 + [10] * 5, start=date(2019, 5, 1))
        + make_sample_series([10] * 8, start=date(2020, 5, 1))
        + make_sample_series([500] * 7, start=date(2021, 5, 1)),
        [("A", "PRIMARY", 3, 16, "ATTAIN")],
        None,
    ),
    "a winter runs across the new year": (
        make_sample_series([2051] * 8, start=date(2020, 12, 1)),
        [("A", "SECONDARY", 8, 8, "FAIL")],
        None,
    ),
    "a watershed is small below ten square miles": (
        make_sample_series([3000] * 8, ws_sqmi=9.9)
        + make_sample_series([500] * 8, au="B", ws_sqmi=10.0)
        + make_sample_series([500] * 8, au="C", ws_sqmi=None),
        [
            ("A", "SECONDARY_WS", 8, 8, "FAIL"),
            *((au, "PRIMARY", 8, 8, "FAIL") for au in "BC"),
        ],
        [
            ("A", "SECONDARY_WS", None, 8, "ATTAIN"),
            *((au, "PRIMARY", 8, 8, "FAIL") for au in "BC"),
        ],
    ),
    "a missing result or limit": (
        make_sample_series([500] * 8 + [None])
        + make_sample_series([500] * 8, au="B", site_type="Spring"),
        [("A", "PRIMARY", 8, 8, "FAIL"), ("B", "PRIMARY", None, 8, "UNASSESSED")],
        [("A", "PRIMARY", None, 9, "ATTAIN"), ("B", "PRIMARY", None, 8, "ATTAIN")],
    ),
    "the leap day": (
        make_sample_series([10] * 8, start=date(2019, 10, 1))
        + make_sample_series([9999], start=date(2020, 2, 29)),
        [("A", "SECONDARY", 1, 9, "ATTAIN")],
        [("A", "SECONDARY", 0, 8, "ATTAIN"), ("A", None, None, 1, "ATTAIN")],
    ),
    "a thin pairing beside a full one": (
        make_sample_series([10] * 8) + make_sample_series([299], site_type=LAKE),
        [("A", "PRIMARY", 0, 8, "ATTAIN")],
        [("A", "PRIMARY", 0, 8, "ATTAIN"), ("A", "PRIMARY", 1, 1, "FAIL")],
    ),
    "the older label for lakes": (
        make_sample_series([299] * 4, site_type=LAKE)
        + make_sample_series([299] * 4, site_type=OLD_LAKE),
        [("A", "PRIMARY", 8, 8, "FAIL")],
        [],
    ),
}


def assess(spark, samples, rules=DEFAULT_RULES):
    return individual_sample.assess(
        prepare_assessable_samples(make_samples_df(spark, samples), rules), rules
    )


@pytest.mark.parametrize("case", CASES)
def test_standard_assessment(spark, case):
    samples, expected, _ = CASES[case]
    assert_rows(assess(spark, samples).select(*RESULT_COLUMNS), expected)


@pytest.mark.parametrize("case", CASES)
def test_as_written_assessment(spark, case):
    samples, expected_standard, expected_as_written = CASES[case]
    rates_df = as_written.compute_exceedance_rates(
        make_samples_df(spark, samples), DEFAULT_RULES
    )
    assert_rows(
        rates_df.select(*RESULT_COLUMNS),
        expected_standard if expected_as_written is None else expected_as_written,
    )


def test_limits_vary_by_site_type_orw_and_season(spark):
    limits = {
        (STREAM, "N"): (410, 2050),
        (STREAM, "Y"): (298, 1490),
        (LAKE, None): (298, 1490),
    }
    samples = [
        sample
        for (site_type, orw), season_limits in limits.items()
        for limit, start in zip(
            season_limits, (date(2021, 5, 1), date(2021, 10, 1)), strict=True
        )
        for sample in make_sample_series(
            [limit] * 7 + [limit + 0.1], start=start, site_type=site_type, orw=orw
        )
    ]
    assert_rows(
        assess(spark, samples).select("n_exceed", "exceed_rate"), [(1, 0.125)] * 6
    )


def test_limits_min_samples_failing_rate_and_seasons_are_configurable(spark):
    rules = replace(
        DEFAULT_RULES,
        sample_limits=(Limit(50, "PRIMARY", "Miller's \\ Pond"),),
        min_season_samples=3,
        failing_rate=1 / 3,
        calendar=SeasonCalendar("03-01", "10-31"),
    )
    samples = make_sample_series(
        [51, 50, 50], start=date(2021, 3, 1), site_type="Miller's \\ Pond"
    )
    assert_rows(
        assess(spark, samples, rules).select(*RESULT_COLUMNS),
        [("A", "PRIMARY", 1, 3, "FAIL")],
    )
