"""Tests for rule defaults, validation and TOML parsing."""

from __future__ import annotations

from datetime import date

import pytest

from swimmable import DEFAULT_RULES, Limit, Period, Rules, SeasonCalendar
from swimmable.operators.calendar import summarize_instance_effort
from tests.compare import assert_rows
from tests.made_up import make_samples_df, make_sample_series


def test_cycle_covers_five_years_from_april():
    assert DEFAULT_RULES.period == Period(date(2018, 4, 1), date(2023, 3, 31))
    assert DEFAULT_RULES.period.n_days == 1826
    assert DEFAULT_RULES.for_cycle(2026).period == Period(
        date(2020, 4, 1), date(2025, 3, 31)
    )


def test_toml_overrides_only_specified_settings():
    rules = Rules.from_toml("""
        cycle_year = 2026
        primary_months = [4, 10]
        sample_limits = [{ value = 235, season = "PRIMARY", orw = "Y" }]
    """)
    limits = (Limit(235, "PRIMARY", orw="Y"),)
    calendar = SeasonCalendar("04-01", "10-31")
    assert rules == Rules(calendar=calendar, sample_limits=limits).for_cycle(2026)
    custom_rules = Rules.from_toml("period = { start = 2020-01-01, end = 2020-12-31 }")
    assert custom_rules == Rules(period=Period(date(2020, 1, 1), date(2020, 12, 31)))


@pytest.mark.parametrize(
    "setting",
    [
        "period = { start = 2021-01-01, end = 2020-12-31 }",
        "primary_months = [10, 13]",
        "calendar = { first_primary_day = '02-30' }",
        "failing_rate = 25",
        "min_window_samples = 0",
        "window_days = -1",
        "sample_limits = []",
        "geomean_limits = [{ value = 126, season = 'PRIMARY' }]",
    ],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Rules.from_toml(setting)


def test_season_instances_are_derived_from_period(spark):
    rules = Rules(period=Period(date(2020, 7, 15), date(2021, 10, 2)))
    instances_df = summarize_instance_effort(
        make_samples_df(spark, make_sample_series([1.0, None])), rules
    )
    expected = [
        ("Primary1", "PRIMARY", date(2020, 7, 15), date(2020, 9, 30), 78, 0, 0),
        ("Secondary1", "SECONDARY", date(2020, 10, 1), date(2021, 4, 30), 212, 0, 0),
        ("Primary2", "PRIMARY", date(2021, 5, 1), date(2021, 9, 30), 153, 2, 1),
        ("Secondary2", "SECONDARY", date(2021, 10, 1), date(2021, 10, 2), 2, 0, 0),
    ]
    assert_rows(instances_df, expected)
