"""Tests that persisted results record their rules and cannot be reused with incompatible ones."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from swimmable import DEFAULT_RULES, Rules, SeasonCalendar, SeasonPeriod
from swimmable.cli import main
from swimmable.labels import PRIMARY, STREAM
from swimmable.plans import cycle, review, seasons
from swimmable.rules import Limit
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder, StaleStateError
from swimmable.sources.rule_files import RULES_FILE
from swimmable.streaming.assessment import LiveRates
from tests.compare import assert_rows
from tests.made_up import make_daily_measurements, write_tables

WINTER = Rules(calendar=SeasonCalendar("11-01", "03-31"))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write input tables with eight January results that fail as PRIMARY and attain as SECONDARY."""
    return write_tables(
        tmp_path_factory.mktemp("january"),
        sites=[("S1", STREAM)],
        station_units=[("S1", "A", 50.0, "N")],
        measurements=make_daily_measurements(
            1, "S1", [500.0] * 8, start=date(2021, 1, 1)
        ),
    )


@given(
    st.text(), st.floats(allow_nan=False), st.none() | st.lists(st.dates(), unique=True)
)
def test_rules_round_trip_through_toml(name, limit, days):
    periods = (
        None if days is None else tuple(SeasonPeriod(name, day, day) for day in days)
    )
    rules = Rules(
        parameter=f'{name}"\\\x7f',
        calendar=replace(WINTER.calendar, periods=periods),
        sample_limits=(Limit(limit, PRIMARY, orw=name), *DEFAULT_RULES.sample_limits),
    )
    assert Rules.from_toml(rules.to_toml()) == rules


def test_review_requires_same_calendar_as_published_cycle(
    spark, data_dir, tmp_path, capsys
):
    cycle.assess_cycle(spark, data_dir, output_dir=str(tmp_path), rules=WINTER)
    command = [
        "review_extract_is",
        data_dir,
        f"--cycle-dir={tmp_path}",
        f"--output-dir={tmp_path}",
    ]
    assert main(command) == 1
    assert "differ in calendar;" in capsys.readouterr().err
    assert main([*command, f"--rules={tmp_path / 'verdicts' / RULES_FILE}"]) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "is_extract")).select("season"),
        [(PRIMARY,)] * 8,
    )


def test_rerun_overwrites_rules_and_review_allows_different_limits(
    spark, data_dir, tmp_path
):
    for rules in (WINTER, Rules(sample_limits=(Limit(1, "SECONDARY"),))):
        cycle.assess_cycle(spark, data_dir, output_dir=str(tmp_path), rules=rules)
    listing_df = review.review_listing(spark, data_dir, cycle_dir=str(tmp_path))
    assert_rows(listing_df.select("season", "assessment"), [("SECONDARY", "FAIL")])


def test_trial_calendar_results_are_reproducible_from_rules_file(
    spark, data_dir, tmp_path
):
    seasons.assess_season_calendars(spark, data_dir, output_dir=str(tmp_path))
    for name, calendar in seasons.build_trial_calendars(spark).items():
        rules = Rules.from_toml((tmp_path / name / "verdicts" / RULES_FILE).read_text())
        assert rules == Rules(calendar=calendar)
        published_df = CycleFiles(Folder(spark, str(tmp_path / name))).read_verdicts(
            rules
        )
        assert (
            cycle.assess_cycle(spark, data_dir, rules=rules).collect()
            == published_df.collect()
        )


def test_backfill_accepts_new_cycles_but_rejects_incompatible_rules(
    spark, data_dir, tmp_path
):
    def backfill(rules: Rules, *years: int):
        options = {"output_dir": str(tmp_path), "rules": rules, "cycle_years": years}
        return cycle.backfill_cycles(spark, data_dir, **options).select(
            "cycle_year", "assessment"
        )

    backfill(WINTER, 2022)
    with pytest.raises(StaleStateError, match="differ in calendar, failing_rate;"):
        backfill(Rules(failing_rate=0.5), 2022, 2024)
    assert_rows(
        backfill(WINTER.for_cycle(2026), 2022, 2024), [(2022, "FAIL"), (2024, "FAIL")]
    )


def test_stream_resumes_only_with_original_rules(spark, data_dir, tmp_path):
    job = LiveRates(Folder(spark, str(tmp_path)), data_dir, WINTER)
    inbox_dir = str(tmp_path / "inbox")
    job.replay(n_batches=1)
    with pytest.raises(StaleStateError, match="differ in calendar;"):
        replace(job, rules=DEFAULT_RULES).catch_up(inbox_dir)
    assert_rows(
        job.catch_up(inbox_dir).select("season", "assessment"), [(PRIMARY, "FAIL")]
    )
