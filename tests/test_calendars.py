"""Tests for month-day season boundaries and explicitly dated season periods."""

from __future__ import annotations

import itertools
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from swimmable import DEFAULT_RULES, Period, Rules, SeasonCalendar, SeasonPeriod
from swimmable.calendars import CalendarError
from swimmable.cli import main
from swimmable.labels import LAKE, STREAM
from swimmable.operators.calendar import (
    build_calendar,
    explode_by_calendar,
    get_season_periods,
)
from swimmable.plans import cycle, cycle_sql, exceedance, quality, seasons, seasons_sql
from swimmable.sources import season_periods
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder
from swimmable.sources.season_periods import with_season_periods
from swimmable.sources.tables import SchemaError
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import make_daily_measurements, write_tables

HEADER = "season_instance,start_date,end_date\n"

# Early summer has four samples and high summer eight. Four more precede both and four follow.
TWO_PERIODS = Rules.from_toml("""
    [calendar]
    periods = [
        { name = "High summer", start = 2021-07-01, end = 2021-07-31 },
        { name = "Early summer", start = 2021-06-01, end = 2021-06-30 },
    ]
""")
SUMMER_TABLES = {
    "sites": [("S1", STREAM)],
    "station_units": [("S1", "A", 50.0, "N")],
    "measurements": [
        *make_daily_measurements(100, "S1", [900.0] * 4, start=date(2021, 5, 28)),
        *make_daily_measurements(
            200, "S1", [900.0] * 4 + [10.0] * 8, start=date(2021, 6, 27)
        ),
        *make_daily_measurements(300, "S1", [10.0] * 4, start=date(2022, 8, 1)),
    ],
}


@pytest.mark.parametrize(
    ("first", "last"),
    [
        ("05-15", "09-15"),
        ("11-01", "03-31"),
        ("12-31", "02-28"),
        ("10-01", "02-29"),
        ("02-29", "12-31"),
        ("07-04", "07-04"),
    ],
)
def test_season_instance_is_contiguous_date_range(spark, first, last):
    def get_season(day: date) -> str:
        month_day = f"{day:%m-%d}"
        is_primary = (
            first <= month_day <= last
            if first <= last
            else not last < month_day < first
        )
        return "PRIMARY" if is_primary else "SECONDARY"

    rules = Rules(calendar=SeasonCalendar(first, last))
    days = [
        rules.period.start + timedelta(offset) for offset in range(rules.period.n_days)
    ]
    expected = [
        (day, season, f"{season.title()}{index // 2 + 1}")
        for index, (season, season_days) in enumerate(
            itertools.groupby(days, get_season)
        )
        for day in season_days
    ]
    calendar_df = build_calendar(spark, rules).select(
        "calendar_date", "season", "season_instance"
    )
    assert_rows(calendar_df, expected)


def test_winter_season_pools_samples_across_new_year_and_leap_day(spark, tmp_path):
    measurements = [
        *make_daily_measurements(
            100, "S1", [500.0] * 2 + [10.0] * 3, start=date(2019, 12, 29)
        ),
        *make_daily_measurements(200, "S1", [10.0] * 3, start=date(2020, 2, 28)),
        *make_daily_measurements(300, "S2", [500.0] * 9, start=date(2020, 3, 24)),
        *make_daily_measurements(400, "S3", [200.0] * 6, start=date(2019, 10, 31)),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        sites=[("S1", STREAM), ("S2", STREAM), ("S3", LAKE)],
        station_units=[
            ("S1", "A", 50.0, "N"),
            ("S2", "B", 5.0, "N"),
            ("S3", "C", 50.0, "N"),
        ],
        measurements=measurements,
    )

    def assess(first_day: str, last_day: str):
        bounds = {"first_primary_day": first_day, "last_primary_day": last_day}
        df = seasons.assess_season_calendars(
            spark, data_dir, output_dir=str(tmp_path), **bounds
        )
        return df.drop("calendar_name", "site_type", "orw")

    expected = [
        ("A", "PRIMARY", "IS", 8, 2, "FAIL"),
        ("B", "SECONDARY_WS", "IS", 8, 0, "ATTAIN"),
        ("C", "PRIMARY", "GM", 1, 1, "FAIL"),
    ]
    assert_rows(assess("11-01", "03-31"), expected)
    assert_rows(
        assess("11-01", "02-28"),
        [("B", "SECONDARY", "IS", 9, 0, "ATTAIN"), expected[2]],
    )
    files = CycleFiles(Folder(spark, str(tmp_path / "own")))
    assert_rows(files.read_verdicts().select("au"), [("B",), ("C",)])
    assert_rows(
        files.read_rates(), [("B-SECONDARY-River/Stream-N", 9, 0, 0.0, "ATTAIN")]
    )


def test_one_window_per_day_across_watershed_sizes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sites=[("S1", STREAM)],
        station_units=[("S1", "A", 5.0, "Y"), ("S1", "A", 50.0, "Y")],
        measurements=make_daily_measurements(1, "S1", [200.0] * 4),
    )
    result_df = seasons.assess_season_calendars(
        spark, data_dir, last_primary_day="09-15"
    )
    assert_rows(result_df.select("method", "n_judged", "n_over"), [("GM", 2, 2)])


def test_samples_outside_all_periods_share_null_season_instance(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path, **SUMMER_TABLES)
    rules = TWO_PERIODS
    counts_df = exceedance.season_sample_counts(spark, data_dir, rules=rules)
    assert_rows(
        counts_df.select("season_instance", "n_sample", "eligible"),
        [("Early summer", 4, False), ("High summer", 8, True), (None, 8, True)],
    )
    assert "2021-08-01 to 2023-03-31 is in no season period" in caplog.text
    rates_df = exceedance.individual_sample_assessment(spark, data_dir, rules=rules)
    assert_rows(
        rates_df.select("n_sample", "n_exceed", "assessment"), [(16, 4, "FAIL")]
    )
    funnel_df = quality.sample_attrition_funnel(spark, data_dir, rules=rules).drop(
        "n_remaining"
    )
    assert_rows(
        funnel_df.filter("n_measurements > 0"),
        [(7, "THIN_SEASON", 4), (8, "POOLED", 16)],
    )
    periods_df = seasons.season_periods(spark, data_dir, rules=rules).filter(
        "season = 'PRIMARY'"
    )
    assert_rows(
        periods_df.select("season_instance", "n_days", "n_sample"),
        [("Early summer", 30, 4), ("High summer", 31, 8), (None, 5 * 153 - 61, 8)],
    )


def test_periods_use_hash_join_without_extra_shuffle(spark, small_dir, capsys):
    for rules in (DEFAULT_RULES, TWO_PERIODS):
        exceedance.individual_sample_assessment(spark, small_dir, rules=rules).explain()
    _, default_plan, periods_plan = capsys.readouterr().out.split("== Physical Plan ==")
    assert periods_plan.count("Exchange hash") == default_plan.count("Exchange hash")
    assert (
        periods_plan.count("HashJoin") == default_plan.count("HashJoin") + 1
        and "NestedLoop" not in periods_plan
    )


@pytest.mark.parametrize("saved_as", ["csv", "parquet"])
def test_exported_default_periods_reproduce_verdicts(
    spark, awkward_dir, tmp_path, saved_as
):
    main(["season_periods", awkward_dir, "--save", str(tmp_path), "--format", saved_as])
    periods_path = str(tmp_path / "season_periods")
    rules = with_season_periods(spark, DEFAULT_RULES, periods_path)
    assert list(rules.calendar.periods) == get_season_periods(spark, DEFAULT_RULES)
    assert len(rules.calendar.periods) == 11
    if saved_as == "csv":
        verdicts_df = cycle.assess_cycle(spark, awkward_dir, rules=rules)
        assert_matches_sql(verdicts_df, cycle_sql.ASSESS_CYCLE, awkward_dir)
    else:
        result_df = seasons.assess_season_calendars(
            spark, awkward_dir, periods_table=periods_path
        )
        expected_sql = seasons_sql.calendar_results_sql(
            "own", "month_day BETWEEN '05-01' AND '09-30'"
        )
        assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_finds_gaps_before_between_and_after_periods():
    def find_gaps(*bounds: tuple[int, int]) -> list[tuple[int, int]]:
        periods = (
            SeasonPeriod("P", date(2021, 1, a), date(2021, 1, b)) for a, b in bounds
        )
        gaps = SeasonCalendar(periods=tuple(periods)).gaps(
            date(2021, 1, 5), date(2021, 1, 25)
        )
        return [(start.day, end.day) for start, end in gaps]

    assert find_gaps((16, 20), (7, 10), (11, 14)) == [(5, 6), (15, 15), (21, 25)]
    assert find_gaps((1, 2), (4, 26), (30, 31)) == []
    assert find_gaps() == [(5, 25)]


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (
            HEADER + "A,2021-05-01,2021-06-01\nB,2021-06-01,2021-07-01",
            CalendarError,
            "overlap",
        ),
        (
            HEADER + "A,2021-01-01,2021-12-31\nB,2021-06-01,2021-06-02",
            CalendarError,
            "overlap",
        ),
        (HEADER + "A,2021-05-01,1921-09-30", CalendarError, "not after its end"),
        (HEADER + "A,2021-05-01,soon", CalendarError, "needs a name"),
        (
            "season_instance,start_date\nA,2021-05-01",
            SchemaError,
            "end_date is missing",
        ),
    ],
)
def test_rejects_invalid_periods_table(spark, tmp_path, text, error, message):
    (tmp_path / "periods.csv").write_text(text)
    with pytest.raises(error, match=message):
        with_season_periods(spark, DEFAULT_RULES, str(tmp_path / "periods.csv"))


def test_cli_accepts_primary_days_and_season_periods(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "in", **SUMMER_TABLES)
    periods_path = tmp_path / "periods.csv"
    periods_path.write_text(
        HEADER + "All of it,2021/1/1,9999-12-31\n" * 2 + "Old,1990-01-01,1990-02-01"
    )
    options = [
        "--primary-days",
        "06-01",
        "08-02",
        "--season-periods",
        str(periods_path),
    ]
    assert (
        main(["assess_cycle", data_dir, "--output-dir", str(tmp_path), *options]) == 0
    )
    rates_df = CycleFiles(Folder(spark, str(tmp_path))).read_rates()
    assert_rows(rates_df.select("n_sample", "n_exceed"), [(14, 4)])
    periods_path.write_text(HEADER + "A,2021-05-01,2021-06-01\nB,2021-05-01,2021-06-01")
    assert main(["assess_cycle", data_dir, *options]) == 1
    assert "overlap" in capsys.readouterr().err


def test_periods_outside_period_of_record_yield_null_season_instance(spark):
    rules = replace(TWO_PERIODS, period=Period(date(2019, 4, 30), date(2019, 5, 1)))
    calendar_df = build_calendar(spark, rules).select("season", "season_instance")
    assert_rows(calendar_df, [("SECONDARY", None), ("PRIMARY", None)])


def test_explicit_periods_apply_to_every_backfill_cycle(spark, tmp_path):
    # Each year has eight low results inside an explicit period and four high ones outside it.
    measurements = [
        row
        for year in (2010, 2030)
        for row in make_daily_measurements(
            year, "S1", [10.0] * 8 + [900.0] * 4, start=date(year, 6, 1)
        )
    ]
    data_dir = write_tables(
        tmp_path / "in", **SUMMER_TABLES | {"measurements": measurements}
    )
    periods_path = tmp_path / "periods.csv"
    periods_path.write_text(
        HEADER + "Past,2010-06-01,2010-06-08\nFuture,2030-06-01,2030-06-08"
    )
    options = ["--season-periods", str(periods_path), "--cycle-years", "2012", "2032"]
    assert (
        main(["backfill_cycles", data_dir, "--output-dir", str(tmp_path), *options])
        == 0
    )
    cycles_df = spark.read.parquet(str(tmp_path / "cycles"))
    assert_rows(
        cycles_df.select("cycle_year", "assessment"),
        [(2012, "ATTAIN"), (2032, "ATTAIN")],
    )


def test_oversized_periods_table_raises_instead_of_truncating(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(season_periods, "MAX_PERIODS", 1)
    periods_path = tmp_path / "periods.csv"
    periods_path.write_text(HEADER + "A,2021-05-01,2021-05-31\nB,2021-06-01,2021-06-30")
    with pytest.raises(CalendarError, match="more than 1 periods"):
        with_season_periods(spark, DEFAULT_RULES, str(periods_path))


def test_explode_by_calendar_keeps_partition_size_bounded(spark):
    samples_df = spark.range(0, 1_500_000, numPartitions=1).selectExpr(
        "string(if(id % 2 = 0, 0, id % 5000)) AS au",
        "date_add(DATE '2019-01-01', int(id % 999)) AS collection_date",
    )
    calendars = {str(day): SeasonCalendar(f"05-0{day}", "09-30") for day in range(1, 7)}
    exploded_df = explode_by_calendar(samples_df, DEFAULT_RULES, calendars)
    partition_sizes = [
        size
        for _, size in exploded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000_000
    assert max(partition_sizes) < 1_500_000
