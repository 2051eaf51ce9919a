"""Tests for review scan counts and extract row numbering across group sizes."""

from __future__ import annotations

from datetime import timedelta

import pytest

from swimmable import Rules
from swimmable.labels import LAKE, STREAM
from swimmable.operators import skew
from swimmable.operators.assessment import sample_sums
from swimmable.operators.review import Evidence
from swimmable.operators.samples import prepare_assessable_samples
from swimmable.plans import cycle, review, review_sql
from tests.compare import assert_matches_sql
from tests.made_up import (
    FIRST_OF_MAY,
    make_daily_measurements,
    make_samples_df,
    make_measurement,
    make_sample_series,
    write_tables,
)
from tests.scale import collect_task_metrics


@pytest.mark.usefixtures("at_scale")
def test_published_cycle_review_scans_measurements_once(spark, tmp_path):
    n_ph_rows = 5_000
    cycle_dir = str(tmp_path / "cycle")
    ph_rows = [
        make_measurement(n, "S", FIRST_OF_MAY, 7.0, parameter_name="pH")
        for n in range(n_ph_rows)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        sites=[("S", STREAM)],
        station_units=[("S", "A", 50.0, "N")],
        measurements=ph_rows + make_daily_measurements(n_ph_rows, "S", [900.0] * 8),
    )
    cycle.assess_cycle_screened(spark, data_dir, output_dir=cycle_dir)

    def run_review() -> None:
        assert (
            review.review_published_cycle(spark, data_dir, cycle_dir=cycle_dir).count()
            == 8
        )

    assert round(collect_task_metrics(spark, run_review).rows_read / n_ph_rows) == 1


def test_small_unit_and_date_groups_are_numbered_without_extra_scans(spark):
    lake_series = (
        make_sample_series([900.0] * 40, range(40), au=f"L{n}", site_type=LAKE)
        for n in range(50)
    )
    rows = [row for series in lake_series for row in series]
    samples_df = prepare_assessable_samples(make_samples_df(spark, rows), Rules())
    evidence = Evidence(samples_df, sample_sums(samples_df, Rules()), Rules()).stored()
    assert (
        round(
            collect_task_metrics(spark, evidence.pooled_extract).rows_read / len(rows)
        )
        == 1
    )
    assert (
        round(
            collect_task_metrics(spark, evidence.window_extract).rows_read / len(rows)
        )
        == 3
    )


@pytest.mark.usefixtures("at_scale")
def test_row_numbering_matches_sql_with_skewed_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 60)
    monkeypatch.setattr(skew, "PIECES_PER_TASK", 2)
    unit_by_station = {f"S{n}": f"L{n}" for n in range(12)} | {"nameless": None}
    measurements = [
        row
        for n, station in enumerate(unit_by_station)
        for row in make_daily_measurements(10 * n, station, [900] * 9)
    ]
    measurements += make_daily_measurements(
        1000, "S5", [400.0] * 200 + [None, float("nan"), -1.0]
    )
    hot_date = FIRST_OF_MAY + timedelta(4)
    measurements += [
        make_measurement(2000 + n, f"S{n % 12}", hot_date, 10.0) for n in range(72)
    ]
    measurements += [
        make_measurement(3000, None, hot_date, 1.0),
        make_measurement(3001, "S1", None, 1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        sites=[(station, LAKE) for station in (*unit_by_station, "S2", None)],
        station_units=[
            (station, unit, 50.0, "N") for station, unit in unit_by_station.items()
        ],
        measurements=measurements,
    )
    extracts_df = review.review_published_cycle(spark, data_dir)
    assert_matches_sql(extracts_df, review_sql.REVIEW_PUBLISHED_CYCLE, data_dir)
