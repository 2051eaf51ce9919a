"""Tests that quirk scenarios reuse intermediate results. All samples are synthetic."""

from __future__ import annotations

from datetime import date

from swimmable import Quirk, Rules
from swimmable.labels import STREAM
from swimmable.operators import as_written
from swimmable.operators.reruns import ScenarioRunner
from swimmable.plans import audit, audit_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import (
    make_daily_measurements,
    make_samples_df,
    make_measurement,
    make_sample_series,
    write_tables,
)
from tests.scale import collect_task_metrics


def test_network_windows_scan_daily_aggregates_three_times(spark):
    overlapping_series = (
        make_sample_series([900.0] * 40, range(40), au=f"W{n}", orw="Y")
        for n in range(50)
    )
    isolated_series = make_sample_series(
        [900.0] * 5, range(5), date(2019, 5, 1), orw="Y"
    )
    rows = [row for series in (*overlapping_series, isolated_series) for row in series]

    def assess() -> None:
        means_df = as_written.compute_geometric_means(
            make_samples_df(spark, rows), Rules()
        )
        assert_rows(means_df.select("n_dense", "n_means"), [(36, 0)] * 50 + [(1, 1)])

    # There is one daily aggregate row per sample, and the samples themselves are scanned twice.
    assert round(collect_task_metrics(spark, assess).rows_read / len(rows)) == 2 + 3


def test_watershed_quirk_does_not_reaggregate_samples(spark):
    runner = ScenarioRunner(
        make_samples_df(spark, make_sample_series([3000.0] * 8, ws_sqmi=5.0)), Rules()
    )
    assert_rows(runner.verdicts(Quirk.NONE).select("assessment"), [("FAIL",)])

    def run_watershed_scenario() -> None:
        assert_rows(
            runner.verdicts(Quirk.WATERSHED).select("assessment"), [("UNASSESSED",)]
        )

    assert collect_task_metrics(spark, run_watershed_scenario).rows_shuffled == 0


def test_attribution_handles_null_keys_duplicate_ids_and_invalid_results(
    spark, tmp_path
):
    results = [3000.0] * 9 + [None, float("nan"), -1.0, 0.0]
    data_dir = write_tables(
        tmp_path,
        sites=[("twice", STREAM), ("twice", STREAM), ("untyped", None), (None, STREAM)],
        station_units=[("twice", None, 5.0, "Y"), ("untyped", "", None, "Y")],
        measurements=[
            *make_daily_measurements(0, "twice", results),
            *make_daily_measurements(100, "twice", results, date(2020, 2, 25)),
            *make_daily_measurements(200, "untyped", results, date(2021, 5, 8)),
            make_measurement(300, "twice", None, 1.0),
            make_measurement(301, None, date(2021, 5, 8), 1.0),
        ],
    )
    changes_df = audit.quirk_attribution(spark, data_dir)
    assert_matches_sql(changes_df, audit_sql.QUIRK_ATTRIBUTION, data_dir)
