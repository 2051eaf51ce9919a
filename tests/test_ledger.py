"""Compare out-of-order corrections with a full recompute, and check per-batch I/O."""

from __future__ import annotations

from datetime import date

import pytest

from swimmable import Rules
from swimmable.labels import LAKE, STREAM
from swimmable.plans import deliveries, deliveries_sql
from swimmable.plans.corrections import Ledger, VerdictHistory
from swimmable.sources import key_ranges
from swimmable.sources.folders import Folder, StaleStateError
from swimmable.sources.tables import LAB_DELIVERIES, MonitoringTables
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import (
    FIRST_OF_MAY,
    make_daily_measurements,
    make_delivery,
    make_measurement,
    write_tables,
)
from tests.scale import collect_task_metrics

APRIL, MAY = date(2024, 4, 1), date(2024, 5, 1)
MAY_OFFSET_HOURS = 24 * 35

# Unit A attains with one exceedance in eight samples. Lake L has one window, with a mean of 100.
NETWORK_TABLES = {
    "sites": [("SA", STREAM), ("SL", LAKE), ("lone", STREAM)],
    "station_units": [("SA", "A", 50.0, "N"), ("SL", "L", 50.0, "N")],
    "measurements": [
        *make_daily_measurements(100, "SA", [500.0] + [10.0] * 7),
        *make_daily_measurements(200, "SL", [100.0] * 5),
    ],
}


def test_incremental_history_with_late_deliveries_matches_full_recompute(
    spark, tmp_path
):
    batches = [
        # April: L gets a high result. May: another L result is deleted and an A result is updated.
        [
            make_delivery(1, 200, station_id="SL", result_text="900"),
            make_delivery(2, 204, MAY_OFFSET_HOURS, change_kind="DELETE"),
            make_delivery(3, 101, MAY_OFFSET_HOURS, station_id="SA", result_text="20"),
        ],
        # Late-arriving April data: that A result was high, and L's high result was corrected.
        [
            make_delivery(4, 101, station_id="SA", result_text="900"),
            make_delivery(5, 200, hour=9, station_id="SL", result_text="100"),
            make_delivery(6, 300, station_id="lone"),
        ],
    ]
    expected = [
        [
            ("A", 1, "ATTAIN", None, None),
            ("L", 1, "ATTAIN", None, APRIL),
            ("L", 2, "FAIL", APRIL, MAY),
        ],
        [
            ("A", 1, "ATTAIN", None, APRIL),
            ("A", 2, "FAIL", APRIL, MAY),
            ("A", 3, "ATTAIN", MAY, None),
            ("L", 1, "ATTAIN", None, MAY),
        ],
    ]
    for i, batch in enumerate(batches):
        data_dir = write_tables(
            tmp_path / f"in{i}", **NETWORK_TABLES, lab_deliveries=batch
        )
        history_df = deliveries.verdict_history(
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert_rows(
            history_df.drop("season", "site_type", "orw", "method"), expected[i]
        )
    full_data_dir = write_tables(
        tmp_path / "all", **NETWORK_TABLES, lab_deliveries=sum(batches, [])
    )
    assert_matches_sql(history_df, deliveries_sql.VERDICT_HISTORY, full_data_dir)


def test_batch_rows_read_do_not_grow_with_unaffected_units(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_FILE", 250)
    delivery_rows = [make_delivery(1, 101, station_id="SA", result_text="900")]
    delivery_rows.append(make_delivery(2, 204, change_kind="DELETE"))

    def measure_rows_read(n_extra_units: int) -> int:
        extra_units = [f"X{i:05}" for i in range(n_extra_units)]
        base_dir = tmp_path / str(n_extra_units)
        extra_rows = [
            row
            for n, name in enumerate(extra_units)
            for row in make_daily_measurements(1000 + 2 * n, name, [1, 2])
        ]
        tables = {
            "sites": NETWORK_TABLES["sites"] + [(name, LAKE) for name in extra_units],
            "station_units": NETWORK_TABLES["station_units"]
            + [(name, name, 1.0, "N") for name in extra_units],
            "measurements": NETWORK_TABLES["measurements"] + extra_rows,
        }
        data_dir = write_tables(base_dir, **tables, lab_deliveries=delivery_rows)
        monitoring = MonitoringTables.read(spark, data_dir)
        VerdictHistory(Folder(spark, str(base_dir)), monitoring, Rules())

        def apply_batch() -> None:
            history = VerdictHistory(Folder(spark, str(base_dir)), monitoring, Rules())
            history.apply(LAB_DELIVERIES.read(spark, data_dir), APRIL)
            assert history.read().count() == 3

        return collect_task_metrics(spark, apply_batch).rows_read

    assert measure_rows_read(300) == measure_rows_read(3_000) < 3_000


def test_ledger_rejects_changed_stations_or_rules(spark, tmp_path):
    def open_ledger(dir_name: str, rules: Rules, **overrides) -> None:
        monitoring = MonitoringTables.read(
            spark, write_tables(tmp_path / dir_name, **NETWORK_TABLES | overrides)
        )
        Ledger(Folder(spark, str(tmp_path / "ledger")), monitoring, rules)

    open_ledger("first", Rules())
    open_ledger("a copy", Rules())
    with pytest.raises(StaleStateError):
        open_ledger("first", Rules(failing_rate=0.1))
    with pytest.raises(StaleStateError):
        open_ledger("first", Rules(), station_units=NETWORK_TABLES["station_units"] * 2)


def test_batch_shuffles_unit_aggregates_once_and_no_stored_readings(spark, tmp_path):
    n_days = 1_500
    measurements = make_daily_measurements(
        200, "SL", [100.0] * n_days, start=date(2018, 5, 1)
    )
    delivery_rows = [make_delivery(1, 200, station_id="SL", result_text="900")]
    tables = NETWORK_TABLES | {
        "measurements": measurements,
        "lab_deliveries": delivery_rows,
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    monitoring = MonitoringTables.read(spark, data_dir)
    history = VerdictHistory(Folder(spark, str(tmp_path)), monitoring, Rules())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        metrics = collect_task_metrics(
            spark, lambda: history.apply(LAB_DELIVERIES.read(spark, data_dir), APRIL)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert metrics.rows_shuffled < 1.2 * n_days
    assert_matches_sql(history.read(), deliveries_sql.VERDICT_HISTORY, data_dir)


def test_ledger_init_scans_measurements_once(spark, tmp_path):
    n_ph_rows = 5_000
    ph_rows = [
        make_measurement(1000 + n, "SA", FIRST_OF_MAY, 7.0, parameter_name="pH")
        for n in range(n_ph_rows)
    ]
    tables = NETWORK_TABLES | {"measurements": NETWORK_TABLES["measurements"] + ph_rows}
    monitoring = MonitoringTables.read(spark, write_tables(tmp_path / "in", **tables))
    metrics = collect_task_metrics(
        spark, lambda: Ledger(Folder(spark, str(tmp_path)), monitoring, Rules())
    )
    assert round(metrics.rows_read / n_ph_rows) == 1


def test_batch_scans_deliveries_from_other_months_once(spark, tmp_path):
    n_may_rows = 5_000
    delivery_rows = [make_delivery(0, 101, station_id="SA", result_text="900")]
    delivery_rows += [
        make_delivery(1 + n, 1000 + n, MAY_OFFSET_HOURS, station_id="SA")
        for n in range(n_may_rows)
    ]
    data_dir = write_tables(
        tmp_path / "in", **NETWORK_TABLES, lab_deliveries=delivery_rows
    )
    monitoring = MonitoringTables.read(spark, data_dir)
    history = VerdictHistory(Folder(spark, str(tmp_path)), monitoring, Rules())
    metrics = collect_task_metrics(
        spark, lambda: history.apply(LAB_DELIVERIES.read(spark, data_dir), APRIL)
    )
    assert round(metrics.rows_read / n_may_rows) == 1


def test_history_handles_nulls_duplicates_and_month_without_valid_deliveries(
    spark, tmp_path
):
    high_delivery = make_delivery(1, 101, station_id="SA", result_text="900")
    invalid_rows = [
        make_measurement(300, None, FIRST_OF_MAY, 1.0),
        make_measurement(301, "SA", None, 1.0),
    ]
    invalid_rows += make_daily_measurements(302, "SA", [None, float("nan"), -1.0])
    data_dir = write_tables(
        tmp_path,
        sites=[*NETWORK_TABLES["sites"], ("SL", LAKE), (None, LAKE)],
        station_units=[*NETWORK_TABLES["station_units"], ("SA", None, None, None)],
        measurements=NETWORK_TABLES["measurements"] + invalid_rows,
        lab_deliveries=[
            high_delivery,
            high_delivery,
            make_delivery(2, 302, station_id="SA"),
            make_delivery(3, None, MAY_OFFSET_HOURS),
        ],
    )
    history_df = deliveries.verdict_history(spark, data_dir)
    assert_matches_sql(history_df, deliveries_sql.VERDICT_HISTORY, data_dir)
