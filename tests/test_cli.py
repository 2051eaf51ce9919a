"""Tests for the command-line interface."""

from __future__ import annotations

import pandas as pd
import pytest

from swimmable.catalog import JOBS
from swimmable.cli import main
from swimmable.labels import STREAM
from tests.compare import assert_rows
from tests.made_up import make_daily_measurements, make_df, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        measurements=make_daily_measurements(1, "S1", [500.0] * 2 + [10.0] * 8),
        sites=[("S1", "Brook"), ("S1", STREAM)],
        station_units=[("S1", "A", 50.0, "N")],
        site_type_aliases=[("Brook", STREAM)],
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_assess_cycle_accepts_paths_period_and_options(data_dir, tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("failing_rate = 0.5")
    options = [
        "--period",
        "2021-05-01",
        "2021-05-05",
        "--rules",
        str(tmp_path / "rules.toml"),
    ]
    command = [
        "assess_cycle",
        data_dir,
        "--output-dir",
        str(tmp_path),
        "--recode-aliases",
    ]
    assert main(command + options) == 0
    (rates_path,) = (tmp_path / "rates").glob("*.csv")
    assert rates_path.read_text().endswith(
        '"A-PRIMARY-River/Stream-N",10,4,0.4,"ATTAIN"\n'
    )
    assert "ATTAIN" in capsys.readouterr().out


def test_saves_report_as_csv(data_dir, tmp_path):
    grid = [
        "--min-samples",
        "8",
        "--fail-percent",
        "20",
        "21",
        "--limit-percent",
        "100",
    ]
    main(
        [
            "threshold_sensitivity",
            data_dir,
            *grid,
            "--save",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    report = pd.concat(
        map(pd.read_csv, (tmp_path / "threshold_sensitivity").glob("*.csv"))
    )
    assert dict(zip(report.fail_percent, report.n_fail, strict=True)) == {20: 1, 21: 0}


def test_watch_processes_inbox_backlog(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/measurements.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    options = ["--inbox", str(tmp_path / "inbox"), "--output-dir", str(tmp_path)]
    main(["watch", "alerts", data_dir, *options])
    assert_rows(
        spark.read.parquet(str(tmp_path / "alerts")).select("measurement_id"),
        [(1,), (2,)],
    )


def test_reports_schema_mismatch_without_traceback(spark, data_dir, capsys):
    sites_df = make_df(spark, "station_id int, station_type string", [])
    sites_df.write.mode("overwrite").parquet(f"{data_dir}/sites.parquet")
    assert main(["unit_status", data_dir]) == 1
    assert "sites: station_id is int, not string" in capsys.readouterr().err


def test_invalid_settings_fail_fast(data_dir, capsys):
    with pytest.raises(SystemExit):
        main(["assess_cycle", data_dir, "--period", "2023-01-01", "2020-01-01"])
    assert "bad settings: the period ends" in capsys.readouterr().err
