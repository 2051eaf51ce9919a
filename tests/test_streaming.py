"""Tests for streaming jobs with late-arriving data, restarts and reprocessed micro-batches."""

from __future__ import annotations

import math
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from swimmable.labels import LAKE, PAIRING, PRIMARY, STREAM
from swimmable.sources import stored
from swimmable.sources.folders import Folder
from swimmable.streaming.activity import SamplingCampaigns, WeeklyLoads
from swimmable.streaming.assessment import ExceedanceAlerts, LiveRates, LiveWindows
from swimmable.streaming.change_feed import DeliveryUpserts
from swimmable.streaming.job import StreamJob
from tests.compare import assert_rows
from tests.made_up import (
    FIRST_OF_MAY,
    make_arrow_table,
    make_daily_measurements,
    make_delivery,
    make_measurement,
    write_tables,
)
from tests.scale import collect_task_metrics


def may_date(day: int) -> date:
    return FIRST_OF_MAY + timedelta(day - 1)


class StreamHarness:
    """Restarts a job for each input file and makes it process every micro-batch twice."""

    def __init__(self, spark, root: Path, kind: type[StreamJob]) -> None:
        data_dir = write_tables(
            root / "static",
            sites=[("S1", STREAM), ("L1", LAKE)],
            station_units=[
                ("S1", "A", 50.0, "N"),
                ("L1", "B", 5.0, "N"),
                ("L1", None, 5.0, "N"),
            ],
        )
        self.root = root
        self.job = kind(Folder(spark, str(root / "job")), data_dir)
        (root / "inbox").mkdir()

    def feed(self, *rows: dict) -> DataFrame:
        input_dir = self.root / "inbox"
        pq.write_table(
            make_arrow_table(self.job.source.schema, rows),
            input_dir / f"{uuid.uuid4()}.parquet",
        )
        self.job.catch_up(str(input_dir))
        # Delete the last commit file to simulate a crash just before the batch was committed.
        commits_dir = self.root / "job" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return self.job.catch_up(str(input_dir))


def test_alert_is_raised_once_per_assessment_unit(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, ExceedanceAlerts)
    stream.feed(
        make_measurement(1, "S1", may_date(1), 411.0),
        make_measurement(2, "S1", may_date(1), 410.0),
    )
    alerts_df = stream.feed(make_measurement(3, "L1", date(1999, 1, 1), 1491.0))
    expected = [(1, "A", 410.0), (3, "B", 1490.0), (3, None, 1490.0)]
    assert_rows(alerts_df.select("measurement_id", "au", "criterion"), expected)


def test_rates_include_all_samples_once_minimum_count_is_reached(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, LiveRates)
    columns = ("n_sample", "n_exceed", "assessment")
    assert_rows(
        stream.feed(*make_daily_measurements(1, "S1", [500.0] * 2 + [10.0] * 5)), []
    )
    assert_rows(
        stream.feed(*make_daily_measurements(8, "S1", [10.0])).select(*columns),
        [(8, 2, "FAIL")],
    )
    late_rows = make_daily_measurements(9, "S1", [10.0] * 8, start=date(2018, 5, 1))
    assert_rows(stream.feed(*late_rows).select(*columns), [(16, 2, "ATTAIN")])


def test_late_sample_updates_only_affected_windows(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, LiveWindows)
    days = [10] * 4 + [35] + [80] * 5
    stream.feed(
        *(make_measurement(i, "L1", may_date(day), 100.0) for i, day in enumerate(days))
    )
    windows_df = stream.feed(make_measurement(99, "L1", may_date(5), 6400.0)).filter(
        "au = 'B'"
    )
    expected = [
        (may_date(10), 5, 100 * 64**0.2, "FAIL"),
        (may_date(35), 6, 200.0, "FAIL"),
        (may_date(80), 5, 100.0, "ATTAIN"),
    ]
    assert_rows(
        windows_df.select("window_end", "n_sample", "geomean", "assessment"), expected
    )
    rewritten_df = (
        stream.job.table.versions.read([1]).filter("au = 'B'").select("collection_date")
    )
    assert_rows(rewritten_df, [(may_date(5),), (may_date(10),), (may_date(35),)])


def test_weekly_counts_include_arbitrarily_late_rows(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, WeeklyLoads)
    sunday = datetime(2021, 6, 6, 23, 59)
    stream.feed(
        make_measurement(1, "qvw1", may_date(7), 1.0, loaded_at=sunday),
        make_measurement(2, None, None, 1.0, loaded_at=datetime(2024, 1, 1)),
    )
    weekly_df = stream.feed(
        make_measurement(3, "QVW2", may_date(6), 1.0, loaded_at=sunday, usability=None)
    )
    expected = [
        (date(2021, 5, 31), "QVW", 2, 1, 1, 0),
        (date(2024, 1, 1), None, 1, 1, 0, 1),
    ]
    assert_rows(weekly_df, expected)


def test_late_sample_merges_adjacent_campaigns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_EVERY", 2)
    stream = StreamHarness(spark, tmp_path, SamplingCampaigns)

    def feed_samples(*days: int) -> DataFrame:
        campaigns_df = stream.feed(
            *(make_measurement(day, "S1", may_date(day), 1.0) for day in days)
        )
        return campaigns_df.drop("station_id")

    initial_campaigns = [
        (may_date(10), may_date(40), 2),
        (may_date(100), may_date(100), 1),
        (may_date(131), may_date(131), 1),
    ]
    assert_rows(feed_samples(10, 40, 100, 131), initial_campaigns)
    assert_rows(
        feed_samples(70, 20), [(may_date(10), may_date(100), 5), initial_campaigns[2]]
    )
    assert_rows(
        feed_samples(1), [(may_date(1), may_date(100), 6), initial_campaigns[2]]
    )


def test_upserts_keep_latest_state_and_deduplicate_deliveries(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, DeliveryUpserts)
    latest = make_delivery(1, 7, hour=5, result_text="50")
    rejected = make_delivery(2, 7, result_text="<2")
    stream.feed(latest, rejected, make_delivery(3, 8, hour=5, change_kind="DELETE"))
    state_df = stream.feed(
        latest, rejected, make_delivery(4, 7, hour=1), make_delivery(5, 8, hour=1)
    )
    columns = (
        "measurement_id",
        "delivery_id",
        "is_deleted",
        "result_value",
        "n_changes",
    )
    assert_rows(
        state_df.select(*columns), [(7, 1, False, 50.0, 2), (8, 3, True, None, 2)]
    )
    quarantined_df = stream.job.quarantined().select(
        "delivery_id", "result_text", "status"
    )
    assert_rows(quarantined_df, [(2, "<2", "CENSORED")])


def test_replay_runs_in_multiple_batches_and_rejects_rerun(spark, small_dir, tmp_path):
    job = WeeklyLoads(Folder(spark, str(tmp_path)), small_dir)
    n_rows = sum(week.n_rows for week in job.replay(n_batches=4).collect())
    assert n_rows == job.static(job.source).count()
    assert job.table.versions.latest() == 3
    with pytest.raises(ValueError, match="would repeat"):
        job.replay()


@pytest.mark.parametrize("kind", [SamplingCampaigns, WeeklyLoads, LiveWindows])
def test_replay_writes_each_row_once_without_buffering(
    spark, tmp_path, monkeypatch, kind
):
    rows = [
        make_measurement(n, "S1", may_date(1), 1.0, loaded_at=datetime(2023, 1, n))
        for n in range(1, 31)
    ]
    data_dir = write_tables(tmp_path / "in", measurements=rows[::-1])
    inbox_snapshots = []

    def record_inbox_ids(_writer) -> None:
        inbox_snapshots.append(
            sorted(pq.read_table(tmp_path / "inbox")["measurement_id"].to_pylist())
        )

    monkeypatch.setattr("swimmable.streaming.job._drain", record_inbox_ids)
    metrics = collect_task_metrics(
        spark, kind(Folder(spark, str(tmp_path)), data_dir).replay
    )
    assert inbox_snapshots == [list(range(1, stop)) for stop in (10, 20, 31)]
    assert metrics.bytes_held == 0


def test_window_update_buffers_and_shuffles_each_daily_row_once(spark, tmp_path):
    def make_daily_totals(*days: int) -> DataFrame:
        return spark.createDataFrame(
            [(None, PRIMARY, LAKE, "N", may_date(day), 2, 0, 1.5, 0.5) for day in days],
            "au string, season string, site_type string, orw string, collection_date date,"
            " n_valid bigint, n_zero bigint, log_coarse double, log_fine double",
        )

    existing_df = make_daily_totals(1, 10, 40, 80)
    incoming_df = make_daily_totals(5, 10)
    revised_df = LiveWindows(Folder(spark, str(tmp_path)), "")._revised_windows(
        existing_df, incoming_df
    )
    single_sort_df = (
        existing_df.union(incoming_df)
        .repartition(*PAIRING)
        .sortWithinPartitions("collection_date")
    )
    metrics = collect_task_metrics(spark, revised_df.collect)
    assert (
        0
        < metrics.bytes_held
        <= collect_task_metrics(spark, single_sort_df.collect).bytes_held
    )
    assert metrics.rows_shuffled == 6
    columns = (
        "collection_date",
        "n_valid",
        "log_coarse",
        "log_fine",
        "n_window",
        "geomean",
    )
    expected = [
        (may_date(5), 2, 1.5, 0.5, 4, None),
        (may_date(10), 4, 3.0, 1.0, 8, math.e),
        (may_date(40), 2, 1.5, 0.5, 6, math.e),
    ]
    assert_rows(revised_df.select(*columns), expected)
