"""Tests for joining measurements to station tables that are too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from swimmable.cli import main
from swimmable.operators import key_filter, skew
from swimmable.operators.samples import locate, filter_to_units
from swimmable.plans import cycle, cycle_sql
from swimmable.sources.folders import Folder
from swimmable.sources.tables import MonitoringTables
from tests.compare import assert_matches_sql
from tests.scale import collect_task_metrics


@pytest.fixture(autouse=True)
def without_broadcasts(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bucketed_tables_are_joined_without_a_shuffle(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    spark.sql(f"CREATE DATABASE by_station LOCATION '{tmp_path}'")
    assert main(["store_by_station", small_dir, "by_station", "--buckets", "5"]) == 0
    monitoring = MonitoringTables.read(spark, "catalog:by_station")
    assert monitoring.busy_stations == ("AUT00000000",)

    samples_df = cycle.extract_cycle_samples(spark, "catalog:by_station")
    metrics = collect_task_metrics(
        spark,
        lambda: assert_matches_sql(samples_df, cycle_sql.EXTRACTED_SAMPLES, small_dir),
    )
    assert metrics.rows_shuffled == 0
    # The skewed station's files are split across tasks and must not be reread by its bucket's task.
    n_station_rows = monitoring.sites.count() + monitoring.station_units.count()
    assert metrics.rows_read <= monitoring.measurements.count() + 2 * n_station_rows
    verdicts_df = cycle.assess_cycle(spark, "catalog:by_station")
    assert_matches_sql(verdicts_df, cycle_sql.ASSESS_CYCLE, small_dir)


@pytest.mark.parametrize(("max_words", "share_of_others"), [(1 << 22, 1 / 200), (1, 1)])
def test_key_filter_prunes_other_units_before_shuffle(
    spark, tmp_path, monkeypatch, max_words, share_of_others
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    stations_df = spark.range(10_000).selectExpr(
        "string(id) AS station_id", "string(id % 10) AS au"
    )
    measurements_df = spark.range(100_000).selectExpr(
        "id AS measurement_id", "string(id % 10000) station_id"
    )
    monitoring = MonitoringTables(
        Folder(spark, str(tmp_path)).store(measurements_df),
        stations_df.drop("au"),
        stations_df,
    )
    filtered_tables = filter_to_units(monitoring, spark.sql("SELECT '3' AS au"))
    joined_df = locate(filtered_tables, F.lit(True))
    # The 1,000 stations are shuffled three times: in sites, in station_units and after their join.
    n_shuffled_measurements = (
        collect_task_metrics(spark, joined_df.collect).rows_shuffled - 3 * 1_000
    )
    assert n_shuffled_measurements <= 10_000 + 90_000 * share_of_others
    assert joined_df.count() == 10_000
