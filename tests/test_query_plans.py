"""Physical plan checks for the highest-volume queries."""

from __future__ import annotations

import re

import pytest

from swimmable import DEFAULT_RULES, Limit, Rules
from swimmable.catalog import JOBS
from swimmable.operators import deliveries
from swimmable.operators.assessment import compute_cycle_verdicts
from swimmable.sources.archive import MeasurementArchive
from swimmable.sources.folders import Folder
from swimmable.sources.stored import KeyedTable
from swimmable.sources.tables import LAB_DELIVERIES, FULL_MEASUREMENTS, MonitoringTables

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_plan_nodes(plan: str, node_pattern: str) -> list[str]:
    """Return the detail blocks of plan nodes whose name matches the given regex."""
    return [
        block
        for block in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_pattern}\b", block)
    ]


def test_both_methods_share_one_pruned_scan_and_two_shuffles(spark, small_dir, explain):
    plan = explain(
        compute_cycle_verdicts(MonitoringTables.read(spark, small_dir), DEFAULT_RULES)
    )
    (scan,) = (node for node in find_plan_nodes(plan, "Scan") if "measurements" in node)
    assert "GreaterThanOrEqual(date_sampled,2018-04-01)" in scan
    assert "GreaterThanOrEqual(result_value,0.0)" in scan
    assert "StringStartsWith(parameter_name,E)" in scan
    assert not re.search("remark|loaded_at|measurement_id", scan)
    assert len(find_plan_nodes(plan, "Exchange")) == 2
    assert (
        len(find_plan_nodes(plan, "Sort")) == len(find_plan_nodes(plan, "Window")) == 1
    )
    assert "Python" not in plan


@pytest.mark.usefixtures("at_scale")
def test_large_station_tables_are_not_broadcast(spark, small_dir, explain):
    plan = explain(JOBS["individual_sample_assessment"](spark, small_dir))
    assert "Broadcast" not in plan
    result_exchanges = [
        node for node in find_plan_nodes(plan, "Exchange") if "result_value" in node
    ]
    assert len(result_exchanges) == 1 and "salt" in result_exchanges[0]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name",
    [
        "individual_sample_detail",
        "geometric_mean_detail",
        "rolling_geomean_by_width",
        "rolling_geomean_last5",
    ],
)
def test_sample_level_jobs_join_stations_once(spark, small_dir, monkeypatch, name):
    dfs, original_store = [], Folder.store
    monkeypatch.setattr(
        Folder, "store", lambda self, df: dfs.append(df) or original_store(self, df)
    )
    dfs.append(JOBS[name](spark, small_dir))
    assert sum("measurements.parquet" in "".join(df.inputFiles()) for df in dfs) == 1


def test_ranking_reuses_shuffle_of_single_join(spark, small_dir, explain):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        detail_plan, last5_plan = (
            explain(JOBS[name](spark, small_dir))
            for name in ("geometric_mean_detail", "rolling_geomean_last5")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        len(find_plan_nodes(detail_plan, r"\w*Join"))
        == len(find_plan_nodes(last5_plan, r"\w*Join"))
        == 1
    )
    assert (
        len(find_plan_nodes(detail_plan, "Exchange")),
        len(find_plan_nodes(last5_plan, "Exchange")),
    ) == (2, 3)


def test_codegen_stays_under_jit_size_limit_with_many_sample_limits(
    spark, small_dir, capsys
):
    limits = [Limit(100 + i, "PRIMARY", f"kind {i}", "N") for i in range(40)]
    rules = Rules(sample_limits=(*limits, *DEFAULT_RULES.sample_limits))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        JOBS["threshold_sensitivity"](spark, small_dir, rules=rules).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_latest_delivery_uses_partial_window_group_limit(spark, small_dir, explain):
    plan = explain(deliveries.latest(LAB_DELIVERIES.read(spark, small_dir)))
    assert any("Partial" in node for node in find_plan_nodes(plan, "WindowGroupLimit"))


def test_small_key_lookup_applies_broadcast_semi_join_before_shuffle(
    spark, tmp_path, explain
):
    table = KeyedTable(Folder(spark, str(tmp_path)), "id bigint", ["id"])
    for version in range(2):
        table.upsert(version, spark.range(100))
    tree = explain(table.read(1, matching=spark.range(3))).split("\n\n")[0]
    assert (
        tree.index("Window")
        < tree.index("Exchange")
        < tree.index("BroadcastHashJoin LeftSemi")
    )


def test_read_cycle_prunes_archive_partitions(spark, small_dir, tmp_path, explain):
    archive = MeasurementArchive(Folder(spark, str(tmp_path / "archive")))
    archive.load_all(FULL_MEASUREMENTS.read(spark, small_dir))
    (filters,) = re.findall(
        "PartitionFilters: .*", explain(archive.read_cycle(DEFAULT_RULES))
    )
    assert all(
        predicate in filters
        for predicate in (">= 2018", "<= 2023", "= escherichia coli")
    )
