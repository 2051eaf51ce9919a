"""Tests for schema validation, the workspace and in-place table updates."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from swimmable import DEFAULT_RULES, workspace
from swimmable.plans.cycle import assess_cycle
from swimmable.sources import stored, tables
from swimmable.sources.archive import MeasurementArchive
from swimmable.sources.folders import Folder
from swimmable.sources.stored import KeyedTable
from swimmable.sources.tables import SchemaError
from tests.compare import assert_rows
from tests.made_up import SCHEMAS, make_df, make_measurement, write_tables

NAME_SIZE_SCHEMA = "name string, size int"


def test_cycle_rejects_missing_and_mistyped_columns_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    invalid_df = make_df(spark, "station_id string, au string, ws_sqmi string", [])
    invalid_df.write.mode("overwrite").parquet(f"{data_dir}/station_units.parquet")
    with pytest.raises(
        SchemaError, match="ws_sqmi is string, not double; orw is missing"
    ):
        assess_cycle(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_legacy_columns_with_varying_headers_are_renamed_by_position(spark):
    schema = (
        "Unit.ID string, site_id string, When string, parameter_name string,"
        " result_value double, site_type string, Flag string, ws_sqmi double"
    )
    column_names = [column.split()[0] for column in schema.split(",")]
    row = ("A", "S1", "7/4/2019", "E. coli", 1.0, "LAKES", "Y", 2.0)
    legacy_df = make_df(spark, SCHEMAS["legacy_samples"], [row]).toDF(*column_names)
    conformed_df = tables.conform_legacy_samples(legacy_df)
    assert_rows(conformed_df.select("au", "date_text", "orw"), [("A", "7/4/2019", "Y")])
    with pytest.raises(SchemaError, match="ws_sqmi is missing"):
        tables.conform_legacy_samples(legacy_df.drop("ws_sqmi"))


def test_reads_tables_from_catalog(spark):
    sites_df = make_df(
        spark, "STATION_TYPE string, note string, STATION_ID string", [("x", "y", "S1")]
    )
    sites_df.createOrReplaceGlobalTempView("sites")
    actual_df = tables.SITES.read(spark, "catalog:global_temp")
    assert actual_df.columns == ["station_id", "station_type"]
    assert_rows(actual_df, [("S1", "x")])


def test_materialize_writes_to_shared_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    shared_dir = workspace.get_shared_dir(spark).removeprefix("file:")
    assert files and all(shared_dir in path for path in files)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        scoped_folder = workspace.scratch_folder(spark)
        assert scoped_folder.has(".")
    assert not scoped_folder.has(".") and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(Folder(spark, str(tmp_path)), NAME_SIZE_SCHEMA, ["name"])


def test_compaction_preserves_upserts_and_deletes(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_EVERY", 2)
    assert_rows(table.read(), [])
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"b": 2}, ["a"]),
        ({None: 3}, []),
        ({"c": 4}, ["b"]),
        ({"a": 5}, [None]),
        ({"d": 6}, []),
        ({}, ["c"]),
    ]
    expected = {}
    for version, (upserts, deletions) in enumerate(batches):
        deletions_df = make_df(spark, "name string", [(name,) for name in deletions])
        table.upsert(
            version, make_df(spark, NAME_SIZE_SCHEMA, upserts.items()), deletions_df
        )
        expected = {
            name: size for name, size in expected.items() if name not in deletions
        }
        expected |= upserts
        assert_rows(table.read(), expected.items())
    assert_rows(table.read(0), batches[0][0].items())
    scanned_versions = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_versions == {"version=0", "version=4", "version=6"}
    assert {path.name for path in tmp_path.iterdir()} == scanned_versions | {
        "version=5"
    }
    assert_rows(
        table.versions.read([6]).select("name", "deleted"), [("d", False), ("c", True)]
    )


def test_versions_from_previous_runs_are_never_deleted(
    spark, table, tmp_path, monkeypatch
):
    table.upsert(0, make_df(spark, NAME_SIZE_SCHEMA, [("a", 1)]))
    monkeypatch.setattr(stored, "_written_here", set())
    table.versions.release([0])
    assert_rows(table.read(), [("a", 1)])


def test_single_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), "id bigint", ["id"])
    table.upsert(0, spark.range(400_000))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        matched_df = table.read(matching=spark.range(7, 8))
        assert matched_df.collect() == [(7,)]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 80_000


def test_uncommitted_version_is_ignored_and_overwritten(spark, table, tmp_path):
    table.upsert(0, make_df(spark, NAME_SIZE_SCHEMA, [("a", 1)]))
    uncommitted_df = make_df(spark, NAME_SIZE_SCHEMA, [("a", 9), ("z", 9)]).withColumn(
        "deleted", F.lit(False)
    )
    uncommitted_df.write.parquet(str(tmp_path / "version=1"))
    assert_rows(table.read(), [("a", 1)])
    table.upsert(1, make_df(spark, NAME_SIZE_SCHEMA, [("b", 2)]))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_upsert_ignores_latest_version_retry_and_rejects_out_of_order_versions(
    spark, table
):
    for version, size in [(0, 1), (1, 2), (1, 3)]:
        table.upsert(version, make_df(spark, NAME_SIZE_SCHEMA, [("a", size)]))
    assert_rows(table.read(), [("a", 2)])
    for version in (0, 3):
        with pytest.raises(ValueError, match="cannot take version"):
            table.upsert(version, make_df(spark, NAME_SIZE_SCHEMA, []))


def test_update_writes_only_changed_rows(spark, table):
    table.update_to(make_df(spark, NAME_SIZE_SCHEMA, [("a", 1), ("b", None), ("c", 3)]))
    table.update_to(make_df(spark, NAME_SIZE_SCHEMA, [("a", 2), ("b", None)]))
    assert_rows(table.read(), [("a", 2), ("b", None)])
    assert_rows(table.versions.read([1]), [("a", 2, False, 1), ("c", None, True, 1)])


def test_reloading_year_overwrites_only_that_partition(spark, tmp_path):
    def make_measurements_df(*measurements):
        return make_df(spark, SCHEMAS["measurements"], measurements)

    archive = MeasurementArchive(Folder(spark, str(tmp_path / "archive")))
    archive.load_all(
        make_measurements_df(
            make_measurement(1, "S1", date(2021, 12, 31), 1.0),
            make_measurement(
                2, "S1", date(2022, 1, 1), 1.0, parameter_name="Turbidity"
            ),
            make_measurement(3, "S1", None, 1.0),
        )
    )
    original_2021_paths = sorted((tmp_path / "archive" / "sample_year=2021").rglob("*"))
    corrected_rows = [
        make_measurement(4, "S1", date(2022, 12, 31), 1.0),
        make_measurement(5, "S1", None, 1.0),
    ]
    archive.load_year(make_measurements_df(*corrected_rows), 2022)
    assert_rows(archive.read().select("measurement_id"), [(1,), (3,), (4,)])
    assert (
        sorted((tmp_path / "archive" / "sample_year=2021").rglob("*"))
        == original_2021_paths
    )
    assert_rows(
        archive.read_cycle(DEFAULT_RULES).select("measurement_id"), [(1,), (4,)]
    )


def test_each_analyte_has_unique_partition_dir(spark, tmp_path):
    names = ["é", "è", "_", "x" * 300 + "a", "x" * 300 + "b"]
    rows = [
        make_measurement(n, "S1", None, 1.0, parameter_name=name)
        for n, name in enumerate(names)
    ]
    archive = MeasurementArchive(Folder(spark, str(tmp_path / "archive")))
    archive.load_all(make_df(spark, SCHEMAS["measurements"], rows))
    assert len(list(tmp_path.glob("archive/sample_year=-1/analyte=*"))) == len(names)
