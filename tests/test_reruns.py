"""Tests that write jobs are idempotent and can resume after a crash."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swimmable import DEFAULT_RULES
from swimmable.labels import LAKE, STREAM, VERDICT_KEY
from swimmable.operators import retractions
from swimmable.plans import archive, cycle, deliveries, quality, review, status
from swimmable.plans.cycle_sql import BACKFILL_CYCLES
from swimmable.plans.inputs import FULL_CLEANUP, CleanupOptions
from swimmable.sources.cycle_files import VERDICT_SCHEMA, CycleFiles
from swimmable.sources.folders import Folder, CompletionMarker, IncompleteOutputError
from swimmable.sources.stored import KeyedTable, NumberedParts
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import make_daily_measurements, make_delivery, write_tables

# Four streams with one station and exactly eight samples each: A fails; B, C and D attain.
NETWORK_TABLES = {
    "sites": [(f"S{unit}", STREAM) for unit in "ABCD"],
    "station_units": [(f"S{unit}", unit, 50.0, "N") for unit in "ABCD"],
    "measurements": [
        *make_daily_measurements(100, "SA", [500.0] * 2 + [10.0] * 6),
        *make_daily_measurements(200, "SB", [500.0] + [10.0] * 7),
        *make_daily_measurements(300, "SC", [10.0] * 8),
        *make_daily_measurements(400, "SD", [10.0] * 8),
    ],
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_marker_write(monkeypatch, folder_name: str) -> None:
    original_write_text = Folder.write_text

    def failing_write_text(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(folder_name):
            raise SimulatedCrash
        original_write_text(folder, name, text)

    monkeypatch.setattr(Folder, "write_text", failing_write_text)


def read_csv_lines(folder: Path) -> list[str]:
    return [
        line
        for path in sorted(folder.glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def test_cycle_rerun_overwrites_verdicts_and_rates(spark, tmp_path):
    out = tmp_path / "out"
    cycle.assess_cycle(
        spark, write_tables(tmp_path / "first", **NETWORK_TABLES), output_dir=str(out)
    )
    (out / "notes.txt").write_text("kept")
    lake_tables = {
        "sites": [("SA", "LAKES")],
        "station_units": [("SA", "A", 50.0, None)],
    }
    data_dir = write_tables(tmp_path / "second", **NETWORK_TABLES | lake_tables)
    cycle.assess_cycle(spark, data_dir, output_dir=str(out))

    header, *verdicts = read_csv_lines(out / "verdicts")
    assert header == '"AU","Season","SiteType","ORW","ASSESSMENT","method"'
    assert sorted(verdicts) == [
        '"A","PRIMARY","Lake/Reservoir",NA,"ATTAIN","GM"',
        '"A","PRIMARY","Lake/Reservoir",NA,"FAIL","IS"',
    ]
    assert read_csv_lines(out / "rates")[1:] == [
        '"A-PRIMARY-Lake/Reservoir-NA",8,2,0.25,"FAIL"'
    ]
    assert (out / "notes.txt").exists()


def test_backfill_skips_completed_cycles_and_rewrites_incomplete_cycle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_marker_write(patch, "cycle_year=2022")
        cycle.backfill_cycles(spark, awkward_dir, output_dir=str(tmp_path))
    committed_files, uncommitted_files = (
        set((tmp_path / "cycles" / f"cycle_year={year}").glob("*.parquet"))
        for year in (2020, 2022)
    )
    result = cycle.backfill_cycles(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(result, BACKFILL_CYCLES, awkward_dir)
    assert committed_files and all(path.exists() for path in committed_files)
    assert uncommitted_files and not any(path.exists() for path in uncommitted_files)


def test_invalid_deliveries_are_quarantined_with_raw_text(spark, tmp_path):
    rows = [
        make_delivery(1, 1, station_id="SA"),
        make_delivery(2, 2, station_id="SA", result_text=" TNTC"),
    ]
    data_dir = write_tables(tmp_path / "in", **NETWORK_TABLES, lab_deliveries=rows)
    deliveries.validate_lab_deliveries(spark, data_dir, output_dir=str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows(
        accepted_df.select("date_sampled", "result_value"), [(date(2021, 5, 1), 10.0)]
    )
    assert_rows(
        quarantine_df.select("result_text", "status"), [(" TNTC", "BAD_RESULT")]
    )


CORRECTIONS = [
    make_delivery(1, 100, station_id="SB", result_text="500"),
    make_delivery(2, 201, station_id="SB", result_text="500"),
    make_delivery(3, 900, station_id="SC"),
    make_delivery(4, 901, change_kind="DELETE", station_id="SD"),
]


def test_merge_is_idempotent_and_crash_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in", **NETWORK_TABLES, lab_deliveries=CORRECTIONS
    )
    merged_rows = deliveries.merge_lab_deliveries(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_marker_write(patch, "version=1")
        other_dir = write_tables(tmp_path / "other")
        deliveries.merge_lab_deliveries(spark, other_dir, output_dir=str(tmp_path))
    folder = Folder(spark, str(tmp_path / "merged_measurements"))
    table = NumberedParts(folder, "version", deliveries.MERGED_SCHEMA)
    assert_rows(table.read([table.latest()]).drop("version"), merged_rows)
    assert_rows(
        deliveries.merge_lab_deliveries(spark, data_dir, output_dir=str(tmp_path)),
        merged_rows,
    )

    merged_tables = NETWORK_TABLES | {
        "measurements": [row.asDict() for row in merged_rows]
    }
    merged_dir = write_tables(
        tmp_path / "merged", **merged_tables, lab_deliveries=CORRECTIONS
    )
    remerged_df = deliveries.merge_lab_deliveries(spark, merged_dir).drop(
        "origin", "delivery_id"
    )
    assert_rows(remerged_df, [row[:-2] for row in merged_rows])


def test_moved_sample_reassesses_only_affected_units(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "in", **NETWORK_TABLES, lab_deliveries=CORRECTIONS
    )
    expected = [
        ("A", "FAIL", None, "REMOVED"),
        ("B", "ATTAIN", "FAIL", "CHANGED"),
        ("C", "ATTAIN", "ATTAIN", "SAME"),
        ("D", "ATTAIN", "ATTAIN", "SAME"),
    ]
    assessed_units = []
    original_verdicts_on = retractions.verdicts_on

    def verdicts_on_spy(sums_df, *args):
        assessed_units.append({row.au for row in sums_df.collect()})
        return original_verdicts_on(sums_df, *args)

    monkeypatch.setattr(retractions, "verdicts_on", verdicts_on_spy)
    for _ in range(2):
        report_df = deliveries.reassess_changed_units(
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert_rows(
            report_df.select("au", "old_assessment", "new_assessment", "outcome"),
            expected,
        )
    assert assessed_units == [set("ABC")]
    written_versions = map(
        pq.read_table, sorted((tmp_path / "verdict_table").iterdir())
    )
    assert [version.num_rows for version in written_versions] == [4, 2]


@pytest.mark.parametrize(
    "merged_first", [True, False], ids=["merged input", "original input"]
)
def test_second_batch_preserves_first_batch_corrections(spark, tmp_path, merged_first):
    def reassess(name: str, **tables):
        data_dir = write_tables(tmp_path / name, **NETWORK_TABLES | tables)
        return deliveries.reassess_changed_units(
            spark, data_dir, output_dir=str(tmp_path)
        )

    def merge(name: str, delivery_rows: list[dict]) -> list[dict]:
        data_dir = write_tables(
            tmp_path / name, **NETWORK_TABLES, lab_deliveries=delivery_rows
        )
        return [
            row.asDict()
            for row in deliveries.merge_lab_deliveries(spark, data_dir).collect()
        ]

    # Raise two of D's results and add a stale delivery that would revert the first batch's update to B.
    second_batch = [
        make_delivery(5 + n, 400 + n, 1, station_id="SD", result_text="500")
        for n in range(2)
    ]
    second_batch.append(make_delivery(7, 201, hour=-1, station_id="SB"))
    reassess("first", lab_deliveries=CORRECTIONS)
    measurements = (
        merge("once", CORRECTIONS) if merged_first else NETWORK_TABLES["measurements"]
    )
    report_df = reassess(
        "second", measurements=measurements, lab_deliveries=second_batch
    )
    assert_rows(
        report_df.select("au", "new_assessment", "outcome"),
        [("B", "FAIL", "SAME"), ("C", "ATTAIN", "SAME"), ("D", "FAIL", "CHANGED")],
    )
    merged_tables = NETWORK_TABLES | {
        "measurements": merge("twice", CORRECTIONS + second_batch)
    }
    recomputed_df = cycle.assess_cycle(
        spark, write_tables(tmp_path / "whole", **merged_tables)
    )
    verdict_table = KeyedTable(
        Folder(spark, f"{tmp_path}/verdict_table"), VERDICT_SCHEMA, VERDICT_KEY
    )
    assert_rows(verdict_table.read(), recomputed_df.collect())


def test_history_tracks_validity_dates_across_crash_and_rerun(
    spark, tmp_path, monkeypatch
):
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    revert_delivery = make_delivery(
        5, 100, hour=24 * 35, station_id="SA", result_text="500"
    )
    data_dir = write_tables(
        tmp_path / "in",
        **NETWORK_TABLES,
        lab_deliveries=[*CORRECTIONS, revert_delivery],
    )
    columns = ("au", "version_num", "assessment", "valid_from", "valid_to")

    def build_history(**options):
        history_df = deliveries.verdict_history(
            spark, data_dir, output_dir=str(tmp_path), **options
        )
        return history_df.select(*columns)

    expected_after_april = [
        ("A", 1, "FAIL", None, april),
        ("B", 1, "ATTAIN", None, april),
        ("B", 2, "FAIL", april, None),
        ("C", 1, "ATTAIN", None, None),
        ("D", 1, "ATTAIN", None, None),
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_marker_write(patch, "history/version=2")
        build_history()
    assert_rows(build_history(through=date(2024, 3, 1)), expected_after_april)
    assert_rows(build_history(), [*expected_after_april, ("A", 2, "FAIL", may, None)])
    assert len(list((tmp_path / "history").iterdir())) == 3


def test_register_update_is_idempotent_and_carries_listings_forward(spark, tmp_path):
    listings = [("B", 2020), ("B", 2018), ("B ", None), (None, 2016)]
    data_dir = write_tables(tmp_path / "in", **NETWORK_TABLES, prior_listings=listings)
    carried_rows = [
        ("B", "DELIST_CANDIDATE", 2018, 0, 1),
        ("B ", "CARRIED", None, 0, 0),
    ]
    for _ in range(2):
        register_df = status.update_listing_register(
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert_rows(register_df, [("A", "NEW", 2024, 1, 0), *carried_rows])
    register_df = status.update_listing_register(
        spark, data_dir, output_dir=str(tmp_path), rules=DEFAULT_RULES.for_cycle(2026)
    )
    assert_rows(register_df, [("A", "RETAINED", 2024, 1, 0), *carried_rows])


def test_stale_archive_reports_mismatched_years(spark, tmp_path):
    publish = archive.publish_measurements_by_year
    out = str(tmp_path / "out")
    publish(spark, write_tables(tmp_path / "first", **NETWORK_TABLES), output_dir=out)
    data_dir = write_tables(
        tmp_path / "second", measurements=NETWORK_TABLES["measurements"][:5]
    )
    with pytest.raises(archive.ArchiveMismatchError, match=r"\[2021\]"):
        publish(spark, data_dir, output_dir=out)
    inventory_df = publish(spark, data_dir, output_dir=out, reload_years=[2021])
    assert_rows(inventory_df, [("escherichia coli", 2021, 5, 1, 100, 104, 0)])


def test_review_extract_is_sorted_and_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            extract_df = review.review_extract_is(
                spark, awkward_dir, output_dir=str(tmp_path), with_csv=True
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "is_extract").glob("*.parquet"))
    row_nums = [
        row_num
        for path in files
        for row_num in pq.read_table(path)["row_num"].to_pylist()
    ]
    assert len(files) > 1 and row_nums == list(range(1, extract_df.count() + 1))
    assert read_csv_lines(tmp_path / "is_extract_csv")[1].startswith("1,")


def test_review_reads_output_of_previous_run(spark, tmp_path):
    cycle.assess_cycle(
        spark, write_tables(tmp_path / "in", **NETWORK_TABLES), output_dir=str(tmp_path)
    )
    (tmp_path / "listed.csv").write_text("AU\nA\nC\nC\nretired\n")
    listing_df = review.review_listing(
        spark,
        "unused",
        cycle_dir=str(tmp_path),
        listings_csv=str(tmp_path / "listed.csv"),
    )
    expected = [
        ("A", "2024 Failure"),
        ("A", "AUs In 2022 List"),
        ("C", "AUs In 2022 List"),
    ]
    assert_rows(listing_df.select("au", "qc_type"), expected)


def test_extracts_use_published_verdicts_after_source_changes(spark, tmp_path):
    lake_tables = NETWORK_TABLES | {"sites": [(f"S{unit}", "Pond") for unit in "ABCD"]}
    lake_tables |= {
        "site_type_aliases": [("Pond", LAKE)],
        "qc_failures": [("C-E. coli", None)],
    }
    cycle_dir = str(tmp_path / "cycle")
    out = str(tmp_path / "review")
    data_dir = write_tables(tmp_path / "then", **lake_tables)
    cycle.assess_cycle_screened(spark, data_dir, output_dir=cycle_dir)

    # After publication, A's results decrease and B's increase. C and D are in the prior listing.
    updated_rows = [
        *make_daily_measurements(100, "SA", [10.0] * 8),
        *make_daily_measurements(200, "SB", [900.0] * 8),
    ]
    lake_tables["measurements"] = updated_rows + NETWORK_TABLES["measurements"][16:]
    data_dir = write_tables(tmp_path / "now", **lake_tables)
    (listings_csv := tmp_path / "listed.csv").write_text("AU\nC\nD\n")
    inputs = {
        "cycle_dir": cycle_dir,
        "listings_csv": str(listings_csv),
        "clean_up": FULL_CLEANUP,
    }
    extracts_df = review.review_published_cycle(
        spark, data_dir, output_dir=out, **inputs
    )
    expected = [(method, unit, 8) for method in ("IS", "GM") for unit in "AD"]
    assert_rows(extracts_df.groupBy("method", "au").count(), expected)
    for job in (
        review.review_extract_is,
        review.review_extract_gm,
        review.review_spot_check_sample,
    ):
        assert_rows(
            job(spark, data_dir, **inputs).groupBy("au").count(), [("A", 8), ("D", 8)]
        )
    with pytest.raises(IncompleteOutputError):
        review.review_published_cycle(spark, data_dir, cycle_dir=out)


def test_interrupted_publish_never_exposes_partial_cycle(spark, tmp_path, monkeypatch):
    out = tmp_path / "out"
    files = CycleFiles(Folder(spark, str(out)))
    first_dir = write_tables(tmp_path / "first", **NETWORK_TABLES)
    second_dir = write_tables(
        tmp_path / "second", **NETWORK_TABLES | {"sites": [("SD", STREAM)]}
    )

    def run_with_crash(folder_name: str, data_dir: str) -> None:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_marker_write(patch, folder_name)
            cycle.assess_cycle(spark, data_dir, output_dir=str(out))

    run_with_crash("rates", first_dir)
    with pytest.raises(IncompleteOutputError):
        review.review_listing(spark, first_dir, cycle_dir=str(out))
    cycle.assess_cycle(spark, first_dir, output_dir=str(out))
    assert {path.name for path in out.iterdir()} == {"verdicts", "rates", "_manifests"}

    run_with_crash("rates", second_dir)
    assert files.read_verdicts().count() == files.read_rates().count() == 4
    assert (
        len(read_csv_lines(out / "verdicts")) == len(read_csv_lines(out / "rates")) == 5
    )

    run_with_crash("out/verdicts", second_dir)
    assert files.read_verdicts().count() == files.read_rates().count() == 1
    assert (
        len(read_csv_lines(out / "verdicts")) == 2
        and read_csv_lines(out / "rates") == []
    )


def test_cycle_rejects_incomplete_archive_or_year_partition(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "in", **NETWORK_TABLES)
    out = str(tmp_path / "out")

    def publish(reload_years: list[int]) -> None:
        job = archive.publish_measurements_by_year
        job(spark, data_dir, output_dir=out, reload_years=reload_years)

    def failing_finish(marker: CompletionMarker) -> None:
        raise SimulatedCrash

    for incomplete_output in ("archive", "year_2021"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(CompletionMarker, "finish", failing_finish)
            publish(reload_years=[2021])
        with pytest.raises(IncompleteOutputError, match=f"^{incomplete_output}"):
            archive.assess_archived_cycle(spark, data_dir, archive_dir=out)
        publish(reload_years=[])
    assert archive.assess_archived_cycle(spark, data_dir, archive_dir=out).count() == 4


@pytest.fixture
def bunched_dir(tmp_path) -> str:
    """Write input tables where only C and D span two summers, and unit "D-B" has D's ID as a prefix."""
    june = date(2022, 6, 1)
    extra_rows = [
        *make_daily_measurements(500, "SC", [10.0] * 8, start=june),
        *make_daily_measurements(600, "SD", [10.0] * 8, start=june),
    ]
    station_units = [
        ("SA", "D-B", 50.0, "N"),
        ("SA", None, 50.0, "N"),
        *NETWORK_TABLES["station_units"][1:],
    ]
    tables = NETWORK_TABLES | {
        "measurements": NETWORK_TABLES["measurements"] + extra_rows,
        "station_units": station_units,
    }
    return write_tables(tmp_path / "in", **tables)


def test_cycle_excludes_exactly_the_units_failing_qc(spark, bunched_dir, tmp_path):
    units_df = quality.distribution_qc_screen(
        spark, bunched_dir, output_dir=str(tmp_path)
    )
    failing_rows = [(au, 8, 8, 1, 1.0, False, f"{au}-E. coli") for au in ("D-B", "B")]
    passing_rows = [(au, 16, 16, 2, 0.5, True, None) for au in "CD"]
    assert_rows(units_df.drop("qc_reason"), failing_rows + passing_rows)
    clean_up = CleanupOptions(failure_list=str(tmp_path / "failure_list"))
    verdicts_df = cycle.assess_cycle(spark, bunched_dir, clean_up=clean_up)
    assert_rows(verdicts_df.select("au"), [("C",), ("D",), (None,)])


def test_cycle_rejects_incomplete_failure_list(
    spark, bunched_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_marker_write(patch, "_manifests")
        quality.distribution_qc_screen(spark, bunched_dir, output_dir=str(tmp_path))
    clean_up = CleanupOptions(failure_list=str(tmp_path / "failure_list"))
    with pytest.raises(IncompleteOutputError, match="failure_list"):
        cycle.assess_cycle(spark, bunched_dir, clean_up=clean_up)


def test_qc_gated_cycle_publishes_only_units_passing_both_checks(
    spark, bunched_dir, tmp_path
):
    external_failures_csv = tmp_path / "outside.csv"
    external_failures_csv.write_text(
        '"","Pollutant.Pairs"\n1,B-E. coli\n2,C-E. coli\n3,C-E. coli\n4,D-pH\n'
    )
    gated_df = quality.qc_gated_cycle(
        spark,
        bunched_dir,
        output_dir=str(tmp_path),
        failures_csv=str(external_failures_csv),
    )
    assert_rows(
        gated_df.select(
            "au", "excluded_by", "published_assessment", "withheld_assessment"
        ),
        [
            ("D-B", "SCREEN", None, "FAIL"),
            ("B", "BOTH", None, "ATTAIN"),
            ("C", "OUTSIDE", None, "ATTAIN"),
            ("D", "NONE", "ATTAIN", None),
            (None, "NONE", "FAIL", None),
        ],
    )
    published_df = CycleFiles(Folder(spark, str(tmp_path))).read_verdicts()
    assert_rows(published_df.select("au"), [("D",), (None,)])
