"""Test each quirk against hand-computed results, and quirk combinations against reference SQL."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from swimmable import Quirk
from swimmable.cli import main
from swimmable.labels import LAKE, STREAM
from swimmable.plans import audit, audit_sql, legacy, review, review_sql
from swimmable.plans.cycle import assess_cycle
from swimmable.plans.inputs import FULL_CLEANUP, CleanupOptions
from swimmable.plans.legacy import assess_legacy_cycle
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder, StaleStateError
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import (
    FIRST_OF_MAY,
    make_daily_measurements,
    make_measurement,
    write_tables,
)
from tests.scale import collect_task_metrics

# One tuple per station: (unit, site type, watershed area, ORW flag, start date, daily results).
# Only the last two stations have overlapping windows.
STATIONS = [
    ("brook", STREAM, 5.0, "N", FIRST_OF_MAY, [3000.0] * 8),
    ("icy", STREAM, 50.0, "Y", date(2019, 1, 1), [700.0] * 5),
    ("old lake", "LAKES", 50.0, "N", date(2018, 6, 1), [400.0] * 8),
    ("new lake", LAKE, 50.0, "N", date(2019, 6, 1), [10.0] * 5),
    ("leap", STREAM, 50.0, "N", date(2020, 2, 25), [3000.0] * 8),
    ("gappy", STREAM, 50.0, "N", FIRST_OF_MAY, [500.0] * 8 + [float("nan")]),
    ("sparse", STREAM, 50.0, "Y", date(2020, 6, 1), [200.0, None, 200.0, -1.0, 200.0]),
    ("mixed", STREAM, 50.0, "N", FIRST_OF_MAY, [10.0] * 8),
    ("mixed", STREAM, 50.0, "Y", FIRST_OF_MAY, [500.0]),
    ("long", STREAM, 50.0, "Y", date(2022, 6, 1), [290.0] * 5 + [1.0] * 5),
    ("short", STREAM, 50.0, "Y", date(2022, 5, 2), [10.0] * 5),
]

# Expected changes per quirk: (unit, season, site type, method, corrected verdict, quirk verdict).
EFFECTS = {
    "WATERSHED": [("brook", "SECONDARY_WS", STREAM, "IS", "FAIL", "UNASSESSED")],
    "WINTER": [("icy", "SECONDARY", STREAM, "GM", "FAIL", None)],
    "LAKE_LABEL": [
        ("old lake", "PRIMARY", LAKE, "IS", "FAIL", None),
        ("old lake", "PRIMARY", LAKE, "GM", "FAIL", None),
        ("old lake", "PRIMARY", "LAKES", "IS", None, "UNASSESSED"),
        ("old lake", "PRIMARY", "LAKES", "GM", None, "FAIL"),
        ("new lake", "PRIMARY", LAKE, "GM", "ATTAIN", None),
    ],
    # The first window of "long" also counts the last sample of "short", so it extends too far back.
    "WINDOW": [("long", "PRIMARY", STREAM, "GM", "FAIL", "ATTAIN")],
    "LEAP_DAY": [("leap", "SECONDARY", STREAM, "IS", "FAIL", None)],
    "MISSING": [
        ("gappy", "PRIMARY", STREAM, "IS", "FAIL", "ATTAIN"),
        ("sparse", "PRIMARY", STREAM, "GM", None, "FAIL"),
    ],
    "UNIT_MINIMUM": [("mixed", "PRIMARY", STREAM, "IS", None, "FAIL")],
}
# With all quirks enabled, a missing limit yields ATTAIN instead of UNASSESSED.
EFFECTS["ALL"] = [
    (*row, "ATTAIN" if verdict == "UNASSESSED" else verdict)
    for rows in EFFECTS.values()
    for *row, verdict in rows
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        "sites": [],
        "station_units": [],
        "measurements": [],
        "legacy_samples": [],
    }
    for i, (unit, site_type, area, orw, start_date, values) in enumerate(STATIONS):
        tables["sites"].append((f"S{i}", site_type))
        tables["station_units"].append((f"S{i}", unit, area, orw))
        tables["measurements"] += make_daily_measurements(
            100 * i, f"S{i}", values, start_date
        )
        tables["legacy_samples"] += [
            (
                unit,
                f"S{i}",
                f"{start_date + timedelta(offset):%m/%d/%Y}",
                "",
                value,
                site_type,
                orw,
                area,
            )
            for offset, value in enumerate(values)
        ]
    return write_tables(tmp_path_factory.mktemp("quirks"), **tables)


@pytest.fixture(scope="module")
def attribution(spark, data_dir):
    return spark.createDataFrame(audit.quirk_attribution(spark, data_dir).toArrow())


@pytest.mark.parametrize("name", EFFECTS)
def test_quirk_changes_only_expected_verdicts(attribution, name):
    assert_rows(
        attribution.filter(f"quirk = '{name}'").drop("quirk", "orw"), EFFECTS[name]
    )


def test_per_sample_window_widths_and_means_with_quirks(spark, data_dir):
    detail_df = audit.geometric_mean_detail_as_written(spark, data_dir)
    expected = [
        *(
            (unit, n, None, None, None)
            for unit in ("long", "sparse")
            for n in range(1, 5)
        ),
        ("sparse", 5, 4, 5, 200.0),
        ("long", 5, 4, 6, None),
        *(("long", n, 4, n, 290.0 ** (5 / n)) for n in range(6, 11)),
    ]
    actual_df = detail_df.select("au", "sample_num", "lag_days", "width", "roll_geo")
    assert_rows(actual_df.filter("au IN ('long', 'sparse')"), expected)


def test_assess_cycle_as_written_applies_quirks(spark, data_dir):
    verdicts_df = audit.assess_cycle_as_written(spark, data_dir)
    expected = [
        ("brook", "SECONDARY_WS", STREAM, "N", "ATTAIN", "IS"),
        ("old lake", "PRIMARY", "LAKES", "N", "ATTAIN", "IS"),
        ("old lake", "PRIMARY", "LAKES", "N", "FAIL", "GM"),
        ("gappy", "PRIMARY", STREAM, "N", "ATTAIN", "IS"),
    ]
    assert_rows(
        verdicts_df.filter("au IN ('brook', 'icy', 'old lake', 'new lake', 'gappy')"),
        expected,
    )


@pytest.mark.parametrize("name", EFFECTS)
def test_quirk_has_same_effect_on_legacy_table(spark, data_dir, name):
    def collect_verdicts(quirks: Quirk) -> dict[tuple, str]:
        rows = assess_legacy_cycle(spark, data_dir, quirks=quirks).collect()
        return {
            (r.au, r.season, r.site_type, r.method, r.orw): r.assessment for r in rows
        }

    corrected = collect_verdicts(Quirk.NONE)
    with_quirk = collect_verdicts(Quirk[name])
    changed_keys = {key for key, _ in corrected.items() ^ with_quirk.items()}
    assert {(*k[:4], corrected.get(k), with_quirk.get(k)) for k in changed_keys} == set(
        EFFECTS[name]
    )


# Pairwise coverage: for each enabled quirk, every other quirk is tested both on and off.
@pytest.mark.parametrize(
    "names",
    [
        "WATERSHED WINTER LAKE_LABEL WINDOW",
        "WATERSHED LEAP_DAY MISSING UNIT_MINIMUM",
        "WINTER LAKE_LABEL LEAP_DAY MISSING",
        "WINTER WINDOW MISSING UNIT_MINIMUM",
        "LAKE_LABEL WINDOW LEAP_DAY UNIT_MINIMUM",
    ],
)
def test_quirk_combinations_match_sql(spark, awkward_dir, names):
    verdicts_df = assess_cycle(spark, awkward_dir, quirks=Quirk.named(names.split()))
    assert_matches_sql(
        verdicts_df, audit_sql.quirk_verdicts_sql(*names.split()), awkward_dir
    )


def test_cli_enables_quirks(spark, data_dir, tmp_path):
    options = ["--output-dir", str(tmp_path), "--quirks", "WATERSHED", "MISSING"]
    assert main(["assess_cycle", data_dir, *options]) == 0
    rates_df = CycleFiles(Folder(spark, str(tmp_path))).read_rates()
    assert_rows(
        rates_df.filter("pairing LIKE 'brook%'").drop("pairing"),
        [(8, None, None, "ATTAIN")],
    )


def test_review_inherits_cycle_quirks_and_rejects_mismatch(spark, data_dir, tmp_path):
    assess_cycle(spark, data_dir, output_dir=str(tmp_path), quirks=Quirk.UNIT_MINIMUM)
    extract_df = review.review_extract_is(spark, data_dir, cycle_dir=str(tmp_path))
    expected = [("N", 10.0)] * 8 + [("Y", 500.0)]
    assert_rows(
        extract_df.filter("au = 'mixed'").select("orw", "result_value"), expected
    )
    with pytest.raises(StaleStateError, match="the quirks UNIT_MINIMUM, not WINTER"):
        review.review_extract_is(
            spark, data_dir, cycle_dir=str(tmp_path), quirks=Quirk.WINTER
        )


@pytest.mark.parametrize(
    "job", [review.review_extract_gm, legacy.legacy_review_extract_gm]
)
def test_extract_window_widths_include_unreviewed_units(spark, data_dir, tmp_path, job):
    (listings_path := tmp_path / "listed.csv").write_text("AU\nlong\n")
    windows_df = job(
        spark, data_dir, quirks=Quirk.WINDOW, listings_csv=str(listings_path)
    )
    expected = [(None, None)] * 4 + [
        (4, None),
        *((4, 290.0 ** (5 / n)) for n in range(6, 11)),
    ]
    assert_rows(
        windows_df.filter("au IN ('long', 'short')").select("lag_days", "roll_geo"),
        expected,
    )


@pytest.mark.parametrize(
    "quirks", [Quirk.ALL, ~Quirk.WINDOW], ids=["all", "own windows"]
)
def test_both_extracts_apply_quirks(spark, awkward_dir, either_scale, quirks):
    extracts_df = review.review_published_cycle(
        spark, awkward_dir, clean_up=CleanupOptions(), quirks=quirks
    )
    assert_matches_sql(
        extracts_df,
        review_sql.extracts_with_quirks_sql(*(q.name for q in quirks)),
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("of_cycle", "of_review", "named"),
    [
        (FULL_CLEANUP, CleanupOptions(recode_aliases=True), []),
        (FULL_CLEANUP, CleanupOptions(), ["recode_aliases"]),
        (CleanupOptions(), FULL_CLEANUP, ["exclude_qc_failures, recode_aliases"]),
    ],
)
def test_review_warns_when_cleanup_mismatch_affects_samples(
    spark, data_dir, tmp_path, caplog, of_cycle, of_review, named
):
    assess_cycle(spark, data_dir, output_dir=str(tmp_path), clean_up=of_cycle)
    review.review_spot_check_sample(
        spark, data_dir, cycle_dir=str(tmp_path), clean_up=of_review
    )
    assert [
        record.args[-1] for record in caplog.records if record.levelname == "WARNING"
    ] == named


def test_scenarios_share_sample_scans(spark, tmp_path):
    n_samples = 5_000
    data_dir = write_tables(
        tmp_path,
        sites=[("S", STREAM)],
        station_units=[("S", "brook", 5.0, "N")],
        measurements=[
            make_measurement(n, "S", FIRST_OF_MAY, 3000.0) for n in range(n_samples)
        ],
    )

    def run_attribution() -> None:
        scenarios = ["WATERSHED|MISSING", "WATERSHED", "WINTER"]
        changes_df = audit.quirk_attribution(spark, data_dir, scenarios=scenarios)
        expected = [
            ("WATERSHED|MISSING", "FAIL", "ATTAIN"),
            ("WATERSHED", "FAIL", "UNASSESSED"),
        ]
        assert_rows(changes_df.select("quirk", "corrected", "with_quirk"), expected)

    assert (
        round(collect_task_metrics(spark, run_attribution).rows_read / n_samples) == 3
    )
