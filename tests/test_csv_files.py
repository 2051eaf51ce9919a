"""Tests for CSV file formatting and write/read round trips."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from swimmable.plans.quality import load_qc_failures_csv
from swimmable.sources.csv_files import (
    read_csv,
    read_prior_listings_csv,
    read_qc_failures_csv,
    write_csv,
)
from swimmable.sources.cycle_files import CycleFiles
from swimmable.sources.folders import Folder
from swimmable.sources.tables import SchemaError
from tests.compare import assert_rows
from tests.made_up import make_df

EDGE_CASE_TEXT = st.none() | st.text(' ,"\\\r\n\t#NAé\U0001f30a', max_size=6)
EDGE_CASE_ROWS = st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=60)


def read_csv_contents(folder: Path) -> list[str]:
    return [path.read_text() for path in sorted(folder.glob("*.csv"))]


def test_rates_csv_quotes_strings_but_not_numbers_or_nulls(spark, tmp_path):
    schema = (
        "au string, season string, site_type string, orw string,"
        " n_sample bigint, n_exceed bigint, exceed_rate double, assessment string"
    )
    pairing_key = ("A", "PRIMARY", "River/Stream", "N")
    rates = [
        (*pairing_key, 9, 5, 5 / 9, "FAIL"),
        (*pairing_key, 8, 2, 0.25, "FAIL"),
        (*pairing_key, 8, 8, 1.0, "FAIL"),
        (*pairing_key, 49, 0, 0.0, "ATTAIN"),
        (*pairing_key, 30_000_000, 1, 1 / 30_000_000, "ATTAIN"),
        ('Mill "Pond", upper', "PRIMARY", "Spring", None, 8, None, None, "UNASSESSED"),
    ]
    CycleFiles(Folder(spark, str(tmp_path))).write_rates(
        make_df(spark, schema, rates).coalesce(1)
    )
    assert read_csv_contents(tmp_path / "rates") == [
        '"bact_pairing","n_sample","n_exceed","exceed_rate","ASSESSMENT"\n'
        '"A-PRIMARY-River/Stream-N",9,5,0.555555555555556,"FAIL"\n'
        '"A-PRIMARY-River/Stream-N",8,2,0.25,"FAIL"\n'
        '"A-PRIMARY-River/Stream-N",8,8,1,"FAIL"\n'
        '"A-PRIMARY-River/Stream-N",49,0,0,"ATTAIN"\n'
        '"A-PRIMARY-River/Stream-N",30000000,1,0.0000000333333333333333,"ATTAIN"\n'
        '"Mill ""Pond"", upper-PRIMARY-Spring-NA",8,NA,NA,"UNASSESSED"\n'
    ]


def test_each_part_file_has_one_header(spark, tmp_path):
    df = make_df(spark, "n int, day date", [(n, date(2021, 5, 1)) for n in range(40)])
    for name, partitioned_df in {"local": df, "shuffled": df.repartition(3)}.items():
        write_csv(partitioned_df, Folder(spark, str(tmp_path / name)))
        contents = read_csv_contents(tmp_path / name)
        assert all(
            text.startswith('"n","day"\n') and text.count('"n"') == 1
            for text in contents
        )
        assert sum(text.count(",2021-05-01\n") for text in contents) == 40


def test_empty_dataframe_overwrites_output_with_header_only(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "gaps"))
    df = make_df(spark, "au string, season string", [("A", "PRIMARY")])
    write_csv(df, folder, ["AU", "Season"])
    write_csv(df.filter("au = 'B'"), folder, ["AU", "Season"])
    assert read_csv_contents(tmp_path / "gaps") == ['"AU","Season"\n']
    assert read_csv(folder, "au string, season string").count() == 0


@settings(max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate])
@given(rows=EDGE_CASE_ROWS)
def test_round_trip_preserves_strings_except_null_markers(
    spark, tmp_path_factory, rows
):
    schema = "pollutant_pairs string, qc_reason string"
    folder = Folder(spark, str(tmp_path_factory.mktemp("csv")))
    write_csv(make_df(spark, schema, rows), folder)

    def replace_with_null(*null_markers: str) -> list[list]:
        return [
            [None if cell in null_markers else cell for cell in row] for row in rows
        ]

    assert_rows(read_csv(folder, schema), replace_with_null("NA"))
    assert_rows(read_qc_failures_csv(spark, folder.path), replace_with_null("NA", ""))


def test_qc_failures_csv_supports_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "failures.csv"
    path.write_bytes(
        b"Pollutant Pairs,Reason\r\nA-E. coli,few\r\nA-E. coli-2,NA\r\n"
        b'" B-Solids, total","see ""notes"""\r\nNA,x\r\n,y\r\n'
    )
    expected = [
        ("A", "E. coli", 2, 1, True),
        (" B", "Solids, total", 1, 0, False),
        (None, None, 2, 0, False),
    ]
    assert_rows(
        load_qc_failures_csv(spark, str(tmp_path), failures_csv=str(path)), expected
    )


@pytest.mark.parametrize(
    "text",
    [
        "Pollutant.Pairs\nA-E. coli\n",
        '"","Pollutant.Pairs"\n"1","A-E. coli"\n',
        "\ufeffNote,qc_reason,POLLUTANT_PAIRS,Note\nB-E. coli,few,A-E. coli,C-E. coli\n",
    ],
    ids=["alone", "after row numbers", "among others"],
)
def test_qc_failures_column_is_resolved_by_header_name(spark, tmp_path, text):
    (path := tmp_path / "failures.csv").write_text(text)
    assert_rows(
        read_qc_failures_csv(spark, str(path)).select("pollutant_pairs"),
        [("A-E. coli",)],
    )


@pytest.mark.parametrize("text", ["Unit,Reason\nA-E. coli,few\n", ""])
def test_rejects_qc_failures_csv_missing_required_column(spark, tmp_path, text):
    (path := tmp_path / "failures.csv").write_text(text)
    with pytest.raises(SchemaError, match="0 columns are headed pollutant_pairs"):
        read_qc_failures_csv(spark, str(path))


def test_header_only_qc_failures_csv_returns_no_rows(spark, tmp_path):
    path = tmp_path / "failures.csv"
    path.write_bytes(b"pollutant_pairs,qc_reason\r\n")
    assert read_qc_failures_csv(spark, str(path)).count() == 0


def test_prior_listings_csv_requires_only_au_column(spark, tmp_path):
    path = tmp_path / "listings.csv"
    path.write_text("Note,AU,Year\nmurky,A,2020\n")
    assert_rows(read_prior_listings_csv(spark, str(path)), [("A",)])
    path.write_text("Note,Unit\nmurky,A\n")
    with pytest.raises(SchemaError, match="au is missing"):
        read_prior_listings_csv(spark, str(path))
