"""Tests for parsing dates, numbers and labels. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from swimmable.functions import text
from tests.compare import assert_rows
from tests.made_up import make_df

JULY_FOURTH = date(2019, 7, 4)

PARSE_CASES = {
    text.year_first_date: {
        **dict.fromkeys(
            ["2019-07-04", "2019/7/4", "20190704", "  2019-7-04 "], JULY_FOURTH
        ),
        "2020-02-29": date(2020, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2019-02-29", "20191301", "0000-01-01", "2019-07/04", "2019.07.04"]
        ),
        **dict.fromkeys(
            ["2019074", "2019-07", "7/4/2019", "2019-07-04\n", "2019-07-04T10:00"]
        ),
    },
    text.month_first_date: {
        **dict.fromkeys(["7/4/2019", "07-04-2019", " 07.04.2019 "], JULY_FOURTH),
        **dict.fromkeys(["7/4-2019", "7/4/19", "13/4/2019", "2/30/2019", "2019-07-04"]),
        **dict.fromkeys(["\t7/4/2019", "007/4/2019", "July 4, 2019", "７/4/2019"]),
    },
    text.plain_number: {
        "12": 12.0,
        " 007.50 ": 7.5,
        **dict.fromkeys(
            ["12.", ".5", "-1", "+1", "1e3", "1,200", "NaN", "12d", "<2", "1\n"]
        ),
    },
    text.number_or_bound: {
        "<2": 2.0,
        " >2419.6 ": 2419.6,
        "5": 5.0,
        "< 2": None,
        "<<2": None,
    },
    text.seconds_to_days: {
        **dict.fromkeys(["21600", "21600 secs", "21600.0secs", " 21600   secs "], 0.25),
        **dict.fromkeys(["6 hours", "21600 SECS", "secs", "-1 secs"]),
    },
}


@pytest.mark.parametrize("parse", PARSE_CASES, ids=lambda parse: parse.__name__)
def test_parses_valid_input_and_returns_null_otherwise(spark, parse):
    expected = PARSE_CASES[parse] | {"": None, None: None}
    input_df = make_df(spark, "raw string", [(raw,) for raw in expected])
    assert_rows(input_df.select("raw", parse("raw")), expected.items())


def test_strips_only_leading_and_trailing_whitespace(spark):
    expected = {"\t  E.  coli　\n": "E.  coli", "​E": "​E", " ": "", None: None}
    input_df = make_df(spark, "raw string", [(raw,) for raw in expected])
    assert_rows(input_df.select("raw", text.strip_whitespace("raw")), expected.items())


def test_label_formats_null_as_na_and_splits_on_every_hyphen(spark):
    input_df = make_df(spark, "a string, b string", [("x-1", None), ("", "y")])
    labels_df = input_df.select(text.pairing_label(["a", "b"]).alias("label"))
    split_df = labels_df.withColumns(
        text.split_label("label", ["first", "second", "third"])
    )
    assert_rows(split_df, [("x-1-NA", "x", "1", "NA"), ("-y", "", "y", None)])
