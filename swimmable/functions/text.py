"""String parsing and labelling expressions. Malformed input returns null instead of raising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from swimmable.labels import PAIRING

SECONDS_PER_DAY = 86_400

_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_YEAR = r"(?<year>(?!0000)[0-9]{4})"
_MONTH = r"(?<month>[0-9]{1,2})"
_DAY = r"(?<day>[0-9]{1,2})"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def equals_ignore_case(name: str, text: str) -> Column:
    """Check whether a column equals ``text``, ignoring case.

    The first-letter filter is pushed down to the scan, which can then skip non-matching row groups.
    Exact matches short-circuit, so the regex only runs on the rare nonstandard spelling.
    """
    prefixes = (quoted(text[:1].upper()), quoted(text[:1].lower()))
    prefix_filter = " OR ".join(f"startswith({name}, {prefix})" for prefix in prefixes)
    pattern = quoted(rf"(?i{'' if text.isascii() else 'u'})\A\Q{text}\E\z")
    return F.expr(
        f"({prefix_filter}) AND ({name} = {quoted(text)} OR {name} RLIKE {pattern})"
    )


def strip_whitespace(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(name, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def year_first_date(name: str) -> Column:
    """Parse a year-first date such as 2022-07-04, 2022/7/4 or 20220704."""
    delimited = rf"{_YEAR}(?<mark>[-/]){_MONTH}\k<mark>{_DAY}"
    compact = rf"{_YEAR}(?<month>[0-9]{{2}})(?<day>[0-9]{{2}})"
    return F.coalesce(_parse_date(name, delimited), _parse_date(name, compact))


def month_first_date(name: str) -> Column:
    """Parse a month-first date such as 7/4/2019, 07-04-2019 or 07.04.2019."""
    return _parse_date(name, rf"{_MONTH}(?<mark>[-/.]){_DAY}\k<mark>{_YEAR}")


def plain_number(name: str) -> Column:
    """Parse an integer or decimal with no sign, exponent or thousands separator."""
    return _parse_number(name, f"({_NUMBER})")


def number_or_bound(name: str) -> Column:
    """Parse a plain number, or the bound of a censored value such as <10 or >2419.6."""
    return _parse_number(name, f"[<>]?({_NUMBER})")


def censored_side(name: str) -> Column:
    """Return -1 for a left-censored result (<), 1 for a right-censored result (>), else 0."""
    qualifier = F.substring(F.ltrim(name), 1, 1)
    return F.when(qualifier == "<", -1).when(qualifier == ">", 1).otherwise(0)


def seconds_to_days(name: str) -> Column:
    """Parse a duration in seconds, such as 21600 or 21600 secs, and convert it to days."""
    return _parse_number(name, f"({_NUMBER})(?: *secs)?") / SECONDS_PER_DAY


def pairing_label(columns: Sequence[str] = PAIRING) -> Column:
    """Build a hyphen-delimited pairing label with NA for nulls. For display only, not grouping."""
    return F.array_join(
        F.array(*(F.expr(f"string({name})") for name in columns)), "-", "NA"
    )


def split_label(name: str, output_cols: Sequence[str]) -> dict[str, Column]:
    """Map the leading parts of a hyphenated label to ``output_cols``. Missing parts are null."""
    parts = F.split(name, "-")
    return {col_name: F.get(parts, index) for index, col_name in enumerate(output_cols)}


def _parse_date(name: str, pattern: str) -> Column:
    text = F.trim(name)
    anchored_pattern = rf"\A{pattern}\z"
    iso_date = F.regexp_replace(text, anchored_pattern, "${year}-${month}-${day}")
    return F.when(text.rlike(anchored_pattern), iso_date.try_cast("date"))


def _parse_number(name: str, pattern: str) -> Column:
    return F.regexp_extract(F.trim(name), rf"\A{pattern}\z", 1).try_cast("double")
