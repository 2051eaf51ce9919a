"""Season expressions that use date arithmetic to avoid joining samples to a calendar table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swimmable.labels import PRIMARY, SECONDARY, SMALL_WATERSHED, STREAM
from swimmable.rules import Period, Rules


def in_period(date_col: str, period: Period) -> Column:
    return F.expr(
        f"{date_col} >= DATE '{period.start}' AND {date_col} <= DATE '{period.end}'"
    )


def season_of(date_col: str, rules: Rules) -> Column:
    """Return PRIMARY for dates in the swimming season and SECONDARY otherwise."""
    first, last = rules.calendar.primary_bounds()
    has_started, has_ended = _season_bounds_passed_sql(date_col, rules)
    is_primary = f"{has_started} {'AND' if first <= last else 'OR'} NOT {has_ended}"
    return F.expr(f"if({is_primary}, '{PRIMARY}', '{SECONDARY}')")


def watershed_season(rules: Rules) -> Column:
    """Return the season used to look up the single-sample limit.

    For small streams, PRIMARY is mapped to SMALL_WATERSHED.
    """
    is_small_stream = (
        f"site_type = '{STREAM}' AND ws_sqmi < {rules.small_watershed_sqmi}D"
    )
    return F.expr(
        f"if(season = '{PRIMARY}' AND {is_small_stream}, '{SMALL_WATERSHED}', season)"
    )


def calendar_season() -> Column:
    """Map SMALL_WATERSHED back to PRIMARY, reversing ``watershed_season``."""
    return F.expr(f"if(season = '{SMALL_WATERSHED}', '{PRIMARY}', season)")


def season_instance_id(date_col: str, rules: Rules) -> Column:
    """Return a sequential season instance id: odd for PRIMARY, even for SECONDARY."""
    return F.expr(_instance_id_sql(date_col, rules))


def instance_label(rules: Rules) -> Column:
    """Label ``instance`` with its configured period name, or as Primary1, Secondary1, etc."""
    if rules.calendar.periods is not None:
        names = F.lit([period.name for period in rules.calendar.periods]).cast(
            "array<string>"
        )
        return F.get(names, "instance")
    first_id = _instance_id_sql(f"DATE '{rules.period.start}'", rules)
    season_name = "if(instance % 2 = 0, 'Secondary', 'Primary')"
    return F.expr(f"{season_name} || string((instance - {first_id}) div 2 + 1)")


def month_labels(date_col: str) -> dict[str, Column]:
    """Return columns for the month number and a month-day label such as May-1."""
    month_day = F.expr(f"monthname({date_col}) || '-' || string(day({date_col}))")
    return {"month_num": F.month(date_col), "month_day": month_day}


def _instance_id_sql(date_sql: str, rules: Rules) -> str:
    first, last = rules.calendar.primary_bounds()
    has_started, has_ended = _season_bounds_passed_sql(date_sql, rules)
    # If the PRIMARY season spans the year boundary, the year starts on an odd id.
    return f"(2 * year({date_sql}) - {int(first > last)} + int({has_started}) + int({has_ended}))"


def _season_bounds_passed_sql(date_sql: str, rules: Rules) -> tuple[str, str]:
    """Return SQL predicates for date >= first and date > last PRIMARY day of the same year."""
    first, last = rules.calendar.primary_bounds()
    day_code = f"100 * month({date_sql}) + day({date_sql})"
    return f"({day_code} >= {first})", f"({day_code} > {last})"
