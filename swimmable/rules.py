"""Assessment configuration: period of record, seasons, minimum counts and limits."""

from __future__ import annotations

import json
import tomllib
from calendar import monthrange
from dataclasses import asdict, dataclass, replace
from datetime import date

from swimmable.calendars import SeasonCalendar, SeasonPeriod
from swimmable.labels import (
    LAKE,
    ORDINARY,
    OUTSTANDING,
    PRIMARY,
    SECONDARY,
    SMALL_WATERSHED,
    STREAM,
)

YEARS_BETWEEN_CYCLES = 2


@dataclass(frozen=True)
class Period:
    """An inclusive range of sampling dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def of_cycle(cls, cycle_year: int) -> Period:
        """Return the five-year period ending on 31 March of the year before the cycle."""
        return cls(date(cycle_year - 6, 4, 1), date(cycle_year - 1, 3, 31))

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1


@dataclass(frozen=True)
class Limit:
    """A limit in organisms per 100 mL and the waters it applies to. None matches any value."""

    value: float
    season: str
    site_type: str | None = None
    orw: str | None = None

    def covers(
        self, season: str | None, site_type: str | None, orw: str | None
    ) -> bool:
        matches_water_body = self.site_type in (None, site_type) and self.orw in (
            None,
            orw,
        )
        return matches_water_body and self.season == season


# The E. coli standard for single samples. The first matching entry applies.
SAMPLE_LIMITS = (
    Limit(410, PRIMARY, STREAM, ORDINARY),
    Limit(2050, SECONDARY, STREAM, ORDINARY),
    Limit(298, PRIMARY, STREAM, OUTSTANDING),
    Limit(1490, SECONDARY, STREAM, OUTSTANDING),
    Limit(298, PRIMARY, LAKE),
    Limit(1490, SECONDARY, LAKE),
    Limit(2050, SMALL_WATERSHED),
)

# The E. coli standard for geometric means.
GEOMEAN_LIMITS = (Limit(126, PRIMARY), Limit(630, SECONDARY))


@dataclass(frozen=True)
class Rules:
    """Assessment settings that can vary between cycles or standards.

    Attributes:
        cycle_year: Identifies the cycle in listings.
        period: The period of record; only samples dated within it are assessed.
        history: The date range used to fit trends and models; excludes placeholder dates.
        parameter: The analyte to assess, matched case-insensitively.
        usable_flag: The flag value that marks a result as usable, matched case-insensitively.
        qc_pollutant: The analyte's name in the list of QC failures.
        calendar: The swimming season dates and the season instances.
        small_watershed_sqmi: Drainage area below which a stream gets the small-watershed limit.
        sample_limits: Limits for single samples, in order of precedence.
        min_season_samples: Minimum samples per season instance for the individual sample method.
        failing_rate: Exceedance rate at or above which a pairing fails.
        geomean_limits: Limits for geometric means, in order of precedence.
        min_window_samples: Minimum samples per window for its geometric mean to be assessed.
        window_days: Window lookback in days; the window also includes the sample date.
    """

    cycle_year: int = 2024
    period: Period = Period.of_cycle(2024)
    history: Period = Period(date(2015, 1, 1), date(2024, 12, 31))
    parameter: str = "Escherichia coli"
    usable_flag: str = "USE"
    qc_pollutant: str = "E. coli"
    calendar: SeasonCalendar = SeasonCalendar()
    small_watershed_sqmi: float = 10.0
    sample_limits: tuple[Limit, ...] = SAMPLE_LIMITS
    min_season_samples: int = 8
    failing_rate: float = 0.25
    geomean_limits: tuple[Limit, ...] = GEOMEAN_LIMITS
    min_window_samples: int = 5
    window_days: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.failing_rate <= 1:
            raise ValueError("failing_rate must be above 0 and at most 1")
        if min(self.min_season_samples, self.min_window_samples) < 1:
            raise ValueError("minimum sample counts must be at least 1")
        if self.window_days < 0:
            raise ValueError("window_days must not be negative")
        if not self.sample_limits:
            raise ValueError("sample_limits must hold at least one limit")
        for season in (PRIMARY, SECONDARY):
            if not any(
                limit.covers(season, None, None) for limit in self.geomean_limits
            ):
                raise ValueError(f"geomean_limits must cover every water in {season}")

    @property
    def previous_cycle_year(self) -> int:
        return self.cycle_year - YEARS_BETWEEN_CYCLES

    def for_cycle(self, cycle_year: int) -> Rules:
        """Return a copy of these rules with the given cycle's year and period of record."""
        return replace(self, cycle_year=cycle_year, period=Period.of_cycle(cycle_year))

    @classmethod
    def from_toml(cls, text: str) -> Rules:
        """Parse rules from TOML whose keys are the attribute names. Missing keys use the defaults.

        If ``cycle_year`` is set without ``period``, that cycle's default period is used.
        ``primary_months = [5, 9]`` is shorthand for a PRIMARY season of May through September.
        """
        settings = tomllib.loads(text)
        for name in settings.keys() & {"period", "history"}:
            settings[name] = Period(**settings[name])
        for name in settings.keys() & {"sample_limits", "geomean_limits"}:
            settings[name] = tuple(Limit(**entry) for entry in settings[name])
        calendar = settings.get("calendar", {})
        if "primary_months" in settings:
            first_month, last_month = settings.pop("primary_months")
            calendar["first_primary_day"] = f"{first_month:02}-01"
            calendar["last_primary_day"] = (
                f"{last_month:02}-{monthrange(2000, last_month)[1]}"
            )
        if "periods" in calendar:
            calendar["periods"] = tuple(
                SeasonPeriod(**entry) for entry in calendar["periods"]
            )
        settings["calendar"] = SeasonCalendar(**calendar)
        if "cycle_year" in settings:
            settings.setdefault("period", Period.of_cycle(settings["cycle_year"]))
        return cls(**settings)

    def to_toml(self) -> str:
        """Serialize all settings to TOML that round-trips through ``from_toml``."""
        return "".join(f"{pair}\n" for pair in _format_toml_pairs(asdict(self)))


def _format_toml_pairs(settings: dict[str, object]) -> list[str]:
    return [
        f"{name} = {_format_toml_value(value)}"
        for name, value in settings.items()
        if value is not None
    ]


def _format_toml_value(value: object) -> str:
    if isinstance(value, dict):
        return "{ " + ", ".join(_format_toml_pairs(value)) + " }"
    if isinstance(value, tuple):
        return (
            "[\n"
            + "".join(f"    {_format_toml_value(entry)},\n" for entry in value)
            + "]"
        )
    if isinstance(value, str):
        # TOML uses JSON's string escapes, but also requires DEL to be escaped.
        return json.dumps(value, ensure_ascii=False).replace("\x7f", r"\u007f")
    return str(value)


DEFAULT_RULES = Rules()
