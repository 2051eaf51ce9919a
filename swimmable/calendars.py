"""Season calendars that define the swimming season and the periods used to group samples."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from datetime import date, timedelta

_DAY = timedelta(1)
_A_LEAP_YEAR = 2000


class CalendarError(ValueError):
    """Raised when a calendar has invalid dates or periods."""


@dataclass(frozen=True)
class SeasonPeriod:
    """A season instance with explicit start and end dates, both inclusive."""

    name: str
    start: date
    end: date

    def __post_init__(self) -> None:
        if None in (self.name, self.start, self.end) or self.end < self.start:
            raise CalendarError(
                f"{self} needs a name, and a start that is not after its end"
            )

    def __str__(self) -> str:
        return f"{self.name} ({self.start} to {self.end})"


@dataclass(frozen=True)
class SeasonCalendar:
    """The date ranges of the PRIMARY season and of each season instance.

    Attributes:
        first_primary_day: Month and day on which the season starts each year, such as ``05-15``.
        last_primary_day: Last day of the season. If it is earlier than ``first_primary_day``, the
            season spans the year boundary.
        periods: Explicit season instances. By default, each yearly occurrence of a season is one
            instance. Periods never change a sample's season or limit, and must not overlap. All
            dates outside the periods are grouped into one additional instance.
    """

    first_primary_day: str = "05-01"
    last_primary_day: str = "09-30"
    periods: tuple[SeasonPeriod, ...] | None = None

    def __post_init__(self) -> None:
        self.primary_bounds()
        for earlier, later in itertools.pairwise(self._by_start()):
            if later.start <= earlier.end:
                raise CalendarError(f"the periods {earlier} and {later} overlap")

    def primary_bounds(self) -> tuple[int, int]:
        """Return the first and last PRIMARY day, each encoded as ``100 * month + day``."""
        return _day_code(self.first_primary_day), _day_code(self.last_primary_day)

    def gaps(self, start: date, end: date) -> list[tuple[date, date]]:
        """Return the inclusive date ranges between ``start`` and ``end`` that no period covers."""
        if self.periods is None:
            return []
        overlapping = [p for p in self._by_start() if start <= p.end and p.start <= end]
        ends = [start - _DAY, *(period.end for period in overlapping)]
        starts = [*(period.start for period in overlapping), end + _DAY]
        return [
            (a + _DAY, b - _DAY)
            for a, b in zip(ends, starts, strict=True)
            if b - a > _DAY
        ]

    def _by_start(self) -> list[SeasonPeriod]:
        return sorted(self.periods or (), key=lambda period: period.start)


def _day_code(month_day: str) -> int:
    try:
        parsed = date.fromisoformat(f"{_A_LEAP_YEAR}-{month_day}")
    except ValueError:
        raise CalendarError(
            f"{month_day!r} is not a month and day such as 05-15"
        ) from None
    return 100 * parsed.month + parsed.day
