"""Assess lakes and streams against their bacteria standards using monitoring samples."""

from swimmable.calendars import SeasonCalendar, SeasonPeriod
from swimmable.quirks import Quirk
from swimmable.rules import DEFAULT_RULES, Limit, Period, Rules

__all__ = [
    "DEFAULT_RULES",
    "Limit",
    "Period",
    "Quirk",
    "Rules",
    "SeasonCalendar",
    "SeasonPeriod",
]
