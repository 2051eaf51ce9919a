"""Compatibility flags for the original rules' deviations from the standard."""

from __future__ import annotations

import enum
import functools
import operator
from collections.abc import Iterable


class Quirk(enum.Flag):
    """Flags that each re-enable one legacy bug. Use them individually or combine them with ``|``.

    Attributes:
        WATERSHED: Small watersheds have no single-sample limit in summer.
        WINTER: Geometric means produce no verdict in the SECONDARY season.
        LAKE_LABEL: LAKES is not recoded. It has no single-sample limit, but is the only label
            that the geometric mean method recognizes as a lake.
        WINDOW: The number of a pairing's rows included in a mean is the network-wide sample count
            for the window.
        LEAP_DAY: 29 February has no season, and therefore no limit.
        MISSING: Samples count regardless of their result. A missing result or limit gives a null
            rate, which is treated as ATTAIN. Means skip missing and negative results.
        UNIT_MINIMUM: If one pairing meets the minimum, that instance qualifies for the whole unit.
    """

    NONE = 0
    WATERSHED = enum.auto()
    WINTER = enum.auto()
    LAKE_LABEL = enum.auto()
    WINDOW = enum.auto()
    LEAP_DAY = enum.auto()
    MISSING = enum.auto()
    UNIT_MINIMUM = enum.auto()
    ALL = WATERSHED | WINTER | LAKE_LABEL | WINDOW | LEAP_DAY | MISSING | UNIT_MINIMUM

    @classmethod
    def named(cls, names: Iterable[str]) -> Quirk:
        """Combine the named quirks into a single flag value."""
        return functools.reduce(operator.or_, (cls[name] for name in names), cls.NONE)
