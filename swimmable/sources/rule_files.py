"""Persist the rules used to compute stored results as a TOML file alongside them.

Seasons, instance numbers and exceedance counts are only valid under the rules that produced them.
Any job that extends or explains stored results first checks its rules against the recorded ones.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.sources.folders import Folder, StaleStateError

# Spark readers ignore files whose names start with an underscore.
RULES_FILE = "_rules.toml"
SWITCHES_FILE = "_switches.json"
_DRAFT = "_rules.draft"


@dataclass(frozen=True)
class CycleFlags:
    """The quirks and named clean-up steps enabled for a cycle, in addition to its rules."""

    quirks: Quirk = Quirk.NONE
    clean_ups: frozenset[str] = frozenset()

    @classmethod
    def load(cls, folder: Folder) -> CycleFlags | None:
        """Load the flags saved in ``folder``, or return ``None`` if there are none."""
        if not folder.has(SWITCHES_FILE):
            return None
        payload = json.loads(folder.read_text(SWITCHES_FILE))
        return cls(Quirk.named(payload["quirks"]), frozenset(payload["clean_ups"]))

    def save(self, folder: Folder) -> None:
        payload = {
            "quirks": [quirk.name for quirk in self.quirks],
            "clean_ups": sorted(self.clean_ups),
        }
        folder.write_text(SWITCHES_FILE, json.dumps(payload))


def bind_rules(folder: Folder, rules: Rules, *, free: Collection[str] = ()) -> None:
    """Save the rules if the folder has none yet; otherwise validate them with ``require_rules``."""
    if folder.has(RULES_FILE):
        require_rules(folder, rules, free=free)
    else:
        folder.write_text(_DRAFT, rules.to_toml())
        folder.rename(_DRAFT, RULES_FILE)


def require_rules(folder: Folder, rules: Rules, *, free: Collection[str] = ()) -> None:
    """Raise ``StaleStateError`` if the recorded rules differ, ignoring the settings in ``free``."""
    if not folder.has(RULES_FILE):
        return
    recorded = vars(Rules.from_toml(folder.read_text(RULES_FILE)))
    changed = {
        name for name, value in vars(rules).items() if value != recorded[name]
    } - set(free)
    if changed:
        raise StaleStateError(
            f"{folder.path} was made under rules that differ in {', '.join(sorted(changed))};"
            f" use those in its {RULES_FILE}, or another folder"
        )
