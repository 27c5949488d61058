"""License detection rules, loaded from ``license_rules.txt``."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple

# Ordered from weakest to strongest evidence.
PRIORITIES = {"phrase": 1, "name": 2, "version": 3, "wording": 4, "link": 5}
TOP_PRIORITY = max(PRIORITIES.values())

# Expansions for ``{...}`` placeholders in patterns. Punctuation is stripped before matching, so "v2.0" becomes "v2 0".
_SHORTHANDS = {
    "{license}": "licen[cs]e",
    "{under}": "(?:licen[cs]ed|released|distributed|available|published) under(?: the terms of)?(?: the| an?)?",
    "{v}": "(?:version |ver |v ?)?",
    "{later}": "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "{cc}": "(?:cc|creative commons)",
    "{nc}": "non ?commercial",
    "{nd}": "no ?deriv(?:s|atives|ative works)",
    "{sa}": "share ?alike",
    "{fsf}": "as published by the free software foundation (?:either )?",
}


class LicenseRule(NamedTuple):
    """A Java regex over lowercase words separated by single spaces, with a keyword that every match contains."""

    label: str
    keyword: str
    pattern: str
    priority: int


def parse_rules(rules_text: str) -> tuple[LicenseRule, ...]:
    """Parse one rule per line (priority, label, keyword, pattern), skipping blank lines and ``#`` comments."""
    rules = []
    for line in rules_text.splitlines():
        if line.strip() and not line.startswith("#"):
            priority, label, keyword, pattern = line.strip().split(maxsplit=3)
            for placeholder, expansion in _SHORTHANDS.items():
                pattern = pattern.replace(placeholder, expansion)
            rules.append(LicenseRule(label, keyword, pattern, PRIORITIES[priority]))
    return tuple(rules)


# The three most common phrases, which identify a license family at best.
BASE_RULES = (
    LicenseRule("cc-by", "cc", "cc by", PRIORITIES["phrase"]),
    LicenseRule("gpl", "general", "general public license", PRIORITIES["phrase"]),
    LicenseRule("reserved", "reserved", "all rights reserved", PRIORITIES["phrase"]),
)

DEFAULT_RULES = BASE_RULES + parse_rules(
    (files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
)
