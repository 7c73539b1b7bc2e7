"""US state names and their postal codes."""

import string
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    translate,
    when,
    zip_with,
)

from venuemill.functions.text import or_default

# USPS codes of the 50 states and the District of Columbia.
STATE_CODES = {
    "Alabama": "AL",
    "Alaska": "AK",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "Florida": "FL",
    "Georgia": "GA",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Pennsylvania": "PA",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virginia": "VA",
    "Washington": "WA",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
    "District of Columbia": "DC",
}

# Used to build explicit word boundaries, because ``\b`` behaves differently across Java versions.
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Dotted and dotless i, the Kelvin sign and the long s also match ASCII letters in case-insensitive mode.
_CASE_FOLD_SOURCE = string.ascii_lowercase + "\u0130\u0131\u212a\u017f"
_CASE_FOLD_TARGET = string.ascii_uppercase + "IIKS"


def is_state_code(text: Column) -> Column:
    return text.isin(*STATE_CODES.values())


def _build_names_pattern(names: Iterable[str]) -> str:
    """Build a regex matching the names as whole words. Grouping by first letter makes it about three times as fast."""
    by_initial = groupby(sorted(names), lambda name: name[0])
    alternatives = "|".join(
        f"{initial}(?:{'|'.join(name[1:] for name in group)})"
        for initial, group in by_initial
    )
    return rf"(?<!{WORD_CHARACTER})(?=\p{{L}}{{3}})(?iu:{alternatives})(?!{WORD_CHARACTER})"


def abbreviate_states(text: Column, names: Iterable[str] = STATE_CODES) -> Column:
    """Replace the given state names with their postal codes in one pass, matching whole words case-insensitively."""
    pattern = _build_names_pattern(names)
    codes = expr(
        "map({})".format(
            ", ".join(
                f"'{name.upper()}', '{code}'" for name, code in STATE_CODES.items()
            )
        )
    )
    segments = zip_with(
        split(text, pattern),
        regexp_extract_all(text, lit(pattern), 0),
        lambda prefix, name: concat(
            prefix,
            or_default(codes[translate(name, _CASE_FOLD_SOURCE, _CASE_FOLD_TARGET)]),
        ),
    )
    return when(text.rlike(pattern), array_join(segments, "")).otherwise(text)
