"""Whitespace normalization and missing-value handling for scraped text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders: NOT_AVAILABLE for any missing place detail, NOT_FOUND for fields missing from an article's card.
NOT_AVAILABLE = "Not available"
NOT_FOUND = {
    "restaurant_name": "Name Not Found",
    "address": "Address Not Found",
    "restaurant_description": "Description Not Found",
    "phone": "Phone Not Found",
    "website": "Website Not Found",
    "google_maps_link": "Google Maps Link Not Found",
    "venue_id": "Venue ID Not Found",
}


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def or_default(text: Column | str, default: str = "") -> Column:
    return coalesce(text, lit(default))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and replace each internal run of whitespace with a single space."""
    # The pattern skips single ASCII spaces, which are by far the most common case.
    return trim(regexp_replace(text, r"(?U)\s(?:\s++|(?<! ))", " "))


def fold(text: Column | str) -> Column:
    """Collapse whitespace and lowercase the text, for comparisons that ignore case and spacing."""
    return lower(collapse_whitespace(text))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Like the other ``is_*`` predicates here, never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return ~or_default(text).rlike(r"(?U)\S")


def is_placeholder(text: Column | str) -> Column:
    text = or_default(text)
    return (text == NOT_AVAILABLE) | text.endswith(" Not Found")


def is_missing(text: Column | str) -> Column:
    """Check whether the text is blank or a placeholder."""
    return is_blank(text) | is_placeholder(text)


def unless_missing(text: Column | str) -> Column:
    """Return the text, or null if it is blank or a placeholder."""
    return when(~is_missing(text), as_column(text))


def first_available(*texts: Column | str) -> Column:
    """Return the first non-missing text, falling back to ``NOT_AVAILABLE``."""
    return coalesce(*map(unless_missing, texts), lit(NOT_AVAILABLE))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null instead of ``''`` if there is none."""
    return nullif(regexp_extract(text, pattern, group), lit(""))
