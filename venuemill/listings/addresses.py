"""Parse free-text US addresses into street, city, state and ZIP code using only column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    struct,
    substr,
    substring_index,
    when,
)

from venuemill.functions.states import STATE_CODES, WORD_CHARACTER, abbreviate_states
from venuemill.functions.text import is_non_empty, matches_fully, or_default, strip
from venuemill.operators.balance import with_columns_evaluated_once
from venuemill.schemas import ADDRESS_COLUMNS

# Patterns for address components. Digit and whitespace classes are Unicode-aware.
_ZIP_PATTERN = r"\d{5}(?:-\d{4})?"
_STATE_AND_ZIP_PATTERN = rf"(?U)\A(D\.C\.|[A-Z]{{2}})\s*{_ZIP_PATTERN}\z"
_ZIP_WORD_PATTERN = rf"(?U)(?<!{WORD_CHARACTER}){_ZIP_PATTERN}(?!{WORD_CHARACTER})"
_STATE_CODE_LIKE_PATTERN = (
    r"(?s)(?=.?\p{IsUppercase})[^\p{IsLowercase}\p{IsTitlecase}]{2}"
)
_NUMBER_RANGE_PATTERN = r"(?U)(\d+)\s*&\s*(\d+[A-Za-z]?)"
_UNIT_PATTERN = rf"(?iU)(?=[fs#])(?:(?<!{WORD_CHARACTER})(?:floor|fl|ste|suite)|(?<={WORD_CHARACTER})#)\s*(\d+)"
_ADDRESS_PART_PATTERN = r"(?U)[^\s,](?:[^,]*[^\s,])?"


@dataclass(frozen=True)
class AddressRules:
    """Configures which state names are abbreviated, in which address parts, and the default city for DC addresses."""

    state_names: tuple[str, ...]
    last_part_only: bool
    capital: str


# Rules used for the keys of stored restaurants. They also abbreviate state names in streets and cities, and
# turn West Virginia into "West VA".
STORED_KEY_RULES = AddressRules(
    tuple(name for name in STATE_CODES if name != "West Virginia"), False, "WA"
)
# Rules for display: a street and city like "20 Virginia Ave, Washington" are not abbreviated.
TAIL_STATE_RULES = AddressRules(tuple(STATE_CODES), True, "Washington")


def _last_part(parts: Column) -> Column:
    return substring_index(parts, ",", -1)


def _before_last_part(parts: Column) -> Column:
    """Return everything before the last part, including the trailing comma."""
    return left(parts, length(parts) - length(_last_part(parts)))


def _without_last_part(parts: Column) -> Column:
    return rtrim(_before_last_part(parts), lit(","))


def normalize_address_parts(address: Column | str) -> Column:
    """Trim each comma-separated part, drop empty parts, and rejoin the rest with ``,``."""
    return array_join(
        regexp_extract_all(or_default(address), lit(_ADDRESS_PART_PATTERN), 0), ","
    )


def standardize_addresses(
    listings: DataFrame, rules: AddressRules = STORED_KEY_RULES
) -> DataFrame:
    """Add the address columns (``''`` if missing) and flag addresses containing only separators in ``address_error``.

    Addresses are parsed from right to left. State and ZIP code come from the last part, if present. If at least two
    parts remain, the last of them is the city. The rest is the street, with number ranges and units normalized.
    """
    parts, last_part, state_code, zip_code, state_candidate, state, remainder = (
        col(name)
        for name in (
            "_parts",
            "_last",
            "_code",
            "_zip",
            "_beside_zip",
            "_state",
            "_rest",
        )
    )
    if rules.last_part_only:
        abbreviated = concat(
            _before_last_part(parts),
            abbreviate_states(_last_part(parts), rules.state_names),
        )
    else:
        abbreviated = abbreviate_states(parts, rules.state_names)
    temp_columns = {
        "_parts": abbreviated,
        "_last": _last_part(parts),
        "_code": regexp_extract(last_part, _STATE_AND_ZIP_PATTERN, 1),
        "_zip": regexp_extract(
            substr(last_part, length(state_code) + 1), _ZIP_WORD_PATTERN, 0
        ),
        "_beside_zip": when(state_code != "", replace(state_code, lit("."))).otherwise(
            strip(replace(last_part, zip_code))
        ),
        "_state": when(
            matches_fully(state_candidate, _STATE_CODE_LIKE_PATTERN), state_candidate
        ).otherwise(""),
        "_rest": when(
            (zip_code != "") | (state != ""), _without_last_part(parts)
        ).otherwise(parts),
    }
    df = listings.withColumn("_parts", normalize_address_parts("address"))
    for name, expression in temp_columns.items():
        df = df.withColumn(name, expression)

    has_city = remainder.contains(",")
    street = replace(
        when(has_city, _without_last_part(remainder)).otherwise(remainder),
        lit(","),
        lit(", "),
    )
    street = when(
        remainder.contains("&"), regexp_replace(street, _NUMBER_RANGE_PATTERN, "$1-$2")
    ).otherwise(street)
    return with_columns_evaluated_once(
        df,
        cleaned_address=regexp_replace(street, _UNIT_PATTERN, "#$1"),
        city=when(has_city, _last_part(remainder))
        .when(state == "DC", rules.capital)
        .otherwise(""),
        state=state,
        zip=zip_code,
        address_error=is_non_empty("address") & (parts == ""),
    ).drop(*temp_columns)


def compare_rules(
    listings: DataFrame, rules: AddressRules, baseline: AddressRules = STORED_KEY_RULES
) -> DataFrame:
    """Standardize addresses with ``rules`` and flag in ``differs`` the rows where ``baseline`` gives another result."""
    before = standardize_addresses(listings, baseline).withColumn(
        "_baseline", struct(*ADDRESS_COLUMNS)
    )
    after = standardize_addresses(before, rules)
    return after.withColumn(
        "differs", struct(*ADDRESS_COLUMNS) != col("_baseline")
    ).drop("_baseline")
