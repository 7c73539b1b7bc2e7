"""Parse and validate numbers and ZIP codes stored as strings. Malformed input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lpad, regexp_extract, replace, when

from venuemill.functions.text import (
    as_column,
    extract_or_null,
    is_blank,
    matches_fully,
    strip,
)

VALID_ZIP_PATTERN = r"[0-9]{5}(?:-[0-9]{4})?"
# A ZIP code that a CSV reader inferred as numeric, dropping leading zeros or appending ``.0``.
_NUMERIC_ZIP_PATTERN = r"[0-9]{3,5}(?:\.0)?"


def _parse_number_in_range(
    text: Column | str, min_value: float, max_value: float
) -> Column:
    number = as_column(text).try_cast("double")
    return when(
        matches_fully(text, r"-?[0-9]+(?:\.[0-9]+)?")
        & number.between(min_value, max_value),
        number,
    )


def parse_rating(star_rating: Column | str = "star_rating") -> Column:
    """Parse a decimal rating from 1 to 5."""
    return _parse_number_in_range(star_rating, 1, 5)


def review_count(number_of_reviews: Column | str = "number_of_reviews") -> Column:
    """Parse an integer count, also accepting formats like ``1,512`` and ``512.0``."""
    digits = regexp_extract(
        replace(number_of_reviews, lit(",")), r"\A([0-9]{1,12})(?:\.0)?\z", 1
    )
    return digits.try_cast("bigint")


def price_level(price_range: Column | str = "price_range") -> Column:
    """Return the number of dollar signs, from 1 to 4."""
    return when(
        as_column(price_range).isin("$", "$$", "$$$", "$$$$"), length(price_range)
    )


def parse_coordinates(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> dict[str, Column]:
    """Return ``lat`` and ``lon`` in degrees. Both are null if either is invalid."""
    lat = _parse_number_in_range(latitude, -90, 90)
    lon = _parse_number_in_range(longitude, -180, 180)
    return {"lat": when(lon.isNotNull(), lat), "lon": when(lat.isNotNull(), lon)}


def zip_status(zip_code: Column | str = "zip") -> Column:
    """Classify a ZIP as ``absent``, ``valid``, ``repaired`` (lost leading zeros or a ``.0`` suffix) or ``invalid``."""
    return (
        when(is_blank(zip_code), "absent")
        .when(matches_fully(strip(zip_code), VALID_ZIP_PATTERN), "valid")
        .when(matches_fully(strip(zip_code), _NUMERIC_ZIP_PATTERN), "repaired")
        .otherwise("invalid")
    )


def parse_zip5(zip_code: Column | str = "zip") -> Column:
    """Return the five-digit form of a valid or repairable ZIP code."""
    return lpad(
        extract_or_null(
            strip(zip_code),
            rf"\A(?=(?:{VALID_ZIP_PATTERN}|{_NUMERIC_ZIP_PATTERN})\z)([0-9]+)",
        ),
        5,
        "0",
    )


def parse_zip_plus4(zip_code: Column | str = "zip") -> Column:
    return extract_or_null(strip(zip_code), r"\A[0-9]{5}-([0-9]{4})\z")
