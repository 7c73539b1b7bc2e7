"""Clean and deduplicate raw listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from venuemill.functions.text import (
    NOT_FOUND,
    collapse_whitespace,
    first_available,
    or_default,
)
from venuemill.listings.addresses import standardize_addresses
from venuemill.listings.cities import fill_empty_cities
from venuemill.listings.dedupe import select_survivors
from venuemill.operators.balance import repartition_if_small
from venuemill.schemas import ADDRESS_COLUMNS, CLEANED_COLUMNS, LISTING_KEY
from venuemill.session import materialize


def clean_listings(
    raw: DataFrame,
    id_columns: Sequence[str] = ("listing_id",),
    *,
    require_zip: bool = True
) -> DataFrame:
    """Standardize addresses and deduplicate listings, breaking ties by lowest ID.

    With ``require_zip``, listings without a ZIP code are dropped first, and empty cities are filled from the rest.
    """
    parsed = standardize_addresses(
        repartition_if_small(raw.select(*id_columns, *LISTING_KEY), *id_columns)
    )
    candidates = parsed.select(*id_columns, "restaurant_name", *ADDRESS_COLUMNS)
    if require_zip:
        candidates = fill_empty_cities(
            materialize(candidates.filter("zip <> ''")), id_columns[0]
        )
    return raw.join(select_survivors(candidates, id_columns), list(id_columns)).select(
        *id_columns, *CLEANED_COLUMNS
    )


def clean_text_columns(listings: DataFrame) -> DataFrame:
    """Collapse whitespace in the text columns, replace nulls with ``''``, and add the first available ``contact``."""
    normalized = listings.withColumns(
        {name: collapse_whitespace(or_default(name)) for name in NOT_FOUND}
    )
    return normalized.withColumn(
        "contact", first_available("website", "phone", "google_maps_link")
    )
