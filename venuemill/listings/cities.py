"""Impute missing cities from other listings with the same state and ZIP code.

Cities are aggregated per area with min and max, which are equal only if the area has exactly one distinct city. Only
listings with a missing city are joined to that aggregate; all others pass through without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from venuemill.functions.text import is_non_empty, or_default
from venuemill.operators.joins import lookup_join

AREA_KEY = ("state", "zip")


def fill_empty_cities(listings: DataFrame, id_column: str) -> DataFrame:
    """Fill cities that are ``''``, treating null and empty as distinct, and flag the filled rows as ``changed``.

    ``''`` is a regular key value for state or ZIP code, while rows with a null key belong to no area. A null city counts
    as a distinct value: it makes its area ambiguous, or becomes the fill value if it is the only one.
    """
    reference = listings.filter(
        "state IS NOT NULL AND zip IS NOT NULL AND NOT city <=> ''"
    )
    # Empty cities are filtered out above, so '' is a safe sentinel for null.
    city = or_default("city")
    areas = reference.groupBy(*AREA_KEY).agg(
        F.min(city).alias("_city"), F.max(city).alias("_last_city")
    )
    city_lookup = areas.filter("_city = _last_city").drop("_last_city")

    is_empty = col("city").eqNullSafe("")
    filled = lookup_join(
        listings.filter(is_empty), city_lookup, AREA_KEY, salt_by=id_column
    ).withColumns(
        {
            "city": expr("if(_city IS NULL, city, nullif(_city, ''))"),
            "changed": col("_city").isNotNull(),
        }
    )
    return (
        listings.filter(~is_empty)
        .withColumn("changed", lit(False))
        .unionByName(filled.drop("_city"))
    )


def _with_unambiguous_city(
    listings: DataFrame, reference: DataFrame, id_column: str
) -> DataFrame:
    """Add ``_city``: the unique city in ``reference`` for the same non-empty state and ZIP code, otherwise null."""
    valid_reference = reference.filter("state <> '' AND zip <> '' AND city <> ''")
    areas = valid_reference.groupBy(*AREA_KEY).agg(
        F.min("city").alias("_city"), F.max("city").alias("_last_city")
    )
    return lookup_join(
        listings,
        areas.filter("_city = _last_city").drop("_last_city"),
        AREA_KEY,
        salt_by=id_column,
    )


def refill_cities(listings: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Fill cities that are null or ``''``, and flag the filled rows as ``city_filled``."""
    filled = _with_unambiguous_city(
        listings.filter(~is_non_empty("city")), listings, id_column
    )
    filled = filled.withColumns(
        {"city": coalesce("_city", "city"), "city_filled": col("_city").isNotNull()}
    )
    return (
        listings.filter(is_non_empty("city"))
        .withColumn("city_filled", lit(False))
        .unionByName(filled.drop("_city"))
    )


def recompute_city_fills(listings: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Recompute imputed cities for listings with existing ``city_filled`` flags, returning only the changed rows.

    Imputed cities are never used as reference values, and are cleared once their area has more than one distinct city.
    """
    was_filled = col("city_filled").eqNullSafe(True)
    df = _with_unambiguous_city(
        listings.filter(was_filled | ~is_non_empty("city")),
        listings.filter(~was_filled),
        id_column,
    )
    changed = df.filter(or_default("_city") != or_default("city"))
    return changed.withColumns(
        {"city": or_default("_city"), "city_filled": col("_city").isNotNull()}
    ).drop("_city")
