"""DuckDB SQL equivalents of the enhancement queries that do not require HTML parsing."""

from venuemill.queries.shared_sql import (
    CLEANED,
    is_blank_sql,
    expand_template,
    is_missing_sql,
)
from venuemill.schemas import TEXT_COLUMNS

_NAME_JOIN_CONDITION = (
    "coalesce(e.restaurant_name, '') = coalesce(c.restaurant_name, '')"
)


def _is_logged(*join_keys: str) -> str:
    return "EXISTS (FROM enhanced_listings e WHERE {})".format(
        expand_template("e.@ = nullif(c.@, '')", join_keys, " AND ")
    )


LOOKUP_URLS = f"""
SELECT row_id,
    if(is_search, 'https://maps.example/maps/search/' || replace(url_encode(query), '%2F', '/'), google_maps_link)
        AS lookup_url,
    is_search
FROM (
    SELECT *, coalesce(google_maps_link, '') IN ('', 'Google Maps Link Not Found') AS is_search,
        concat_ws(' ', {expand_template("coalesce(@, '')", ("restaurant_name", "address", "city", "state"))}) AS query
    FROM cleaned_listings)
"""

MISSING_LISTINGS_REPORT = f"""
SELECT row_id, {CLEANED} FROM cleaned_listings c WHERE NOT EXISTS (FROM enhanced_listings e WHERE {_NAME_JOIN_CONDITION})
"""

LISTING_EXISTS_BY_KEY = f"""
SELECT row_id, {_is_logged("restaurant_name", "address")} AS by_name_address,
    {_is_logged("restaurant_name", "zip")} AS by_name_zip, {_is_logged("venue_id")} AS by_venue_id
FROM cleaned_listings c
"""

STAGE_RECONCILIATION = f"""
SELECT row_id, log_count, restaurant_id,
    CASE WHEN log_count > 0 AND restaurant_id IS NOT NULL THEN 'stored' WHEN log_count > 0 THEN 'awaiting_load'
         WHEN restaurant_id IS NOT NULL THEN 'stored_without_log' ELSE 'pending' END AS status,
    log_count = 0 AND name_is_logged AS masked_by_name
FROM (
    SELECT row_id,
        (SELECT count(*) FROM enhanced_listings e
         WHERE {_NAME_JOIN_CONDITION} AND coalesce(e.address, '') = coalesce(c.address, '')) AS log_count,
        (SELECT min(id) FROM restaurants r
         WHERE r.restaurant_name = c.restaurant_name AND r.cleaned_address = c.cleaned_address) AS restaurant_id,
        EXISTS (FROM enhanced_listings e WHERE {_NAME_JOIN_CONDITION}) AS name_is_logged
    FROM cleaned_listings c)
"""

COLUMN_COMPLETENESS = f"""
WITH cells AS (
    {expand_template("SELECT '@' AS column_name, log_id, @ AS cell FROM enhanced_listings", TEXT_COLUMNS, " UNION ALL ")})
SELECT column_name,
    count(log_id) FILTER (cell IS NULL) AS null_count,
    count(cell) FILTER ({is_blank_sql("cell")}) AS blank_count,
    count(cell) FILTER (cell = 'Not available' OR suffix(cell, ' Not Found')) AS placeholder_count,
    count(cell) FILTER (NOT {is_missing_sql("cell")}) AS real_count,
    count(DISTINCT cell) FILTER (NOT {is_missing_sql("cell")}) AS distinct_count,
    (max(length(cell)) FILTER (NOT {is_missing_sql("cell")}))::INT AS max_length
FROM (VALUES {expand_template("('@')", TEXT_COLUMNS)}) names(column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""
