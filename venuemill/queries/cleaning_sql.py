"""DuckDB SQL for the cleaning queries."""

from venuemill.functions.states import STATE_CODES
from venuemill.functions.text import NOT_FOUND
from venuemill.queries.shared_sql import (
    CLEANED,
    LISTING_DEDUP_KEY,
    is_blank_sql,
    collapse_whitespace_sql,
    deduplicate_sql,
    expand_template,
    is_missing_sql,
    fill_missing_cities_sql,
    standardize_addresses_sql,
)
from venuemill.schemas import ADDRESS_COLUMNS

_STATE_CODES_SQL = expand_template("'@'", STATE_CODES.values())

ADDRESS_STANDARDIZE = f"""
SELECT listing_id, cleaned_address, city, state, zip, address_error FROM {standardize_addresses_sql("raw_listings")}
"""

ADDRESS_STANDARDIZE_TAIL_STATES = f"""
SELECT listing_id, {expand_template("new.@", ADDRESS_COLUMNS)}, new.address_error,
    {expand_template("new.@ <> old.@", ADDRESS_COLUMNS, " OR ")} AS differs
FROM {standardize_addresses_sql("raw_listings", tail_states=True)} new JOIN {standardize_addresses_sql("raw_listings")} old USING (listing_id)
"""

CLEAN_LISTINGS = f"""
WITH filled AS (
    SELECT * REPLACE (if(count(DISTINCT nullif(city, '')) OVER area = 1, max(city) OVER area, city) AS city)
    FROM {standardize_addresses_sql("raw_listings")} WHERE zip <> '' WINDOW area AS (PARTITION BY state, zip))
SELECT listing_id, {CLEANED} FROM {deduplicate_sql("filled", "listing_id")}
"""

CLEAN_LISTINGS_ZIP_OPTIONAL = f"""
SELECT listing_id, {CLEANED} FROM {deduplicate_sql(standardize_addresses_sql("raw_listings"), "listing_id")}
"""

REFILL_CLEANED_CITIES = f"SELECT * FROM {fill_missing_cities_sql('cleaned_listings')}"

PROGRESS_COUNTS = """count(*) AS total_entries,
    count(*) FILTER (coalesce(city, '') = '') AS missing_cities,
    count(*) FILTER (city <> '' AND state <> '' AND zip <> '') AS complete_entries"""

CLEANING_PROGRESS_REPORT = f"SELECT {PROGRESS_COUNTS} FROM cleaned_listings"

FILL_MISSING_CITY = """
WITH areas AS (
    SELECT state, zip, min(city) AS sole_city
    FROM (SELECT DISTINCT state, zip, city FROM cleaned_listings WHERE city IS DISTINCT FROM '')
    GROUP BY state, zip HAVING count(*) = 1),
filled AS (
    SELECT l.*, if(a.zip IS NULL, l.city, a.sole_city) AS new_city
    FROM cleaned_listings l LEFT JOIN areas a ON l.state = a.state AND l.zip = a.zip)
SELECT row_id, state, zip, new_city AS city, new_city IS DISTINCT FROM filled.city AS changed FROM filled
"""

LISTING_DEDUPE_AUDIT = """
WITH by_address AS (
    SELECT *, first_value(row_id) OVER (
        PARTITION BY restaurant_name, cleaned_address ORDER BY city NULLS LAST, zip NULLS LAST, row_id) AS winner_id
    FROM cleaned_listings),
by_city AS (
    SELECT * REPLACE (
        first_value(row_id) OVER (PARTITION BY restaurant_name, city ORDER BY cleaned_address NULLS LAST) AS winner_id)
    FROM by_address WHERE row_id = by_address.winner_id),
by_zip AS (
    SELECT * REPLACE (
        first_value(row_id) OVER (PARTITION BY restaurant_name, zip ORDER BY city NULLS LAST) AS winner_id)
    FROM by_city WHERE row_id = by_city.winner_id)
SELECT row_id, 'same_address' AS outcome, winner_id FROM by_address WHERE row_id <> winner_id
UNION ALL SELECT row_id, 'same_city', winner_id FROM by_city WHERE row_id <> winner_id
UNION ALL SELECT row_id, 'same_zip', winner_id FROM by_zip WHERE row_id <> winner_id
UNION ALL SELECT row_id, if(city IS NULL AND zip IS NULL, 'unlocated', 'kept'), NULL
FROM by_zip WHERE row_id = winner_id
"""

LISTING_DEDUPE_BLANK_AS_NULL = f"""
WITH nulled AS (SELECT * REPLACE ({expand_template(f"if({is_blank_sql('@')}, NULL, @) AS @", ADDRESS_COLUMNS)}) FROM cleaned_listings)
SELECT row_id, {CLEANED} FROM {deduplicate_sql("nulled", "row_id")} WHERE city IS NOT NULL OR zip IS NOT NULL
"""

LISTING_FIRST_ARRIVALS = f"""
SELECT *, count(*) OVER sighting AS arrivals FROM raw_listings
WINDOW sighting AS (PARTITION BY {LISTING_DEDUP_KEY}) QUALIFY listing_id = min(listing_id) OVER sighting
"""

LISTING_TEXT_CLEANUP = f"""
SELECT *,
    CASE {expand_template(f"WHEN NOT {is_missing_sql('@')} THEN @", ("website", "phone", "google_maps_link"), " ")}
    ELSE 'Not available' END AS contact
FROM (SELECT listing_id, {expand_template(f"coalesce({collapse_whitespace_sql('@')}, '') AS @", NOT_FOUND)} FROM raw_listings)
"""

ADDRESS_VALIDATION = f"""
WITH listings AS (
    SELECT *, CASE WHEN regexp_full_match(zip, '[0-9]{{5}}(-[0-9]{{4}})?') THEN zip[:5] END AS zip5
    FROM cleaned_listings),
usual AS (
    SELECT zip5, state AS usual_state FROM listings WHERE state IN ({_STATE_CODES_SQL})
    GROUP BY zip5, state QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY zip5))
SELECT row_id,
    CASE WHEN coalesce(zip, '') = '' THEN 'absent' WHEN zip5 IS NULL THEN 'malformed' ELSE 'ok' END AS zip_status,
    CASE WHEN coalesce(city, '') = '' THEN 'absent'
         WHEN regexp_matches(city, '[0-9]') OR city IN ({_STATE_CODES_SQL}) THEN 'suspect' ELSE 'ok' END AS city_status,
    CASE WHEN coalesce(state, '') = '' THEN 'absent' WHEN state NOT IN ({_STATE_CODES_SQL}) THEN 'unknown'
         WHEN state <> usual_state THEN 'conflict' ELSE 'ok' END AS state_status,
    usual_state
FROM listings LEFT JOIN usual USING (zip5)
"""

ZIP_CITY_CONFLICTS = """
WITH cities AS (
    SELECT state, zip, city, count(*) AS listing_count FROM cleaned_listings
    WHERE state <> '' AND zip <> '' AND city <> '' GROUP BY ALL)
SELECT *, listing_count / sum(listing_count) OVER area AS city_share,
    (row_number() OVER (area ORDER BY listing_count DESC, city))::INT AS city_rank,
    (SELECT count(*) FROM cleaned_listings l WHERE l.state = c.state AND l.zip = c.zip AND coalesce(l.city, '') = '')
        AS unfilled_count
FROM cities c WINDOW area AS (PARTITION BY state, zip) QUALIFY count(*) OVER area > 1
"""
