"""DuckDB SQL for the analytics queries. The geospatial queries use brute-force pairwise distances."""

from venuemill.functions.states import STATE_CODES
from venuemill.queries.shared_sql import (
    TYPED_RESTAURANTS,
    expand_template,
    normalize_text_sql,
    is_missing_sql,
    standardize_addresses_sql,
    strip,
)
from venuemill.schemas import OPTION_COLUMNS

_POINTS = (
    f"(SELECT id, city, zip5, lat, lon FROM {TYPED_RESTAURANTS} WHERE lat IS NOT NULL)"
)
_DISTANCE = """2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)))"""
# The latitude prefilter is safe because 0.02 degrees exceeds the largest search radius, 2,000 metres.
_NEIGHBORS = f"""(
    SELECT a.id, b.id AS neighbor_id, b.city, {_DISTANCE} AS distance_m
    FROM {_POINTS} a JOIN {_POINTS} b ON a.id <> b.id AND b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02)"""

RESTAURANTS_TYPED = f"""
SELECT id, restaurant_name, city, state, restaurant_category, rating, review_count, price_level, lat, lon
FROM {TYPED_RESTAURANTS}
"""

ZIP_REPAIR = f"""
SELECT id, zip, zip5, CASE WHEN zip_status = 'valid' THEN nullif(bare_zip[7:], '') END AS plus4, zip_status AS status
FROM {TYPED_RESTAURANTS}
"""

_INVALID_COORDINATE_TEMPLATE = r"""SELECT id, '{0}', {0}, 'not a {0}' FROM typed
WHERE NOT (regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast({0} AS DOUBLE)) <= {1})"""

RESTAURANT_DAMAGED_VALUES = f"""
WITH typed AS {TYPED_RESTAURANTS}
SELECT id, 'star_rating' AS column_name, star_rating AS column_value, 'not a rating from 1 to 5' AS problem
FROM typed WHERE star_rating IS NOT NULL AND rating IS NULL
UNION ALL SELECT id, 'number_of_reviews', number_of_reviews, 'not a whole number'
FROM typed WHERE number_of_reviews IS NOT NULL AND review_count IS NULL
UNION ALL {_INVALID_COORDINATE_TEMPLATE.format("latitude", 90)}
UNION ALL {_INVALID_COORDINATE_TEMPLATE.format("longitude", 180)}
UNION ALL SELECT id, 'state', state, 'not a state code' FROM typed
WHERE state NOT IN ({expand_template("'@'", STATE_CODES.values())})
UNION ALL SELECT id, 'zip', zip, if(zip_status = 'repaired', 'read as a number', 'not a zip')
FROM typed WHERE zip IS NOT NULL AND zip_status <> 'valid'
"""

_OPTION_ITEMS_TEMPLATE = (
    "SELECT id, '@' AS section, unnest(string_split(@, ', ')) AS item FROM restaurants"
)

RESTAURANT_OPTIONS = f"""
SELECT DISTINCT id, section, {strip("item")} AS option_text, section <> 'doesnt_offer' AS offered
FROM ({expand_template(_OPTION_ITEMS_TEMPLATE, (*OPTION_COLUMNS, "doesnt_offer"), " UNION ALL ")})
WHERE option_text NOT IN ('', 'Not available')
"""

OPTION_PREVALENCE = f"""
WITH categorized AS (
    SELECT id, rating, coalesce(restaurant_category, '') AS category, count(*) OVER (PARTITION BY category) AS size
    FROM {TYPED_RESTAURANTS})
SELECT category, section, option_text, count(*) AS restaurant_count, count(*) / min(size) AS prevalence,
    avg(rating) AS mean_rating
FROM ({RESTAURANT_OPTIONS}) JOIN categorized USING (id) WHERE offered GROUP BY ALL
"""

TOP_RATED_BY_CITY = f"""
SELECT state, city,
    (row_number() OVER (PARTITION BY state, city ORDER BY rating DESC, review_count DESC, id))::INT AS city_rank,
    id, restaurant_name, cleaned_address, rating, review_count
FROM {TYPED_RESTAURANTS} WHERE rating IS NOT NULL AND review_count >= 50 AND state <> '' AND city <> ''
QUALIFY city_rank <= 10
"""

LOCATION_ROLLUP = f"""
SELECT CASE grouping(s, c, z) WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS level,
    coalesce(s, '') AS state, coalesce(c, '') AS city, coalesce(z, '') AS zip,
    count(*) AS restaurant_count, count(DISTINCT restaurant_name) AS name_count, count(rating) AS rated_count,
    avg(rating) AS mean_rating, coalesce(sum(review_count), 0)::BIGINT AS review_total,
    sum(rating * review_count) / nullif(sum(review_count) FILTER (rating IS NOT NULL), 0) AS weighted_rating
FROM (
    SELECT coalesce(state, '') AS s, coalesce(city, '') AS c, coalesce(zip, '') AS z,
        restaurant_name, rating, review_count
    FROM {TYPED_RESTAURANTS})
GROUP BY ROLLUP (s, c, z)
"""

CHAIN_FOOTPRINT = f"""
SELECT {normalize_text_sql("restaurant_name")} AS chain_name, count(*) AS location_count,
    count(DISTINCT state) FILTER (state <> '') AS state_count,
    count(DISTINCT (state, city)) FILTER (state <> '' AND city <> '') AS city_count,
    min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM {TYPED_RESTAURANTS} GROUP BY chain_name HAVING count(*) > 1
"""

MOST_FEATURED_VENUES = f"""
SELECT state,
    (row_number() OVER (PARTITION BY state ORDER BY article_count DESC, restaurant_name, cleaned_address))::INT
        AS state_rank,
    * EXCLUDE (state)
FROM (
    SELECT state, restaurant_name, cleaned_address, count(DISTINCT source_url) AS article_count,
        count(*) AS sighting_count, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
    FROM {standardize_addresses_sql("raw_listings")}
    WHERE NOT {is_missing_sql("restaurant_name")} AND cleaned_address <> '' AND state <> '' GROUP BY ALL)
QUALIFY state_rank <= 20
"""

NEARBY_RESTAURANTS = f"""
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbor_id))::INT AS neighbor_rank,
    neighbor_id, distance_m
FROM {_NEIGHBORS} WHERE distance_m <= 500 QUALIFY neighbor_rank <= 5
"""

COORDINATE_OUTLIERS = f"""
WITH centers AS (
    SELECT zip5, count(*) AS group_size, median(lat) AS lat, median(lon) AS lon FROM {_POINTS} GROUP BY zip5)
SELECT id, zip5, group_size, b.lat AS center_lat, b.lon AS center_lon, {_DISTANCE} AS distance_m
FROM {_POINTS} a JOIN centers b USING (zip5) WHERE group_size >= 5 AND distance_m > 25000
"""

CITY_FROM_COORDINATES = f"""
WITH voters AS (
    FROM {_NEIGHBORS} WHERE city <> '' AND distance_m <= 2000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbor_id) <= 5),
winners AS (
    SELECT id, city AS suggested_city, count(*) AS votes, sum(count(*)) OVER (PARTITION BY id) AS ballots
    FROM voters GROUP BY id, city QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, city) = 1)
SELECT id, suggested_city, coalesce(votes, 0)::INT AS vote_count, coalesce(ballots, 0)::INT AS voter_count
FROM restaurants LEFT JOIN winners USING (id) WHERE coalesce(city, '') = ''
"""

DINING_DISTRICTS = f"""
WITH RECURSIVE neighbors AS MATERIALIZED (SELECT id, neighbor_id FROM {_NEIGHBORS} WHERE distance_m <= 150),
cores AS MATERIALIZED (SELECT id FROM neighbors GROUP BY id HAVING count(*) >= 4),
reached(id, core_id) AS (
    SELECT id, id FROM cores
    UNION
    SELECT neighbor_id, core_id FROM reached JOIN cores USING (id) JOIN neighbors USING (id)
    WHERE core_id < neighbor_id OR neighbor_id NOT IN (FROM cores))
SELECT id, CASE WHEN id IN (FROM cores) THEN 'core' WHEN min(core_id) IS NULL THEN 'isolated' ELSE 'border' END AS role,
    min(core_id) AS district_id
FROM {_POINTS} LEFT JOIN reached USING (id) GROUP BY id
"""
