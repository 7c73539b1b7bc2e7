"""DuckDB SQL for the final output of the streaming jobs that do not require HTML parsing."""

from venuemill.queries.cleaning_sql import PROGRESS_COUNTS
from venuemill.queries.shared_sql import (
    CLEANED,
    FIRST_ARRIVALS,
    fill_missing_cities_sql,
    standardize_addresses_sql,
)

STREAM_FIRST_ARRIVALS = f"SELECT * FROM {FIRST_ARRIVALS}"

STREAM_CLEAN_LISTINGS = f"""
WITH located AS (FROM {standardize_addresses_sql(FIRST_ARRIVALS)} WHERE zip <> '')
SELECT listing_id, {CLEANED}, city_filled FROM {fill_missing_cities_sql("located")}
"""

STREAM_CLEANING_PROGRESS = f"""
SELECT to_timestamp(floor(epoch_us(written_at) / 300000000) * 300) AS window_start, {PROGRESS_COUNTS}
FROM cleaned_listings GROUP BY window_start
"""
