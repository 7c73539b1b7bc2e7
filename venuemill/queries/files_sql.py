"""DuckDB SQL for the file queries that do not require a CSV parser."""

from venuemill.queries.shared_sql import expand_template
from venuemill.schemas import (
    ADDRESS_COLUMNS,
    DETAIL_COLUMNS,
    INTERCHANGE_COLUMNS,
    TEXT_COLUMNS,
)

_INTERCHANGE_COLUMNS_SQL = ", ".join(INTERCHANGE_COLUMNS)

CSV_EXPORT_ENHANCED = f"""
SELECT {_INTERCHANGE_COLUMNS_SQL} FROM (SELECT * REPLACE ({expand_template("coalesce(@, '') AS @", TEXT_COLUMNS)}) FROM enhanced_listings)
"""

CONFORM_AND_APPEND_LISTINGS = f"""
SELECT stage, stage_id, {_INTERCHANGE_COLUMNS_SQL} FROM (
    SELECT 'raw' AS stage, listing_id AS stage_id, *, {expand_template("'' AS @", ADDRESS_COLUMNS + DETAIL_COLUMNS)}
    FROM raw_listings
    UNION ALL BY NAME
    SELECT 'cleaned' AS stage, row_id AS stage_id, *, {expand_template("'' AS @", DETAIL_COLUMNS)} FROM cleaned_listings
    UNION ALL BY NAME
    SELECT 'enhanced' AS stage, log_id AS stage_id, * FROM enhanced_listings)
"""
