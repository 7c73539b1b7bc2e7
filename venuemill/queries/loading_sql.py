"""DuckDB SQL for the load queries. New rows may get any unused ID, so ``*_WITHOUT_NEW_IDS`` queries leave it null."""

from venuemill.queries.shared_sql import BUSINESS, is_blank_sql, expand_template
from venuemill.schemas import BUSINESS_COLUMNS, TEXT_COLUMNS

_MERGE_KEY = "restaurant_name, cleaned_address"
_LOAD_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_IS_MISSING_TEMPLATE = f"({is_blank_sql('@')} OR @ = 'Not available')"
_NULL_NORMALIZED_ROWS = f"""(
    SELECT * REPLACE ({expand_template(f"if({_IS_MISSING_TEMPLATE}, NULL, @) AS @", TEXT_COLUMNS)})
    FROM (FROM enhanced_listings WHERE restaurant_name <> ''))"""
_VALID_ROWS = f"(FROM {_NULL_NORMALIZED_ROWS} WHERE restaurant_name IS NOT NULL AND cleaned_address IS NOT NULL)"
_LATEST_ROWS = f"(FROM {_VALID_ROWS} QUALIFY row_number() OVER (PARTITION BY {_MERGE_KEY} ORDER BY log_id DESC) = 1)"
_MERGE_CONDITION = "old.restaurant_name = new.restaurant_name AND old.cleaned_address = new.cleaned_address"


def _upsert_sql(source_relation: str) -> str:
    return f"""(
    SELECT id, coalesce(created_at, {_LOAD_TIME}) AS created_at, coalesce(updated_at, {_LOAD_TIME}) AS updated_at,
        {expand_template("if(log_id IS NULL, old.@, new.@) AS @", BUSINESS_COLUMNS)},
        CASE WHEN log_id IS NULL THEN 'kept' WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action, run_id
    FROM restaurants old FULL JOIN {source_relation} new ON {_MERGE_CONDITION})"""


LOADED_TABLE_WITHOUT_NEW_IDS = (
    f"SELECT * EXCLUDE (run_id) FROM {_upsert_sql(_LATEST_ROWS)}"
)

STRICTLY_LOADED_TABLE_WITHOUT_NEW_IDS = f"""
WITH winners AS (
    FROM {_NULL_NORMALIZED_ROWS}
    WHERE run_id NOT IN (SELECT run_id FROM {_NULL_NORMALIZED_ROWS} WHERE restaurant_name IS NULL OR cleaned_address IS NULL)
    QUALIFY row_number() OVER (PARTITION BY {_MERGE_KEY} ORDER BY run_id DESC, log_id DESC) = 1)
SELECT * FROM {_upsert_sql("winners")}
"""

MERGED_TABLE_WITHOUT_NEW_IDS = f"""
WITH known AS (SELECT {expand_template("arg_max(v.@, log_id) FILTER (v.@ IS NOT NULL) AS @", BUSINESS_COLUMNS)}
    FROM {_VALID_ROWS} v GROUP BY v.restaurant_name, v.cleaned_address),
merged AS (
    SELECT id, created_at, updated_at, {expand_template("coalesce(new.@, old.@) AS @", BUSINESS_COLUMNS)},
        CASE WHEN id IS NULL THEN 'inserted'
             WHEN {expand_template("(coalesce(new.@, old.@) IS DISTINCT FROM old.@)", BUSINESS_COLUMNS, " OR ")} THEN 'updated'
             ELSE 'kept' END AS action
    FROM restaurants old FULL JOIN known new ON {_MERGE_CONDITION})
SELECT * REPLACE (
    coalesce(created_at, {_LOAD_TIME}) AS created_at, if(action = 'kept', updated_at, {_LOAD_TIME}) AS updated_at)
FROM merged
"""

FIRST_LOADED_TABLE_WITHOUT_NEW_IDS = f"""
SELECT NULL::BIGINT AS id, {_LOAD_TIME} AS created_at, {_LOAD_TIME} AS updated_at, {BUSINESS} FROM {_LATEST_ROWS}
"""

LOAD_REJECTS = f"""
SELECT log_id, run_id, restaurant_name, address, cleaned_address,
    CASE WHEN coalesce(restaurant_name, '') = '' THEN 'no_name'
         WHEN {expand_template(_IS_MISSING_TEMPLATE, ["restaurant_name"])} THEN 'blank_name'
         WHEN {expand_template(_IS_MISSING_TEMPLATE, ["cleaned_address"])} THEN 'no_cleaned_address' END AS reason,
    reason <> 'no_name' AS fails_run
FROM enhanced_listings WHERE reason IS NOT NULL
"""

LOAD_CHANGE_REPORT = f"""
SELECT {_MERGE_KEY}, log_id, id,
    CASE WHEN id IS NULL THEN 'insert' WHEN changed <> '' THEN 'update' ELSE 'unchanged' END AS change,
    if(id IS NULL, '', changed) AS changed_columns, erased AS erased_columns
FROM (
    SELECT new.restaurant_name, new.cleaned_address, log_id, id,
        concat_ws(',', {expand_template("if(old.@ IS DISTINCT FROM new.@, '@', NULL)", sorted(BUSINESS_COLUMNS))}) AS changed,
        concat_ws(',', {expand_template("if(old.@ IS NOT NULL AND new.@ IS NULL, '@', NULL)", sorted(BUSINESS_COLUMNS))}) AS erased
    FROM {_LATEST_ROWS} new LEFT JOIN restaurants old ON {_MERGE_CONDITION})
"""

RESTAURANT_TABLE_BACKUP = (
    "SELECT 'restaurants_backup_20250101_000000' AS backup_name, * FROM restaurants"
)

RESTAURANT_TABLE_CHECK = f"""
WITH lowest AS (
    SELECT * REPLACE (
        id::VARCHAR AS id,
        {expand_template("strftime(make_timestamp(epoch_us(@)), '%Y-%m-%d %H:%M:%S') AS @", ("created_at", "updated_at"))},
        CASE WHEN embedded_links IS NOT NULL
             THEN coalesce(array_to_string(list_transform(embedded_links, lambda link: link.url), ', '), '') END
            AS embedded_links)
    FROM (FROM restaurants ORDER BY id LIMIT 1))
SELECT (SELECT count(*) FROM restaurants) AS total_records, column_name, column_value
FROM (UNPIVOT lowest ON COLUMNS(*) INTO NAME column_name VALUE column_value)
"""

RESTAURANT_RATING_HISTORY = f"""
WITH marked AS (
    SELECT *, [star_rating, price_range, restaurant_category] AS tracked,
        tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY {_MERGE_KEY} ORDER BY enhanced_at, log_id) AS is_start
    FROM {_VALID_ROWS} WHERE coalesce(star_rating, price_range, restaurant_category) IS NOT NULL),
numbered AS (
    SELECT *, (sum(is_start::INT) OVER (PARTITION BY {_MERGE_KEY} ORDER BY enhanced_at, log_id))::INT AS version_no
    FROM marked)
SELECT {_MERGE_KEY}, version_no, star_rating, price_range, restaurant_category, min(enhanced_at) AS valid_from,
    lead(min(enhanced_at)) OVER (PARTITION BY {_MERGE_KEY} ORDER BY version_no) AS valid_to, count(*) AS observations
FROM numbered GROUP BY {_MERGE_KEY}, version_no, star_rating, price_range, restaurant_category
"""
