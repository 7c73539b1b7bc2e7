"""DuckDB SQL fragments shared by several queries. They favor readability over performance."""

from collections.abc import Iterable

from venuemill.functions.states import STATE_CODES
from venuemill.schemas import BUSINESS_COLUMNS, CLEANED_COLUMNS, LISTING_COLUMNS

WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"
NON_WORD_PATTERN = r"[^\pL\pN_]"
LISTING, CLEANED, BUSINESS = (
    ", ".join(names) for names in (LISTING_COLUMNS, CLEANED_COLUMNS, BUSINESS_COLUMNS)
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({strip(expr)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def normalize_text_sql(expr: str) -> str:
    return f"lower({collapse_whitespace_sql(expr)})"


def is_blank_sql(expr: str) -> str:
    return f"regexp_full_match(coalesce({expr}, ''), '{WHITESPACE_PATTERN}*')"


def is_missing_sql(expr: str) -> str:
    return f"({is_blank_sql(expr)} OR {expr} = 'Not available' OR suffix({expr}, ' Not Found'))"


def _abbreviate_states_sql(expr: str, state_names: Iterable[str]) -> str:
    # Duplicate each non-word character so that adjacent state names can each match their own word boundary.
    expr = (
        rf"regexp_replace({expr}, '({NON_WORD_PATTERN})', '\1' || chr(1) || '\1', 'g')"
    )
    for name in state_names:
        pattern = name.replace(" ", r" \x01 ")
        expr = rf"regexp_replace({expr}, '(^|{NON_WORD_PATTERN}){pattern}($|{NON_WORD_PATTERN})', '\1{STATE_CODES[name]}\2', 'gi')"
    return rf"regexp_replace({expr}, '\x01{NON_WORD_PATTERN}', '', 'g')"


def standardize_addresses_sql(source: str, tail_states: bool = False) -> str:
    """Build a subquery that adds the four standardized address columns and ``address_error`` to ``source``."""
    zip_pattern = r"\p{Nd}{5}(?:-\p{Nd}{4})?"
    if tail_states:
        address_expr = "coalesce(address, '')"
        default_dc_city = "Washington"
        last_part_expr = _abbreviate_states_sql(
            "split[-1]", sorted(STATE_CODES, key=len, reverse=True)
        )
        parts_expr = f"if(len(split) = 0, split, list_append(split[:len(split) - 1], {last_part_expr}))"
    else:
        address_expr = _abbreviate_states_sql("coalesce(address, '')", STATE_CODES)
        default_dc_city = "WA"
        parts_expr = "split"
    return rf"""(
    WITH a AS (
        SELECT *,
            list_filter(list_transform(string_split({address_expr}, ','), lambda p: {strip("p")}), lambda p: p <> '') AS split
        FROM {source}),
    b AS MATERIALIZED (SELECT *, {parts_expr} AS parts FROM a),
    c AS (
        SELECT *, coalesce(parts[-1], '') AS tail,
            regexp_extract(tail, '^(?:D\.C\.|[A-Z]{{2}}){WHITESPACE_PATTERN}*({zip_pattern})$', 1) AS coded_zip,
            regexp_extract(tail, '(?:^|{NON_WORD_PATTERN})({zip_pattern})(?:$|{NON_WORD_PATTERN})', 1) AS loose_zip,
            {strip("replace(tail, loose_zip, '')")} AS leftover
        FROM b),
    d AS MATERIALIZED (
        SELECT *, if(coded_zip <> '', coded_zip, loose_zip) AS zip,
            CASE WHEN coded_zip <> '' AND prefix(tail, 'D.C.') THEN 'DC'
                 WHEN coded_zip <> '' THEN tail[:2]
                 WHEN length(leftover) = 2 AND regexp_matches(leftover, '\p{{Lu}}')
                      AND NOT regexp_matches(leftover, '\p{{Ll}}') THEN leftover
                 ELSE '' END AS state,
            if(zip <> '' OR state <> '', parts[:len(parts) - 1], parts) AS rest,
            coalesce(array_to_string(if(len(rest) > 1, rest[:len(rest) - 1], rest), ', '), '') AS street
        FROM c)
    SELECT * EXCLUDE (split, parts, tail, coded_zip, loose_zip, leftover, rest, street),
        regexp_replace(
            regexp_replace(street, '(\p{{Nd}}+){WHITESPACE_PATTERN}*&{WHITESPACE_PATTERN}*(\p{{Nd}}+[A-Za-z]?)', '\1-\2', 'g'),
            '(?:(^|{NON_WORD_PATTERN})(?:floor|fl|ste|suite)|([\pL\pN_])#){WHITESPACE_PATTERN}*(\p{{Nd}}+)', '\1\2#\3', 'gi'
        ) AS cleaned_address,
        CASE WHEN len(rest) > 1 THEN rest[-1] WHEN state = 'DC' THEN '{default_dc_city}' ELSE '' END AS city,
        coalesce(address, '') <> '' AND len(parts) = 0 AS address_error
    FROM d)"""


def deduplicate_sql(source: str, id_columns: str) -> str:
    """Build a subquery that deduplicates ``source`` by name and address, then name and city, then name and zip."""
    return f"""(
    WITH by_address AS (
        FROM {source} QUALIFY row_number() OVER (
            PARTITION BY restaurant_name, cleaned_address ORDER BY city NULLS LAST, zip NULLS LAST, {id_columns}) = 1),
    by_city AS (
        FROM by_address
        QUALIFY row_number() OVER (PARTITION BY restaurant_name, city ORDER BY cleaned_address NULLS LAST) = 1)
    FROM by_city QUALIFY row_number() OVER (PARTITION BY restaurant_name, zip ORDER BY city NULLS LAST) = 1)"""


def fill_missing_cities_sql(source: str) -> str:
    """Build a subquery that fills missing cities where the state and zip have only one, and adds ``city_filled``."""
    return f"""(
    SELECT * EXCLUDE (sole_city) REPLACE (if(city_filled, sole_city, city) AS city)
    FROM (
        SELECT *, min(nullif(city, '')) OVER area AS sole_city,
            coalesce(state <> '' AND zip <> '', false) AND coalesce(city, '') = ''
                AND count(DISTINCT nullif(city, '')) OVER area = 1 AS city_filled
        FROM {source} WINDOW area AS (PARTITION BY state, zip)))"""


LISTING_DEDUP_KEY = "coalesce(restaurant_name, ''), coalesce(address, '')"
FIRST_ARRIVALS = f"(FROM raw_listings QUALIFY row_number() OVER (PARTITION BY {LISTING_DEDUP_KEY} ORDER BY listing_id) = 1)"

TYPED_RESTAURANTS = rf"""(
    SELECT *,
        CASE WHEN regexp_full_match(star_rating, '[0-9]+(\.[0-9]+)?')
                  AND try_cast(star_rating AS DOUBLE) BETWEEN 1 AND 5
             THEN try_cast(star_rating AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(replace(number_of_reviews, ',', ''), '[0-9]{{1,12}}(\.0)?')
             THEN try_cast(split_part(replace(number_of_reviews, ',', ''), '.', 1) AS BIGINT) END AS review_count,
        CASE WHEN regexp_full_match(price_range, '\${{1,4}}') THEN length(price_range)::INT END AS price_level,
        regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(latitude AS DOUBLE)) <= 90
            AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(try_cast(longitude AS DOUBLE)) <= 180
            AS is_located,
        CASE WHEN is_located THEN try_cast(latitude AS DOUBLE) END AS lat,
        CASE WHEN is_located THEN try_cast(longitude AS DOUBLE) END AS lon,
        {strip("zip")} AS bare_zip,
        CASE WHEN coalesce(bare_zip, '') = '' THEN 'absent'
             WHEN regexp_full_match(bare_zip, '[0-9]{{5}}(-[0-9]{{4}})?') THEN 'valid'
             WHEN regexp_full_match(bare_zip, '[0-9]{{3,5}}(\.0)?') THEN 'repaired'
             ELSE 'invalid' END AS zip_status,
        CASE zip_status WHEN 'valid' THEN bare_zip[:5]
                        WHEN 'repaired' THEN lpad(split_part(bare_zip, '.', 1), 5, '0') END AS zip5
    FROM restaurants)"""
