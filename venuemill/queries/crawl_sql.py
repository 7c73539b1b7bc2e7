"""DuckDB SQL for the crawl queries that do not require an HTML parser."""

ARCHIVE_PAGE_URLS = """
SELECT crawl_id, page::INT AS page_number, if(page <= 1, base_url, base_url || '?page=' || page) AS page_url
FROM (SELECT *, unnest(generate_series(start_page::BIGINT, end_page::BIGINT)) AS page FROM crawl_runs)
"""

ARCHIVE_FETCH_HEALTH = """
WITH attempts AS (
    SELECT *, make_timestamp(epoch_us(min(fetched_at) OVER page))::DATE AS fetch_date,
        capture_id = min(capture_id) OVER page AS is_first,
        min(capture_id) FILTER (http_status < 400 AND html IS NOT NULL) OVER page AS loaded_id
    FROM (SELECT DISTINCT * FROM archive_pages) WINDOW page AS (PARTITION BY crawl_id, url))
SELECT fetch_date,
    count(*) FILTER (is_first AND loaded_id = capture_id) AS loaded_at_once,
    count(*) FILTER (is_first AND loaded_id > capture_id) AS loaded_on_retry,
    count(*) FILTER (is_first AND loaded_id IS NULL) AS never_loaded,
    count(*) AS attempts,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status BETWEEN 400 AND 499 AND http_status <> 429) AS client_errors,
    count(*) FILTER (http_status >= 500) AS server_errors
FROM attempts GROUP BY fetch_date
"""

LINK_HOST_RANKING = r"""
WITH links AS (SELECT listing_id, source_url, unnest(embedded_links) AS link FROM raw_listings),
hosts AS (
    SELECT *,
        CASE WHEN prefix(link.url, '/') AND NOT prefix(link.url, '//') THEN 'guide.example'
             WHEN regexp_matches(link.url, '(?i)^https?://[^/?#:]')
             THEN regexp_replace(lower(regexp_extract(link.url, '(?i)^https?://([^/?#:]+)', 1)), '^www\.', '')
        END AS host
    FROM links)
SELECT host, count(*) AS link_count, count(DISTINCT listing_id) AS listing_count,
    count(DISTINCT source_url) AS article_count, rank() OVER (ORDER BY count(*) DESC) AS host_rank
FROM hosts WHERE host IS NOT NULL GROUP BY host
"""
