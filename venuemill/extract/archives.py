"""Extract article links and crawl statistics from archive pages (paginated lists of articles)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    substring_index,
    when,
)

from venuemill.functions.html import Tag, attribute, find_all, first, from_html
from venuemill.functions.text import or_default
from venuemill.functions.times import utc_date
from venuemill.functions.urls import absolute_url, archive_page_url
from venuemill.operators.balance import repartition_if_small, compute_partition_count
from venuemill.operators.grouping import keep_first
from venuemill.operators.joins import lookup_join
from venuemill.session import materialize

# The href of each entry's first link, or null if there is none.
ENTRY_HREFS = find_all(
    Tag("div", "c-compact-river__entry"), first(Tag("a"), attribute("href"))
)

_PAGES_PER_BLOCK = 10_000


def generate_page_urls(crawls: DataFrame) -> DataFrame:
    """Return one row per page in each crawl's range. Long ranges are split into blocks and expanded in parallel."""
    valid_ranges = crawls.filter("start_page <= end_page")
    block_starts = sequence(
        col("start_page").cast("bigint"), "end_page", lit(_PAGES_PER_BLOCK)
    )
    blocks = valid_ranges.select(
        "crawl_id", "base_url", "end_page", explode(block_starts).alias("first_page")
    )
    blocks = blocks.repartition(
        compute_partition_count(crawls), "crawl_id", "first_page"
    )
    page_numbers = sequence(
        "first_page", least("end_page", col("first_page") + (_PAGES_PER_BLOCK - 1))
    )
    pages = blocks.withColumn("page_number", explode(page_numbers.cast("array<int>")))
    url = archive_page_url(col("base_url"), col("page_number"))
    return pages.select("crawl_id", "page_number", url.alias("page_url"))


def _is_loaded() -> Column:
    return (
        col("http_status").isNotNull()
        & (col("http_status") < 400)
        & col("html").isNotNull()
    )


def _explode_links(pages: DataFrame, *columns: str) -> DataFrame:
    entries = pages.select(*columns, posexplode("hrefs").alias("index", "href")).filter(
        "href IS NOT NULL"
    )
    return entries.select(
        *columns,
        (col("index") + 1).alias("entry_pos"),
        absolute_url(col("href")).alias("article_url"),
    )


def extract_entry_links(captures: DataFrame) -> DataFrame:
    """Extract article links from loaded archive pages. Entries without a link still count towards ``entry_pos``."""
    loaded_captures = repartition_if_small(captures.filter(_is_loaded()), "capture_id")
    pages = loaded_captures.select(
        "capture_id", "crawl_id", from_html(col("html"), ENTRY_HREFS).alias("hrefs")
    )
    return _explode_links(
        pages.dropDuplicates(["capture_id"]), "capture_id", "crawl_id"
    )


def _get_attempted_pages(crawls: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each requested in-range page with its ``outcome`` and the hrefs from its first successful capture.

    Page numbers are parsed from the captured URLs, so a range extending far past the archive's end adds no work.
    """
    attempts = repartition_if_small(captures, "capture_id").withColumn(
        "loaded", _is_loaded()
    )
    attempts = attempts.withColumn(
        "hrefs", from_html(when(col("loaded"), col("html")), ENTRY_HREFS)
    )
    best_attempts = keep_first(
        attempts, ["crawl_id", "url"], [desc("loaded"), "capture_id"]
    )

    url, base_url, start, end = map(col, ("url", "base_url", "start_page", "end_page"))
    page_number = substring_index(url, "=", -1).try_cast("int")
    last_unnumbered = least(end, lit(1))
    page_numbers = when(
        (url == base_url) & (start <= last_unnumbered), sequence(start, last_unnumbered)
    ).when(
        page_number.between(start, end)
        & (url == archive_page_url(base_url, page_number)),
        array(page_number),
    )
    outcome = (
        when(~col("loaded"), "fetch_failed")
        .when(size("hrefs") == 0, "empty_page")
        .otherwise("read")
    )
    pages = lookup_join(
        best_attempts,
        crawls,
        ["crawl_id"],
        "inner",
        salt_by="capture_id",
        sample_from=captures,
    )
    return materialize(
        pages.select(
            "crawl_id",
            explode(page_numbers).alias("page_number"),
            outcome.alias("outcome"),
            "hrefs",
        )
    )


def _find_stop_pages(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Find each crawl's first unread page, which is either its start page or the page after an attempted one."""
    candidate_pages = crawls.selectExpr(
        "crawl_id", "bigint(start_page) AS page_number"
    ).union(pages.selectExpr("crawl_id", "page_number + 1L"))
    outcomes = candidate_pages.join(
        pages.drop("hrefs"), ["crawl_id", "page_number"], "left"
    )
    unread_pages = outcomes.withColumn(
        "outcome", or_default("outcome", "not_captured")
    ).filter("outcome <> 'read'")
    return keep_first(unread_pages, ["crawl_id"], ["page_number"]).toDF(
        "crawl_id", "stop_page", "stop_reason"
    )


def _get_links_before_stop(pages: DataFrame, stops: DataFrame) -> DataFrame:
    crawled_pages = lookup_join(
        pages, stops, ["crawl_id"], "inner", salt_by="page_number"
    ).filter("page_number < stop_page")
    return _explode_links(crawled_pages, "crawl_id", "page_number")


def extract_crawl_links(crawls: DataFrame, captures: DataFrame) -> DataFrame:
    """Extract the article links that each crawl finds before its first empty, failed or uncaptured page."""
    pages = _get_attempted_pages(crawls, captures)
    return _get_links_before_stop(pages, _find_stop_pages(crawls, pages))


def build_stop_report(crawls: DataFrame, captures: DataFrame) -> DataFrame:
    """Report each crawl's stop page and reason, with page, link and distinct article counts up to that point."""
    pages = _get_attempted_pages(crawls, captures)
    stops = _find_stop_pages(crawls, pages)
    link_counts = (
        _get_links_before_stop(pages, stops)
        .groupBy("crawl_id")
        .agg(
            count("*").alias("link_count"),
            count_distinct("article_url").alias("article_count"),
        )
    )
    ended_early = col("stop_page") <= col("end_page")
    report = crawls.join(stops, "crawl_id").join(link_counts, "crawl_id", "left")
    return report.fillna(0, ["link_count", "article_count"]).select(
        "crawl_id",
        when(ended_early, col("stop_reason"))
        .otherwise("range_end")
        .alias("stop_reason"),
        when(ended_early, col("stop_page")).cast("int").alias("stop_page"),
        (col("stop_page") - col("start_page")).alias("pages_read"),
        "link_count",
        "article_count",
    )


def summarize_fetch_health(captures: DataFrame) -> DataFrame:
    """Count page load outcomes, attempts and errors by type, grouped by the UTC date of each page's first attempt."""
    status = col("http_status")
    error_conditions = {
        "timeouts": status.isNull(),
        "rate_limited": status == 429,
        "client_errors": status.between(400, 499) & (status != 429),
        "server_errors": status >= 500,
    }
    attempts = captures.withColumn("loaded", _is_loaded()).drop("html").distinct()
    page_stats = attempts.groupBy("crawl_id", "url").agg(
        utc_date(F.min("fetched_at")).alias("fetch_date"),
        min_by("loaded", "capture_id").alias("at_once"),
        F.max("loaded").alias("loaded"),
        count("*").alias("attempts"),
        *[
            count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ],
    )
    return page_stats.groupBy("fetch_date").agg(
        expr("count_if(at_once) AS loaded_at_once"),
        expr("count_if(loaded AND NOT at_once) AS loaded_on_retry"),
        expr("count_if(NOT loaded) AS never_loaded"),
        *[F.sum(name).alias(name) for name in ("attempts", *error_conditions)],
    )
