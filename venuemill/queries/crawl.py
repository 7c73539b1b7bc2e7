"""Queries for archive crawls, article extraction and raw listing ingestion."""

from pyspark.sql import DataFrame, SparkSession

from venuemill.extract import archives, articles, links
from venuemill.plans import collect
from venuemill.queries import AS_OF_TIMESTAMP
from venuemill.reports import articles as article_reports
from venuemill.session import create_scratch_folder
from venuemill.sources.warehouse import read_table


def archive_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the archive page URLs to fetch for each crawl."""
    return archives.generate_page_urls(read_table(spark, folder, "crawl_runs"))


def archive_entry_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each entry's article link from the successfully fetched archive pages."""
    return archives.extract_entry_links(read_table(spark, folder, "archive_pages"))


def archive_crawl_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article links that each crawl reaches before its pagination ends."""
    return archives.extract_crawl_links(
        read_table(spark, folder, "crawl_runs"),
        read_table(spark, folder, "archive_pages"),
    )


def crawl_stop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each crawl's progress and stop reason."""
    return archives.build_stop_report(
        read_table(spark, folder, "crawl_runs"),
        read_table(spark, folder, "archive_pages"),
    )


def archive_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of archive pages that needed retries or never loaded, and failed attempts by cause."""
    return archives.summarize_fetch_health(read_table(spark, folder, "archive_pages"))


def article_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the listing from each valid card in every article capture."""
    return articles.sound_cards(
        articles.with_cards(read_table(spark, folder, "article_pages"))
    )


def article_card_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the cards whose markup causes extraction to fail."""
    return collect.quarantine_cards(spark, folder, create_scratch_folder(spark)).rows


def article_refetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return linked articles that could not be fully extracted, with the failure reason."""
    return collect.queue_articles(spark, folder, create_scratch_folder(spark)).rows


def crawl_to_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the crawls and return the rows appended to the raw listings."""
    return collect.crawl(spark, folder, create_scratch_folder(spark)).rows


def crawl_to_cleaned_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned listings after adding newly crawled listings and filling missing cities."""
    return collect.crawl_and_clean(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def article_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess all article captures and return the rows appended to the raw listings."""
    return collect.backfill(spark, folder, create_scratch_folder(spark)).rows


def article_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find restaurants added to or removed from an article between captures."""
    return article_reports.diff_article_revisions(
        read_table(spark, folder, "article_pages")
    )


def extraction_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the captures and cards from which each field was extracted, per day."""
    return article_reports.compute_daily_coverage(
        read_table(spark, folder, "article_pages")
    )


def article_link_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles reachable from the archives through links in descriptions."""
    return article_reports.find_reachable_articles(
        archive_crawl_links(spark, folder), read_table(spark, folder, "raw_listings")
    )


def link_host_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the hosts linked from descriptions by link count."""
    return article_reports.rank_linked_hosts(read_table(spark, folder, "raw_listings"))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every link from arbitrary web pages, with its anchor text and absolute URL."""
    return links.extract_links(read_table(spark, folder, "pages"))
