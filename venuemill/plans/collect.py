"""Jobs that ingest raw listings from captured pages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from venuemill.extract.archives import extract_crawl_links
from venuemill.extract.articles import broken_cards, with_cards
from venuemill.listings import collecting
from venuemill.listings.addresses import standardize_addresses
from venuemill.listings.cities import refill_cities
from venuemill.operators.ordering import with_global_row_number
from venuemill.plans.clean import append_cleaned
from venuemill.plans.result import JobResult, finish_job
from venuemill.schemas import CLEANED_COLUMNS, LISTING_COLUMNS
from venuemill.session import materialize, scratch_scope
from venuemill.sources.dataset import Dataset
from venuemill.sources.warehouse import Warehouse


def append_cards(
    raw_table: Dataset,
    cards: DataFrame,
    order_by: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Append cards to the raw listings, assigning new ids by ``order_by`` and keeping their capture and position."""
    numbered = with_global_row_number(
        collecting.to_raw_listings(cards),
        order_by,
        "listing_id",
        after=raw_table.highest("listing_id"),
    )
    return raw_table.append(numbered, label)


def _visited_articles(warehouse: Warehouse) -> DataFrame:
    links = extract_crawl_links(
        warehouse.read("crawl_runs"), warehouse.read("archive_pages")
    )
    return collecting.get_visited_articles(links, warehouse.read("article_pages"))


def collect_new_listings(warehouse: Warehouse, label: str | None = None) -> DataFrame:
    """Append new crawled listings to the raw listings, record skipped articles and cards, and return the new rows."""
    articles = materialize(_visited_articles(warehouse))
    warehouse.publish("article_refetch_queue", collecting.build_refetch_queue(articles))
    warehouse.publish("quarantine/crawled_cards", broken_cards(articles))
    raw_table = warehouse.writable("raw_listings")
    cards = collecting.find_new_listings(
        articles, raw_table.read(), collecting.VISIT_ORDER
    )
    return append_cards(raw_table, cards, [*collecting.VISIT_ORDER, "card_pos"], label)


@scratch_scope()
def crawl(spark: SparkSession, source: str, target: str | None = None) -> JobResult:
    """Traverse the captured archives and append new listings from the linked articles to the raw listings.

    The append is atomic and skips existing listings, so a restart never creates duplicates.
    """
    warehouse = Warehouse(spark, source, target)
    appended = collect_new_listings(warehouse)
    rows = appended.selectExpr(
        "crawl_id", "source_url AS article_url", "card_pos", *LISTING_COLUMNS
    )
    return finish_job(
        "crawl", rows, appended=warehouse.writable("raw_listings").rows_written()
    )


@scratch_scope()
def crawl_and_clean(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> JobResult:
    """Crawl, also append the new listings that have a zip to the cleaned listings, and fill missing cities.

    Both appends share a label, so a run interrupted between them reuses its appended raw listings on restart.
    """
    warehouse = Warehouse(spark, source, target)
    cleaned_table = warehouse.writable("cleaned_listings")
    cleaned_table.create()
    label = cleaned_table.next_label("crawl")
    max_existing_id = cleaned_table.highest("row_id")
    append_cleaned(
        cleaned_table,
        standardize_addresses(collect_new_listings(warehouse, label)).filter(
            "zip <> ''"
        ),
        now,
        label,
    )
    rewritten = cleaned_table.overwrite(refill_cities(cleaned_table.traced.read()))
    existing_id = when(col("row_id") <= max_existing_id, col("row_id")).alias("row_id")
    return finish_job(
        "crawl-and-clean", rewritten.select(existing_id, *CLEANED_COLUMNS)
    )


@scratch_scope()
def backfill(spark: SparkSession, source: str, target: str | None = None) -> JobResult:
    """Reprocess all historical article captures and append any listings missing from the raw listings."""
    warehouse = Warehouse(spark, source, target)
    raw_table = warehouse.writable("raw_listings")
    cards = collecting.recover_listings(
        warehouse.read("article_pages"), raw_table.read()
    )
    appended = append_cards(
        raw_table,
        cards.withColumn("fetched_at", col("last_seen")),
        ["capture_id", "card_pos"],
    )
    rows = appended.select(
        *LISTING_COLUMNS, "capture_id", "capture_count", "first_seen", "last_seen"
    )
    return finish_job("backfill", rows, appended=raw_table.rows_written())


def quarantine_cards(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Quarantine the malformed cards from all article captures."""
    warehouse = Warehouse(spark, source, target)
    rows = warehouse.publish(
        "quarantine/cards", broken_cards(with_cards(warehouse.read("article_pages")))
    )
    return finish_job("quarantine-cards", rows, broken_cards=rows.count())


@scratch_scope()
def queue_articles(
    spark: SparkSession, source: str, target: str | None = None
) -> JobResult:
    """Write the queue of linked articles that need to be refetched."""
    warehouse = Warehouse(spark, source, target)
    rows = warehouse.publish(
        "article_refetch_queue",
        collecting.build_refetch_queue(_visited_articles(warehouse)),
    )
    return finish_job("queue-articles", rows, queued=rows.count())
