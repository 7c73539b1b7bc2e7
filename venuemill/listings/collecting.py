"""Extract new raw listings from article links and page captures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    exists,
    isnotnull,
    max_by,
    size,
    struct,
    when,
)

from venuemill.extract.articles import explode_cards, is_listing, with_cards
from venuemill.listings.dedupe import DEDUP_KEY, find_new_records, with_dedup_key
from venuemill.operators.grouping import keep_first
from venuemill.schemas import LISTING_COLUMNS

VISIT_ORDER = ("crawl_id", "page_number", "entry_pos")


def get_visited_articles(links: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per linked article: its first visit, ``times_linked``, and the cards of its latest loaded capture.

    ``loaded`` is false if no capture loaded. Pages are parsed before the shuffle, so only their cards are shuffled.
    """
    visits = links.groupBy("article_url").agg(
        F.min(struct(*VISIT_ORDER)).alias("visit"), count("*").alias("times_linked")
    )
    latest = keep_first(
        with_cards(captures),
        ["url"],
        [desc("loaded"), desc("fetched_at"), desc("capture_id")],
    )
    visits = visits.select("article_url", "visit.*", "times_linked")
    return visits.join(latest, col("article_url") == col("url"), "left").fillna(
        False, ["loaded"]
    )


def build_refetch_queue(articles: DataFrame) -> DataFrame:
    """Return the visited articles that could not be fully extracted, with the failure reason."""
    reason = (
        when(col("capture_id").isNull(), "not_captured")
        .when(~col("loaded"), "load_failed")
        .when(size("cards") == 0, "no_cards")
        .when(exists("cards.fault", isnotnull), "broken_card")
    )
    capture_id = when(col("loaded"), col("capture_id")).alias("capture_id")
    return articles.select(
        "article_url", reason.alias("reason"), capture_id, "times_linked"
    ).filter("reason IS NOT NULL")


def extract_reachable_listings(pages: DataFrame) -> DataFrame:
    """Return the cards that have a name and an address, stopping at the first malformed card on each page."""
    cards = explode_cards(pages)
    return cards.filter(col("reachable") & is_listing(cards))


def find_new_listings(
    pages: DataFrame, raw: DataFrame, page_order: Sequence[str]
) -> DataFrame:
    """Return the first reachable card for each name and address not already in ``raw``."""
    return find_new_records(
        extract_reachable_listings(pages), raw, [*page_order, "card_pos"]
    )


def to_raw_listings(cards: DataFrame) -> DataFrame:
    """Rename the cards' page columns to match the raw listings schema."""
    return cards.withColumnsRenamed({"url": "source_url", "fetched_at": "scraped_at"})


def recover_listings(captures: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the latest card for each name and address not already in ``raw``.

    Searches all captures, including cards that follow a malformed card.
    """
    cards = explode_cards(with_cards(captures))
    recency_key = struct("fetched_at", "capture_id", -col("card_pos"))
    venues = (
        with_dedup_key(cards.filter(is_listing(cards)))
        .groupBy(*DEDUP_KEY)
        .agg(
            max_by(
                struct(*LISTING_COLUMNS, "url", "card_pos", "capture_id"), recency_key
            ).alias("card"),
            count_distinct("capture_id").alias("capture_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    missing_venues = venues.join(
        with_dedup_key(raw).select(*DEDUP_KEY).distinct(), list(DEDUP_KEY), "left_anti"
    )
    return missing_venues.select("card.*", "capture_count", "first_seen", "last_seen")
