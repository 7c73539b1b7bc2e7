"""Reports on article changes over time and the links in listing descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    regexp_extract,
    struct,
    transform,
    when,
)

from venuemill.extract.articles import is_listing, with_cards
from venuemill.functions.text import NOT_FOUND
from venuemill.functions.times import utc_date
from venuemill.functions.urls import get_guide_root, link_host
from venuemill.operators.balance import with_columns_evaluated_once
from venuemill.operators.graph import hop_counts
from venuemill.operators.joins import lookup_join
from venuemill.operators.ordering import with_sequence_columns, with_global_row_number
from venuemill.schemas import LINKS_COLUMN, LISTING_KEY
from venuemill.session import materialize

_COVERAGE_FIELDS = {
    "with_name": "restaurant_name",
    "with_address": "address",
    "with_description": "restaurant_description",
    "with_phone": "phone",
    "with_website": "website",
    "with_venue_id": "venue_id",
}


def compute_daily_coverage(captures: DataFrame) -> DataFrame:
    """Count capture outcomes and cards with each field, per UTC day. A drop in coverage indicates a markup change."""
    valid_cards = F.filter("cards", lambda card: card["fault"].isNull())
    count_exprs = {
        "captures": "1",
        "failed_captures": "int(NOT loaded)",
        "cardless_captures": "int(loaded AND size(cards) = 0)",
        "broken_cards": "size(cards) - size(sound)",
        "sound_cards": "size(sound)",
    } | {
        metric: f"size(array_remove(sound.{field}, '{NOT_FOUND[field]}'))"
        for metric, field in _COVERAGE_FIELDS.items()
    }
    pages = with_cards(captures).withColumns(
        {"sound": valid_cards, "fetch_date": utc_date("fetched_at")}
    )
    capture_counts = pages.selectExpr(
        "capture_id",
        "fetch_date",
        *[f"{sql} AS {name}" for name, sql in count_exprs.items()],
    )
    return (
        capture_counts.distinct()
        .groupBy("fetch_date")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )


def diff_article_revisions(captures: DataFrame) -> DataFrame:
    """Return the restaurants ``added`` or ``dropped`` between an article's consecutive captures that have listings."""

    def diff_venues(left_column: str, right_column: str, change_type: str) -> Column:
        return transform(
            array_except(left_column, right_column),
            lambda venue: venue.withField("change", lit(change_type)),
        )

    venues = transform(
        F.filter("cards", is_listing),
        lambda card: struct(*[card[name].alias(name) for name in LISTING_KEY]),
    )
    pages = with_columns_evaluated_once(with_cards(captures), venues=venues).select(
        "url", "capture_id", "fetched_at", "venues"
    )
    revisions = materialize(
        pages.filter("size(venues) > 0").dropDuplicates(["capture_id"])
    )
    revision_pairs = with_sequence_columns(
        revisions,
        ["url"],
        ["fetched_at", "capture_id"],
        previous=["capture_id", "venues"],
    )
    changes = concat(
        diff_venues("venues", "previous_venues", "added"),
        diff_venues("previous_venues", "venues", "dropped"),
    )
    return revision_pairs.select(
        "url", "capture_id", "previous_capture_id", inline(changes)
    )


def _explode_description_links(raw_listings: DataFrame) -> DataFrame:
    return raw_listings.select(
        "listing_id", "source_url", explode(f"{LINKS_COLUMN}.url").alias("url")
    )


def rank_linked_hosts(raw_listings: DataFrame) -> DataFrame:
    """Rank the hosts linked from descriptions by link count, with listing and article counts. Ties share a rank."""
    links = with_columns_evaluated_once(
        _explode_description_links(raw_listings), host=link_host(col("url"))
    ).filter("host IS NOT NULL")
    links_per_listing = links.groupBy("host", "source_url", "listing_id").count()
    host_counts = links_per_listing.groupBy("host").agg(
        F.sum("count").alias("link_count"),
        count("*").alias("listing_count"),
        count_distinct("source_url").alias("article_count"),
    )
    numbered_hosts = with_global_row_number(
        host_counts, [desc("link_count"), "host"], "place"
    )
    ranks = numbered_hosts.groupBy("link_count").agg(F.min("place").alias("host_rank"))
    return lookup_join(numbered_hosts, ranks, ["link_count"], salt_by="host").drop(
        "place"
    )


def find_reachable_articles(
    crawl_links: DataFrame, raw_listings: DataFrame
) -> DataFrame:
    """Find the articles reachable from the archives via description links, with the minimum hop count for each."""
    root_url = get_guide_root()
    stripped_url = regexp_extract("url", r"\A[^#?]*", 0)
    target_url = when(
        stripped_url.startswith("/"), concat(lit(root_url), stripped_url)
    ).otherwise(stripped_url)
    links = with_columns_evaluated_once(
        _explode_description_links(raw_listings), target=target_url
    ).selectExpr("source_url AS source", "target")
    article_links = links.filter(
        col("target").startswith(f"{root_url}/") & col("target").contains("/maps/")
    )
    reachable_articles = hop_counts(
        crawl_links.select("article_url"), article_links
    ).toDF("article_url", "hops")
    scraped_articles = raw_listings.selectExpr(
        "source_url AS article_url", "true AS scraped"
    ).distinct()
    return reachable_articles.join(scraped_articles, "article_url", "left").fillna(
        False, ["scraped"]
    )
