"""Entity resolution and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from venuemill.matching import identity, misspelled, similar
from venuemill.models import (
    address_parts,
    card_recovery,
    category,
    duplicates,
    price,
    segments,
)
from venuemill.plans import upkeep
from venuemill.session import create_scratch_folder
from venuemill.sources.warehouse import read_table


def venue_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each raw listing to a venue cluster based on shared identifiers."""
    return identity.venue_clusters(read_table(spark, folder, "raw_listings"))


def venue_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one golden record per venue."""
    return upkeep.publish_venues(spark, folder, create_scratch_folder(spark)).rows


def misspelled_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of restaurants with the same address and nearly identical names."""
    return misspelled.misspelled_pairs(read_table(spark, folder, "restaurants"))


def similar_listing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate pairs of raw listings by name and address similarity."""
    return similar.similar_listings(read_table(spark, folder, "raw_listings"))


def duplicate_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether two listings that share a street number are the same restaurant."""
    return duplicates.score_candidate_pairs(read_table(spark, folder, "raw_listings"))


def category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each restaurant's category from its name and description."""
    return category.predict_categories(read_table(spark, folder, "restaurants"))


def price_level_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each restaurant's price level from its category and options."""
    return price.predict_price_levels(read_table(spark, folder, "restaurants"))


def restaurant_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster restaurants into eight segments by the options they offer."""
    return segments.segment_restaurants(read_table(spark, folder, "restaurants"))


def address_component_model(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw listing's address into street, unit, city, state, ZIP code and country using a trained model."""
    raw_df = read_table(spark, folder, "raw_listings")
    cleaned_df = read_table(spark, folder, "cleaned_listings")
    return address_parts.split_addresses(raw_df, cleaned_df)


def redesigned_card_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover listings from articles whose markup was redesigned."""
    captures_df = read_table(spark, folder, "article_pages")
    raw_df = read_table(spark, folder, "raw_listings")
    return card_recovery.recover_cards(captures_df, raw_df)
