"""Queries for place page extraction and listing enhancement."""

from pyspark.sql import DataFrame, SparkSession

from venuemill.extract import places
from venuemill.functions.urls import is_map_link_missing
from venuemill.listings import enhancing
from venuemill.operators.balance import repartition_if_small
from venuemill.plans import enhance
from venuemill.queries import AS_OF_TIMESTAMP
from venuemill.reports import quality
from venuemill.schemas import BASIC_COLUMNS, LISTING_KEY, TEXT_COLUMNS
from venuemill.session import create_scratch_folder
from venuemill.sources.warehouse import read_table


def place_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the rating, review count, category, price and coordinates from each place capture."""
    basics = places.with_basics(read_table(spark, folder, "place_pages"))
    return basics.select("capture_id", *BASIC_COLUMNS, "has_sections").distinct()


def place_options(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each place capture's options and whether they are offered."""
    return places.options(read_table(spark, folder, "place_pages"))


def place_details(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all detail columns from each place capture."""
    return enhance.extract_places(spark, folder, create_scratch_folder(spark)).rows


def lookup_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URL used to look up place details for each cleaned listing."""
    listings = enhancing.with_lookup_url(read_table(spark, folder, "cleaned_listings"))
    return listings.select(
        "row_id", "lookup_url", is_map_link_missing().alias("is_search")
    )


def place_fetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lookup URLs whose place page needs to be fetched, with the reason for each."""
    return enhance.queue_places(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def enhance_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Join place details to all cleaned listings and return the rows appended to the enhanced log."""
    return enhance.enhance(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def enhance_listings_matched_only(spark: SparkSession, folder: str) -> DataFrame:
    """Enhance only the listings whose lookup URL has a capture."""
    return enhance.enhance(
        spark,
        folder,
        create_scratch_folder(spark),
        matched_only=True,
        now=AS_OF_TIMESTAMP,
    ).rows


def enhance_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Enhance only the listings that are not yet in the enhanced log."""
    return enhance.enhance(
        spark, folder, create_scratch_folder(spark), resume=True, now=AS_OF_TIMESTAMP
    ).rows


def missing_listings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned listings whose name does not appear in the enhanced log."""
    return enhance.report_missing(spark, folder, create_scratch_folder(spark)).rows


def listing_exists_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each cleaned listing exists in the enhanced log, for each of three join keys."""
    join_keys = {
        "by_name_address": LISTING_KEY,
        "by_name_zip": ("restaurant_name", "zip"),
        "by_venue_id": ("venue_id",),
    }
    listings = read_table(spark, folder, "cleaned_listings")
    enhanced_log = read_table(spark, folder, "enhanced_listings")
    return enhancing.flag_existing(listings, enhanced_log, join_keys)


def stage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report which pipeline stage each cleaned listing has reached."""
    stage_tables = ("cleaned_listings", "enhanced_listings", "restaurants")
    return quality.reconcile_stages(
        *[read_table(spark, folder, name) for name in stage_tables]
    )


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, blank, placeholder and populated values in each text column of the enhanced log."""
    enhanced_log = repartition_if_small(
        read_table(spark, folder, "enhanced_listings"), "log_id"
    )
    return quality.profile_column_completeness(enhanced_log, TEXT_COLUMNS)
