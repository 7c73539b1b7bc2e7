"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from venuemill.queries import AS_OF_TIMESTAMP
from venuemill.session import create_scratch_folder
from venuemill.streaming import listings, restaurants


def stream_article_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream of article captures and return the rows added to the raw listings."""
    return listings.ingest_articles(spark, folder, create_scratch_folder(spark)).rows


def stream_first_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream of raw listings by name and address, keeping the first occurrence."""
    return listings.pass_first_arrivals(
        spark, folder, create_scratch_folder(spark)
    ).rows


def stream_clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the stream of raw listings, keep those with a zip and backfill missing cities."""
    return listings.clean_on_arrival(spark, folder, create_scratch_folder(spark)).rows


def stream_cleaning_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaning progress counts per five-minute window."""
    return listings.watch_progress(spark, folder, create_scratch_folder(spark)).rows


def stream_enhance_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Enhance the stream of cleaned listings with place details."""
    return restaurants.enhance_on_arrival(
        spark, folder, create_scratch_folder(spark)
    ).rows


def stream_latest_place_details(spark: SparkSession, folder: str) -> DataFrame:
    """Track the best available place details for each lookup URL."""
    return restaurants.track_place_details(
        spark, folder, create_scratch_folder(spark)
    ).rows


def stream_load_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the enhanced log into the restaurants table and return the table."""
    return restaurants.load_on_arrival(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows
