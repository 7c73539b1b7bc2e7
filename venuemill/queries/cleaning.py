"""Queries for address standardization, city imputation and deduplication."""

from pyspark.sql import DataFrame, SparkSession

from venuemill.listings import addresses, cities, cleaning, dedupe
from venuemill.operators.balance import repartition_if_small
from venuemill.plans import clean
from venuemill.queries import AS_OF_TIMESTAMP
from venuemill.reports import quality
from venuemill.schemas import LINKS_COLUMN
from venuemill.session import create_scratch_folder
from venuemill.sources.warehouse import read_table


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize raw listings that have a ZIP code, fill missing cities and deduplicate."""
    return clean.clean(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def clean_listings_zip_optional(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize and deduplicate all raw listings, including those without a ZIP code."""
    return clean.clean(
        spark,
        folder,
        create_scratch_folder(spark),
        require_zip=False,
        sort_by_city=False,
        now=AS_OF_TIMESTAMP,
    ).rows


def refill_cleaned_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned listings after rewriting them with missing cities filled."""
    return clean.refill(spark, folder, create_scratch_folder(spark)).rows


def cleaning_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count all cleaned listings, those missing a city, and those with a city, state and ZIP code."""
    return clean.report_progress(spark, folder).rows


def address_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw listing's address into street, city, state and ZIP code."""
    raw_df = repartition_if_small(
        read_table(spark, folder, "raw_listings").select("listing_id", "address"),
        "listing_id",
    )
    return addresses.standardize_addresses(raw_df).drop("address")


def address_standardize_tail_states(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize addresses, abbreviating only trailing state names, and flag differences from the default rules."""
    raw_df = repartition_if_small(
        read_table(spark, folder, "raw_listings").select("listing_id", "address"),
        "listing_id",
    )
    return addresses.compare_rules(raw_df, addresses.TAIL_STATE_RULES).drop("address")


def fill_missing_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned listing's city after imputation, treating nulls and empty strings as distinct."""
    filled_df = cities.fill_empty_cities(
        read_table(spark, folder, "cleaned_listings"), "row_id"
    )
    return filled_df.select("row_id", "state", "zip", "city", "changed")


def listing_dedupe_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each cleaned listing's deduplication outcome, with the matching rule and row for each duplicate."""
    return dedupe.audit_duplicates(read_table(spark, folder, "cleaned_listings"))


def listing_dedupe_blank_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the cleaned listings, preferring rows with a non-blank city and ZIP code."""
    listings_df = read_table(spark, folder, "cleaned_listings").drop("written_at")
    return dedupe.remove_duplicates(listings_df, blank_as_null=True)


def listing_first_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first raw listing for each name and address, with its occurrence count."""
    return dedupe.first_arrivals(read_table(spark, folder, "raw_listings"))


def listing_text_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize whitespace in the raw listings' text columns and add the first available contact."""
    return cleaning.clean_text_columns(read_table(spark, folder, "raw_listings")).drop(
        "scraped_at", "source_url", LINKS_COLUMN
    )


def address_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each cleaned listing's ZIP code, city and state."""
    return quality.validate_addresses(read_table(spark, folder, "cleaned_listings"))


def zip_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List the conflicting cities for each state and ZIP code where city imputation is ambiguous."""
    return quality.find_city_conflicts(read_table(spark, folder, "cleaned_listings"))
