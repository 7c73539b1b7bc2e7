"""Queries that load and maintain the restaurants table."""

from pyspark.sql import DataFrame, SparkSession

from venuemill.listings import loading
from venuemill.plans import full_run, load, upkeep
from venuemill.queries import AS_OF_TIMESTAMP
from venuemill.session import create_scratch_folder
from venuemill.sources.warehouse import read_table


def collect_clean_enhance_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the captured pages and return the restaurants table."""
    return full_run.run_all(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def enhance_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich and load all cleaned listings, then return the restaurants table."""
    return full_run.enhance_and_load(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def load_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurants table after upserting the enhanced listings log into it."""
    return load.load(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def load_runs_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurants table after an upsert that skips any run containing a constraint violation."""
    return load.load(
        spark,
        folder,
        create_scratch_folder(spark),
        policy="strict",
        now=AS_OF_TIMESTAMP,
    ).rows


def load_keep_known_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurants table after an upsert that preserves existing values where lookups failed."""
    return load.load(
        spark,
        folder,
        create_scratch_folder(spark),
        policy="keep-known",
        now=AS_OF_TIMESTAMP,
    ).rows


def restaurant_table_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return a new restaurants table populated from the enhanced listings log."""
    return load.set_up(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log rows that cannot be loaded, with the rejection reason."""
    return load.quarantine_log_rows(spark, folder, create_scratch_folder(spark)).rows


def load_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows a load would insert or update and the columns it would set to null."""
    return loading.build_change_report(
        read_table(spark, folder, "enhanced_listings"),
        read_table(spark, folder, "restaurants"),
    )


def restaurant_table_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a timestamped backup of the restaurants table and read it back."""
    return upkeep.back_up(
        spark, folder, create_scratch_folder(spark), now=AS_OF_TIMESTAMP
    ).rows


def restaurant_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurants table's row count and one sample record."""
    return upkeep.check_table(spark, folder).rows


def restaurant_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each restaurant's rating, price and category."""
    return upkeep.publish_history(spark, folder, create_scratch_folder(spark)).rows
