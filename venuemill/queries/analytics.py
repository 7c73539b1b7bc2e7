"""Statistical and geospatial queries on restaurants."""

from pyspark.sql import DataFrame, SparkSession

from venuemill.operators.balance import repartition_if_small
from venuemill.plans import upkeep
from venuemill.reports import estimates, geography, history, restaurants
from venuemill.session import create_scratch_folder
from venuemill.sources.warehouse import read_table


def restaurants_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return restaurants with validated numeric rating, review count, price level and coordinates."""
    return upkeep.publish_typed(spark, folder, create_scratch_folder(spark)).rows


def zip_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize stored ZIP codes and restore dropped leading zeros."""
    return restaurants.normalize_zip_codes(read_table(spark, folder, "restaurants"))


def restaurant_damaged_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid ratings, review counts, coordinates, states and ZIP codes in the restaurants table."""
    return restaurants.find_invalid_values(read_table(spark, folder, "restaurants"))


def restaurant_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per restaurant and option."""
    return restaurants.options(
        repartition_if_small(read_table(spark, folder, "restaurants"), "id")
    )


def option_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each option's prevalence per category and the mean rating of restaurants that offer it."""
    return restaurants.compute_option_prevalence(
        repartition_if_small(read_table(spark, folder, "restaurants"), "id")
    )


def top_rated_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-rated restaurants per city among those meeting the minimum review count."""
    return restaurants.rank_top_rated_by_city(read_table(spark, folder, "restaurants"))


def location_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up restaurant counts and ratings by ZIP code, city, state and overall."""
    return restaurants.build_location_rollup(read_table(spark, folder, "restaurants"))


def chain_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize geographic coverage and ratings for restaurant names with multiple locations."""
    return restaurants.summarize_chains(read_table(spark, folder, "restaurants"))


def most_featured_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty venues per state by article count."""
    return history.rank_most_featured(read_table(spark, folder, "raw_listings"))


def nearby_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Find each restaurant's five nearest neighbors within 500 metres."""
    return geography.nearby(read_table(spark, folder, "restaurants"))


def coordinate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find restaurants located far from the median coordinates of their ZIP code."""
    return geography.find_coordinate_outliers(read_table(spark, folder, "restaurants"))


def city_from_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a city for each restaurant missing one, using a k-nearest-neighbors vote."""
    return geography.suggest_cities(read_table(spark, folder, "restaurants"))


def dining_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Group restaurants into dining districts using density-based clustering."""
    return geography.cluster_dining_districts(read_table(spark, folder, "restaurants"))


def approx_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of scraped names and listings, per day and overall."""
    return estimates.estimate_distinct_listings(
        read_table(spark, folder, "raw_listings")
    )


def approx_review_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of review counts per category."""
    return estimates.estimate_review_quantiles(read_table(spark, folder, "restaurants"))


def approx_frequent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent names in the raw listings, with approximate counts."""
    return estimates.estimate_frequent_names(read_table(spark, folder, "raw_listings"))
