"""Approximate aggregates using sketches, which are cheap because they are fixed-size and merge before the shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    percentile_approx,
    xxhash64,
)

from venuemill.functions.text import or_default
from venuemill.functions.times import utc_date
from venuemill.functions.values import review_count

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION = 14
# Bounds the error of quantile ranks and frequent-item counts to a few ten-thousandths of the row count.
_SKETCH_SIZE = 10_000


def estimate_distinct_listings(raw_listings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct names and listings per UTC day (``unknown`` if null) and overall (``all``)."""
    name = or_default("restaurant_name")
    address = or_default("address")
    daily_sketches = raw_listings.groupBy(utc_date("scraped_at").alias("day")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(name), _HLL_PRECISION).alias("names"),
        hll_sketch_agg(xxhash64(name, address), _HLL_PRECISION).alias("listings"),
    )
    merged_sketches = daily_sketches.selectExpr(
        "'all'",
        "nvl(sum(row_count), 0)",
        "hll_union_agg(names)",
        "hll_union_agg(listings)",
    )
    period_sketches = daily_sketches.selectExpr(
        "nvl(string(day), 'unknown') AS period", "row_count", "names", "listings"
    ).union(merged_sketches)
    return period_sketches.select(
        "period",
        "row_count",
        hll_sketch_estimate("names").alias("approx_names"),
        hll_sketch_estimate("listings").alias("approx_listings"),
    )


def estimate_frequent_names(
    raw_listings: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Return the frequent restaurant names with approximate counts.

    Includes every name whose share of the rows with a non-null name is at least ``min_support``, and no name whose
    share is below half of that.
    """
    max_items_tracked = max(_SKETCH_SIZE, math.ceil(50 / min_support))
    summary = raw_listings.filter("restaurant_name IS NOT NULL").selectExpr(
        f"approx_top_k(restaurant_name, {math.ceil(2 / min_support)}, {max_items_tracked}) AS names",
        "count(*) AS total_rows",
    )
    name_counts = summary.select(inline("names"), "total_rows").toDF(
        "restaurant_name", "approx_count", "total_rows"
    )
    return name_counts.filter(
        col("approx_count") >= 0.75 * min_support * col("total_rows")
    )


def estimate_review_quantiles(restaurants: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of review counts per category."""
    review_counts = restaurants.select(
        or_default("restaurant_category").alias("category"),
        review_count().alias("reviews"),
    )
    quantiles = (
        review_counts.dropna()
        .groupBy("category")
        .agg(
            count("*").alias("restaurant_count"),
            percentile_approx("reviews", [0.5, 0.9, 0.99], _SKETCH_SIZE).alias("at"),
        )
    )
    return quantiles.selectExpr(
        "category", "restaurant_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )
