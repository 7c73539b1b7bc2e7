"""Resolve venue identity by clustering listings that are transitively linked by shared identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from venuemill.functions.text import fold, is_missing, unless_missing
from venuemill.listings.addresses import standardize_addresses
from venuemill.operators.graph import connected_components
from venuemill.operators.joins import lookup_join
from venuemill.schemas import ADDRESS_COLUMNS
from venuemill.session import materialize

VOTED_COLUMNS = (
    "restaurant_name",
    "address",
    "phone",
    "website",
    "google_maps_link",
    "venue_id",
)


def _match_keys() -> list[Column]:
    name, address = (
        fold(unless_missing(column)) for column in ("restaurant_name", "address")
    )
    # Normalized text never contains a newline, so it is a safe delimiter between name and address.
    return [
        unless_missing("venue_id"),
        unless_missing("google_maps_link"),
        concat(name, lit("\n"), address),
    ]


def _assign_cluster_ids(raw_listings: DataFrame) -> DataFrame:
    """Assign cluster ids, linking each row only to the smallest listing id per identifier instead of to every match.

    For most rows, all identifiers resolve to the same listing, so they add no edges to the graph.
    """
    identifiers = _match_keys()
    join_keys = ["kind", "identifier"]
    exploded = raw_listings.select(
        "listing_id", posexplode(array(*identifiers)).alias(*join_keys)
    )
    # Keep the first identifier kind even when null so that rows with no identifiers are not dropped.
    exploded = exploded.filter("identifier IS NOT NULL OR kind = 0")
    min_ids = (
        exploded.filter("identifier IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.min("listing_id").alias("holder"))
    )
    min_id_by_kind = array(
        *[
            F.min(when(col("kind") == kind, col("holder")))
            for kind in range(len(identifiers))
        ]
    )
    links = (
        lookup_join(exploded, min_ids, join_keys, salt_by="listing_id")
        .groupBy("listing_id")
        .agg(min_id_by_kind.alias("holders"))
    )
    links = materialize(
        links.withColumn("node", coalesce(array_min("holders"), "listing_id"))
    )
    components = connected_components(
        links.selectExpr("node AS source", "explode(holders) AS target")
    )
    clustered = lookup_join(
        links.drop("holders"), components, ["node"], salt_by="listing_id"
    )
    return clustered.select(
        "listing_id", coalesce("component", "node").alias("cluster_id")
    )


def venue_clusters(raw_listings: DataFrame) -> DataFrame:
    """Return each listing's ``cluster_id`` (the smallest listing id in its cluster) and ``cluster_size``.

    Listings are linked transitively when they share a venue id, a map link, or both name and address.
    """
    assignments = materialize(_assign_cluster_ids(raw_listings))
    sizes = assignments.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(assignments, sizes, ["cluster_id"], salt_by="listing_id")


def golden_records(raw_listings: DataFrame) -> DataFrame:
    """Build one record per cluster from each column's most frequent non-missing value, breaking ties by recency."""
    listings = raw_listings.join(
        materialize(_assign_cluster_ids(raw_listings)), "listing_id"
    )
    value_counts = (
        listings.unpivot(
            ["cluster_id", "listing_id"], list(VOTED_COLUMNS), "field", "value"
        )
        .groupBy("cluster_id", "field", "value")
        .agg(struct(count("*"), F.max("listing_id")).alias("support"))
        .filter(~is_missing("value"))
    )
    mode_exprs = [
        expr(f"max_by(value, support) FILTER (WHERE field = '{name}') AS {name}")
        for name in VOTED_COLUMNS
    ]
    clusters = listings.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.max("scraped_at").alias("last_seen")
    )
    merged = clusters.join(
        value_counts.groupBy("cluster_id").agg(*mode_exprs), "cluster_id", "left"
    )
    return standardize_addresses(merged).select(
        "cluster_id", "cluster_size", *VOTED_COLUMNS, *ADDRESS_COLUMNS, "last_seen"
    )
