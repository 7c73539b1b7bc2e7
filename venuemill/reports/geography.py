"""Geospatial reports based on restaurant coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    col,
    expr,
    posexplode,
    size,
    struct,
    transform,
)

from venuemill.functions.geo import distance_m
from venuemill.functions.text import is_non_empty
from venuemill.functions.values import parse_coordinates, parse_zip5
from venuemill.operators.balance import with_columns_evaluated_once
from venuemill.operators.joins import lookup_join
from venuemill.operators.ordering import with_sequence_columns
from venuemill.operators.spatial import POINT_COLUMNS, dbscan, find_nearest_neighbors
from venuemill.session import materialize


def _select_coordinates(restaurants: DataFrame, *extra_columns: str) -> DataFrame:
    df = restaurants.select("id", "latitude", "longitude", *extra_columns)
    return with_columns_evaluated_once(df, **parse_coordinates()).drop(
        "latitude", "longitude"
    )


def nearby(
    restaurants: DataFrame, num_neighbors: int = 5, radius_m: float = 500
) -> DataFrame:
    """Find each geolocated restaurant's nearest neighbors within ``radius_m``, ranked by distance and then id."""
    points = _select_coordinates(restaurants).dropna()
    # Request one extra neighbor because the results can include the restaurant itself.
    points_with_neighbors = lookup_join(
        points,
        find_nearest_neighbors(points, points, num_neighbors + 1, radius_m),
        POINT_COLUMNS,
        "inner",
        salt_by="id",
    )
    neighbors_excluding_self = F.slice(
        F.filter("neighbors", lambda neighbor: neighbor["id"] != col("id")),
        1,
        num_neighbors,
    )
    return points_with_neighbors.select(
        "id", posexplode(neighbors_excluding_self).alias("index", "neighbor")
    ).selectExpr(
        "id",
        "index + 1 AS neighbor_rank",
        "neighbor.id AS neighbor_id",
        "neighbor.distance_m",
    )


def suggest_cities(
    restaurants: DataFrame, num_neighbors: int = 5, radius_m: float = 2000
) -> DataFrame:
    """For each restaurant without a city, suggest the most common city among its nearest neighbors.

    Ties are broken by city name in ascending order.
    """
    points = _select_coordinates(restaurants, "city")
    points_without_city = points.filter(~is_non_empty("city"))
    neighbors = find_nearest_neighbors(
        points_without_city.dropna(subset=POINT_COLUMNS),
        points.filter(is_non_empty("city")).dropna(),
        num_neighbors,
        radius_m,
    )
    cities = col("neighbors.city")
    candidates = transform(
        cities,
        lambda city: struct(
            size(array_remove(cities, city)).alias("against"), city.alias("city")
        ),
    )
    top_cities = neighbors.withColumn("winner", array_min(candidates)).selectExpr(
        *POINT_COLUMNS,
        "winner.city AS suggested_city",
        "size(neighbors) - winner.against AS vote_count",
        "size(neighbors) AS voter_count",
    )
    suggestions = lookup_join(
        points_without_city, top_cities, POINT_COLUMNS, salt_by="id"
    )
    return suggestions.select(
        "id", "suggested_city", "vote_count", "voter_count"
    ).fillna(0)


def cluster_dining_districts(
    restaurants: DataFrame, radius_m: float = 150, min_neighbors: int = 4
) -> DataFrame:
    """Cluster geolocated restaurants with DBSCAN, assigning each a ``role`` and ``district_id``."""
    clusters = dbscan(
        _select_coordinates(restaurants).dropna(), radius_m, min_neighbors
    )
    return clusters.withColumnRenamed("cluster_id", "district_id")


def find_coordinate_outliers(
    restaurants: DataFrame, min_group_size: int = 5, max_distance_m: float = 25_000
) -> DataFrame:
    """Find restaurants far from the exact median point of their five-digit zip, which suggests an incorrect lookup.

    Medians are selected by position in sorted order because Spark's ``median`` would hold all of a zip's values in
    one task's memory.
    """
    points = materialize(
        with_columns_evaluated_once(
            _select_coordinates(restaurants, "zip"), zip5=parse_zip5()
        )
        .drop("zip")
        .dropna()
    )
    axis_values = points.unpivot(["id", "zip5"], list(POINT_COLUMNS), "axis", "degrees")
    ranked_values = with_sequence_columns(
        axis_values, ["zip5", "axis"], ["degrees", "id"]
    ).filter(col("group_size") >= min_group_size)
    median_rows = ranked_values.filter(
        "2 * position BETWEEN group_size AND group_size + 2"
    )
    centers = median_rows.groupBy("zip5", "group_size").agg(
        *[
            expr(f"avg(degrees) FILTER (WHERE axis = '{axis}') AS center_{axis}")
            for axis in POINT_COLUMNS
        ]
    )
    distance = distance_m("lat", "lon", "center_lat", "center_lon").alias("distance_m")
    points_with_distance = lookup_join(
        points, centers, ["zip5"], "inner", salt_by="id"
    ).select("id", *centers.columns, distance)
    return points_with_distance.filter(col("distance_m") > max_distance_m)
