"""Geospatial functions based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from venuemill.functions.text import as_column

EARTH_RADIUS_M = 6_371_000.0


def distance_m(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance in metres. The haversine formula stays accurate for nearby points."""
    sin_half_dlat = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlon = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def chord_length_m(arc_m: float) -> float:
    """Return the straight-line distance in metres between two points that are ``arc_m`` apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))
