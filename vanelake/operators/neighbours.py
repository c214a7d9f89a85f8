"""Radius searches for nearby cities and grid nodes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.geo import EARTH_RADIUS_KM, distance_km, to_cartesian_km

# Cities within this distance usually have similar weather.
NEIGHBOUR_RADIUS_KM = 150.0

_AXES = ("cube_x", "cube_y", "cube_z")


def filter_valid_coordinates(cities: DataFrame) -> DataFrame:
    """Return ``city_name``, ``latitude`` and ``longitude`` for cities with valid coordinates."""
    is_valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return cities.filter(is_valid).select("city_name", "latitude", "longitude")


def find_nearby_pairs(
    cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Pair each ``city_name`` with every ``neighbour`` within the radius, including itself.

    Cities are bucketed into a 3D grid with cells as wide as the radius, and compared only within
    the same or adjacent cells. The poles and the antimeridian need no special handling.
    """
    position = to_cartesian_km("latitude", "longitude")
    points = filter_valid_coordinates(cities).withColumns(
        {axis: F.floor(km / radius_km) for axis, km in zip(_AXES, position)}
    )
    neighbours = points.withColumnsRenamed(
        {
            "city_name": "neighbour",
            "latitude": "other_latitude",
            "longitude": "other_longitude",
        }
    )
    for axis in _AXES:
        points = points.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    distance = distance_km("latitude", "longitude", "other_latitude", "other_longitude")
    pairs = points.join(neighbours, list(_AXES)).filter(distance <= radius_km)
    return pairs.select("city_name", "neighbour")


def find_nearby_grid_nodes(cities: DataFrame, radius_km: float) -> DataFrame:
    """Return the whole-degree grid nodes within the radius of each city, with ``distance_km``.

    Nodes have ``grid_lat`` from -89 to 89 and ``grid_lon`` from -180 to 179. Candidates are
    generated from each city's bounding box, which avoids a join.
    """
    radius_rad = radius_km / EARTH_RADIUS_KM
    radius_deg = math.degrees(radius_rad)
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    half_width = F.degrees(F.asin(math.sin(radius_rad) / F.cos(F.radians(latitude))))
    lats = F.sequence(F.floor(latitude - radius_deg), F.ceil(latitude + radius_deg))
    lons = F.when(
        F.abs(latitude) + radius_deg >= 89, F.sequence(F.lit(-180), F.lit(179))
    ).otherwise(
        F.sequence(F.floor(longitude - half_width), F.ceil(longitude + half_width))
    )
    nodes = (
        filter_valid_coordinates(cities)
        .withColumn("grid_lat", F.explode(lats))
        .filter(F.col("grid_lat").between(-89, 89))
        .withColumn("grid_lon", F.explode(lons))
    )
    return nodes.select(
        "city_name",
        F.col("grid_lat").cast("int"),
        (F.pmod(F.col("grid_lon") + 180, F.lit(360)) - 180)
        .cast("int")
        .alias("grid_lon"),
        distance_km("latitude", "longitude", "grid_lat", "grid_lon").alias(
            "distance_km"
        ),
    ).filter(F.col("distance_km") <= radius_km)
