"""Geometry on a spherical earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vanelake.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_a, lon_a, lat_b, lon_b = map(F.radians, (lat_a, lon_a, lat_b, lon_b))
    lat_term = F.sin((lat_b - lat_a) / 2) ** 2
    lon_term = F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
    )


def to_cartesian_km(
    lat: ColumnOrName, lon: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert to earth-centred Cartesian coordinates, which are continuous across the antimeridian."""
    lat, lon = F.radians(lat), F.radians(lon)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat)
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        EARTH_RADIUS_KM * F.sin(lat),
    )
