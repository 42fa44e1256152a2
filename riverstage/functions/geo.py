"""Geospatial expressions based on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude in degrees to Earth-centred x, y and z coordinates in km."""
    lat, lon = radians(lat), radians(lon)
    axis_distance = EARTH_RADIUS_KM * cos(lat)
    return (
        axis_distance * cos(lon),
        axis_distance * sin(lon),
        EARTH_RADIUS_KM * sin(lat),
    )


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_central_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(
        lon_b - lon_a
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(F.abs(hav_central_angle), lit(1.0))))
