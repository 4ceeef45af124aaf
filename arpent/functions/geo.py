"""Geospatial functions on a spherical Earth model.

Points are represented as 3D Cartesian coordinates in metres. The chord (straight-line) distance
between two points then needs no trigonometry and converts exactly to the great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_point(latitude: Column | str, longitude: Column | str) -> Column:
    """Return whether the coordinates are within ±90 and ±180 degrees; null if one is missing."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def to_cartesian(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert latitude and longitude in degrees to Earth-centred x, y and z in metres."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    xy_radius = F.cos(lat) * EARTH_RADIUS_METRES
    return [
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_METRES,
    ]


def squared_chord(point_a: list[Column], point_b: list[Column]) -> Column:
    """Return the squared Euclidean distance between two Cartesian points."""
    dx, dy, dz = (a - b for a, b in zip(point_a, point_b, strict=True))
    return dx * dx + dy * dy + dz * dz


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )


def squared_chord_to_arc(squared_length: Column) -> Column:
    """Convert a squared chord length to the great-circle distance in metres."""
    diameter = 2 * EARTH_RADIUS_METRES
    return F.asin(F.least(F.sqrt(squared_length) / diameter, F.lit(1.0))) * diameter
