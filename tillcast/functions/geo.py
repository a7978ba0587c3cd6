"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def is_valid_location(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are in range and not the (0, 0) placeholder for a missing location."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    components = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [component.alias(axis) for component, axis in zip(components, AXES)]


def great_circle_metres(dx: Column, dy: Column, dz: Column) -> Column:
    """Compute the great-circle distance from the difference of two unit vectors, rounded half up to metres."""
    half_chord = F.least(F.sqrt(dx * dx + dy * dy + dz * dz) / 2, F.lit(1.0))
    return F.floor(2 * EARTH_RADIUS_M * F.asin(half_chord) + 0.5)
