"""Geospatial helpers using 3D Cartesian coordinates to avoid special cases at the poles and the antimeridian."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin

EARTH_RADIUS_METRES = 6_371_000
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert coordinates in degrees to ``x``, ``y`` and ``z`` in metres from the centre of a spherical Earth."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return {axis: value * EARTH_RADIUS_METRES for axis, value in zip(AXES, unit_vector)}


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance, both in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(metres / (2 * EARTH_RADIUS_METRES))


def chord_to_arc(metres: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_METRES * asin(metres / (2 * EARTH_RADIUS_METRES))
