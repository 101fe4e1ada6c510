"""Positions and distances on a spherical Earth. Arguments are column names or SQL expressions.

Spatial searches use unit vectors. Chord distance increases monotonically with great-circle
distance and needs no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Treat distances within 0.1 mm as equal, so floating-point error never breaks a tie.
CHORD_TIE_TOLERANCE = 1e-7 / EARTH_RADIUS_KM


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether both coordinates are in range; false for null and NaN."""
    return F.expr(f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180) IS TRUE")


def unit_vector(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert coordinates to an ``(x, y, z)`` unit vector struct. Longitude 180 maps to -180."""
    lat_rad = f"radians({lat})"
    lon_rad = f"radians(if({lon} = 180, -180, {lon}))"
    x = f"cos({lat_rad}) * cos({lon_rad})"
    y = f"cos({lat_rad}) * sin({lon_rad})"
    return F.expr(f"struct({x} AS x, {y} AS y, sin({lat_rad}) AS z)")


def vector_norm(component_template: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template with ``{axis}`` placeholders."""
    squares = (
        f"({component_template}) * ({component_template})".format(axis=axis)
        for axis in AXES
    )
    return F.expr(f"sqrt({' + '.join(squares)})")


def chord_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance between two unit vectors."""
    return vector_norm(f"{a}.{{axis}} - {b}.{{axis}}")


def chord_to_km(chord_length: str) -> Column:
    """Convert a unit-sphere chord length to a great-circle distance in kilometres."""
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(least({chord_length} / 2, 1))")


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a unit-sphere chord length."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
