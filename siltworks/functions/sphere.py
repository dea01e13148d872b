"""Positions and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Check that both coordinates are in range. Null inputs follow SQL null semantics."""
    return expr(f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180")


def position(latitude: str, longitude: str) -> Column:
    """Build a struct of `lat` and `lng` in degrees and Earth-centred `x`, `y`, `z` in km.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    lat = f"double({latitude})"
    lng = f"double({longitude})"
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians({lat}))"
    return expr(
        f"""struct({lat} AS lat, {lng} AS lng, {xy_radius} * cos(radians({lng})) AS x,
        {xy_radius} * sin(radians({lng})) AS y, {EARTH_RADIUS_KM} * sin(radians({lat})) AS z)"""
    )


def great_circle_km(from_col: str, to_col: str) -> Column:
    """Return the haversine distance in km between two `position` columns."""
    haversine = f"""pow(sin(radians({to_col}.lat - {from_col}.lat) / 2), 2)
        + cos(radians({from_col}.lat)) * cos(radians({to_col}.lat))
        * pow(sin(radians({to_col}.lng - {from_col}.lng) / 2), 2)"""
    return expr(f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord (straight-line) length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
