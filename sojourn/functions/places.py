"""Expressions for addresses, coordinates and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def country_from_address(address: Column) -> Column:
    """Extract the last comma-separated part of an address; empty string if the address is null."""
    return F.substring_index(F.coalesce(address, F.lit("")), ", ", -1)


def coordinates_nan_to_null() -> dict[str, Column]:
    """Return `latitude` and `longitude` expressions that replace NaN with null."""
    return {name: F.nanvl(name, F.lit(None)) for name in ("latitude", "longitude")}


def has_valid_coordinates() -> Column:
    """Check whether the row's `latitude` and `longitude` are both non-null and in range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance between two points; null unless all coordinates are finite."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    hav_angle = haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1)
    clamped = F.least(F.greatest(hav_angle, F.lit(0.0)), F.lit(1.0))
    return F.when(hav_angle < math.inf, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))


def cartesian_position_km() -> Column:
    """Convert coordinates to 3D Cartesian, avoiding edge cases at the antimeridian and poles."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    xy_radius = F.when(
        F.abs("latitude") < 90, EARTH_RADIUS_KM * F.cos(latitude)
    ).otherwise(0.0)
    return F.array(
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_KM * F.sin(latitude),
    )


def chord_km(arc: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in kilometres."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / (2 * EARTH_RADIUS_KM), math.pi / 2))


def arc_km(chord: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
