"""Coordinate cells and map geometry."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def coordinate_cell(coordinate: Column, decimals: int = 5) -> Column:
    """Integer cell of a coordinate: ``coordinate * 10^decimals`` rounded half to even.

    ``round`` and ``bround`` on the decimal value disagree with this at ties
    such as 40.000705; ``rint`` of the double product matches NumPy's rounding.
    """
    return F.rint(coordinate * float(10 ** decimals)).cast("bigint")


def is_drawable(coordinate: Column) -> Column:
    """Present, numeric and non-zero: the points a map can draw."""
    return coordinate.isNotNull() & ~F.isnan(coordinate) & (coordinate != 0)


def mercator_x(longitude: Column, zoom: Column) -> Column:
    """Web Mercator world pixel x at ``zoom`` (world width ``256 * 2^zoom``)."""
    return (longitude + 180.0) / 360.0 * (F.pow(F.lit(2.0), zoom) * 256.0)


def mercator_y(latitude: Column, zoom: Column) -> Column:
    """Web Mercator world pixel y at ``zoom``."""
    lat = F.radians(latitude)
    return (1.0 - F.ln(F.tan(lat) + 1.0 / F.cos(lat)) / math.pi) / 2.0 * (F.pow(F.lit(2.0), zoom) * 256.0)


EARTH_RADIUS_M = 6_371_000.0


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Both coordinates are present and within the range of latitudes and longitudes."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def great_circle_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance in metres along the surface of a sphere of the earth's mean radius."""
    north = F.pow(F.sin(F.radians(other_latitude - latitude) / 2), 2)
    east = F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    half = north + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * east
    return F.asin(F.least(F.lit(1.0), F.sqrt(half))) * (2 * EARTH_RADIUS_M)


def sphere_xyz(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """The place in space, in metres from the earth's centre.

    Unlike degrees, these coordinates have no seam at longitude 180 and no narrow cells near the poles, and the
    straight distance between two places is never more than the one along the surface.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    return (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M, F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M, F.sin(lat) * EARTH_RADIUS_M)
