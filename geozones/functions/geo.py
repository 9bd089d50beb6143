"""Geometry as built-in Column expressions, so they stay inside whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every great-circle distance.
EARTH_RADIUS_M = 6371008.8
# Latitude limit of the square Web Mercator world, in degrees.
MERCATOR_MAX_LAT = 85.0511
# Coordinates carry at most seven decimals, so degrees * 1e7 is a lossless integer.
UNITS_PER_DEGREE = 10_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_position(lat: str | Column, lon: str | Column) -> Column:
    """True when both values are finite numbers inside the WGS84 ranges; never null."""
    la, lo = _col(lat), _col(lon)
    ok = (
        la.isNotNull()
        & lo.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(lo)
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
    )
    return F.coalesce(ok, F.lit(False))


def in_box(lat, lon, south, west, north, east) -> Column:
    """Inclusive box test; longitudes wrap across the antimeridian when west > east.

    Box edges may be Python numbers or Columns.  Null or NaN positions are outside.
    """
    la, lo = _col(lat), _col(lon)
    s, w, n, e = (x if isinstance(x, Column) else F.lit(x) for x in (south, west, north, east))
    lat_ok = (la >= s) & (la <= n)
    lon_ok = F.when(w <= e, (lo >= w) & (lo <= e)).otherwise((lo >= w) | (lo <= e))
    ok = la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo) & lat_ok & lon_ok
    return F.coalesce(ok, F.lit(False))


def to_units(deg: str | Column) -> Column:
    """Degrees as an exact integer number of 1e-7 degree units."""
    return F.round(_col(deg) * F.lit(float(UNITS_PER_DEGREE))).cast("long")


def tile_x(lon: str | Column, zoom: int) -> Column:
    """Web Mercator tile column of a longitude at a zoom level."""
    n = float(2**zoom)
    x = F.floor((_col(lon) + F.lit(180.0)) / F.lit(360.0) * F.lit(n))
    return F.least(F.greatest(x, F.lit(0)), F.lit(int(n) - 1)).cast("int")


def tile_y(lat: str | Column, zoom: int) -> Column:
    """Web Mercator tile row of a latitude at a zoom level (latitude clamped first)."""
    n = float(2**zoom)
    phi = F.radians(F.least(F.greatest(_col(lat), F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT)))
    merc = F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi))
    y = F.floor((F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0) * F.lit(n))
    return F.least(F.greatest(y, F.lit(0)), F.lit(int(n) - 1)).cast("int")


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of radius EARTH_RADIUS_M."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def unit_xyz_m(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres.

    The straight-line (chord) distance between two such points never exceeds the
    great-circle distance, so a cubic grid over these coordinates finds every pair
    within a radius without special cases at the poles or the antimeridian.
    """
    p, l = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
