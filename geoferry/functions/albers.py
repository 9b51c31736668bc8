"""BC Albers (EPSG:3005) projection, both ways, as native column expressions.

EPSG:3005 is an Albers equal-area conic on the GRS80 ellipsoid. Both directions
follow Snyder, *Map Projections: A Working Manual* (1987), chapter 14, with
latitude recovered from q by the Newton iteration of equation 3-16, run a
fixed number of times inside one ``aggregate`` so the whole conversion stays
in the JVM. NAD83 is taken as WGS84 (a metre or two), so no datum shift.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:3005 parameters: GRS80 semi-major axis (m) and inverse flattening,
# standard parallels, latitude and longitude of origin (degrees), false
# easting and northing (m).
SEMI_MAJOR = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLEL_1 = 50.0
STANDARD_PARALLEL_2 = 58.5
LATITUDE_OF_ORIGIN = 45.0
CENTRAL_MERIDIAN = -126.0
FALSE_EASTING = 1000000.0
FALSE_NORTHING = 0.0

_ITERATIONS = 8

_F = 1.0 / INVERSE_FLATTENING
_E2 = 2 * _F - _F * _F
_E = math.sqrt(_E2)


def _q(phi: float) -> float:
    s = math.sin(phi)
    return (1 - _E2) * (s / (1 - _E2 * s * s)
                        - (1 / (2 * _E)) * math.log((1 - _E * s) / (1 + _E * s)))


def _m(phi: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - _E2 * s * s)


_P1 = math.radians(STANDARD_PARALLEL_1)
_P2 = math.radians(STANDARD_PARALLEL_2)
_P0 = math.radians(LATITUDE_OF_ORIGIN)
_N = (_m(_P1) ** 2 - _m(_P2) ** 2) / (_q(_P2) - _q(_P1))
_C = _m(_P1) ** 2 + _N * _q(_P1)
_RHO0 = SEMI_MAJOR * math.sqrt(_C - _N * _q(_P0)) / _N
_LAM0 = math.radians(CENTRAL_MERIDIAN)


def to_lonlat(x: Column, y: Column) -> Column:
    """struct<lon: double, lat: double> in degrees for EPSG:3005 metres."""
    dx = x - F.lit(FALSE_EASTING)
    dy = F.lit(_RHO0) - (y - F.lit(FALSE_NORTHING))
    rho = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    q = (F.lit(_C) - rho * rho * F.lit(_N * _N) / F.lit(SEMI_MAJOR ** 2)) / F.lit(_N)
    lam = F.lit(_LAM0) + theta / F.lit(_N)
    start = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), q / F.lit(2.0))))

    def newton_step(phi, _i):
        s = F.sin(phi)
        one_minus = F.lit(1.0) - F.lit(_E2) * s * s
        return phi + (one_minus * one_minus) / (F.lit(2.0) * F.cos(phi)) * (
            q / F.lit(1 - _E2) - s / one_minus
            + F.lit(1 / (2 * _E)) * F.log((F.lit(1.0) - F.lit(_E) * s) / (F.lit(1.0) + F.lit(_E) * s)))

    phi = F.aggregate(F.sequence(F.lit(1), F.lit(_ITERATIONS)), start, newton_step)
    return F.when(x.isNull() | y.isNull(), F.lit(None)).otherwise(
        F.struct(F.degrees(lam).alias("lon"), F.degrees(phi).alias("lat")))


def from_lonlat(lon: Column, lat: Column) -> Column:
    """struct<x: double, y: double> in EPSG:3005 metres for degrees; null if either is null."""
    s = F.sin(F.radians(lat))
    q = F.lit(1 - _E2) * (s / (F.lit(1.0) - F.lit(_E2) * s * s)
                          - F.lit(1 / (2 * _E)) * F.log((F.lit(1.0) - F.lit(_E) * s) / (F.lit(1.0) + F.lit(_E) * s)))
    rho = F.lit(SEMI_MAJOR / _N) * F.sqrt(F.lit(_C) - F.lit(_N) * q)
    theta = F.lit(_N) * (F.radians(lon) - F.lit(_LAM0))
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(
        (F.lit(FALSE_EASTING) + rho * F.sin(theta)).alias("x"),
        (F.lit(FALSE_NORTHING + _RHO0) - rho * F.cos(theta)).alias("y")))


def to_lonlat_py(x: float, y: float) -> tuple[float, float]:
    """The same inverse in plain Python, for checking single points."""
    dx = x - FALSE_EASTING
    dy = _RHO0 - (y - FALSE_NORTHING)
    rho = math.hypot(dx, dy)
    theta = math.atan2(dx, dy)
    q = (_C - rho * rho * _N * _N / SEMI_MAJOR ** 2) / _N
    phi = math.asin(max(-1.0, min(1.0, q / 2)))
    for _ in range(_ITERATIONS):
        s = math.sin(phi)
        om = 1 - _E2 * s * s
        phi += om * om / (2 * math.cos(phi)) * (
            q / (1 - _E2) - s / om + 1 / (2 * _E) * math.log((1 - _E * s) / (1 + _E * s)))
    return math.degrees(_LAM0 + theta / _N), math.degrees(phi)
