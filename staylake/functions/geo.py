"""Great-circle distance and grid cells for spatial joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance in the project, in kilometres.
EARTH_RADIUS_KM = 6371.0088
METRES_PER_DEGREE_LAT = EARTH_RADIUS_KM * 1000.0 * math.pi / 180.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_KM * 1000.0) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def cell_size_deg(radius_m: float) -> float:
    """Edge of a square grid cell, in degrees of latitude, that spans radius_m."""
    return radius_m / METRES_PER_DEGREE_LAT
