"""Great-circle distances between airports, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rad(col: Column) -> Column:
    return F.radians(col.cast("double"))


def cosine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = 6371.0) -> Column:
    """Spherical law of cosines. The acos argument is clamped to [-1, 1] so that rounding
    just past 1 gives 0 km instead of NaN; NULL coordinates give NULL."""
    c = F.cos(_rad(lat2)) * F.cos(_rad(lat1)) * F.cos(_rad(lon1) - _rad(lon2)) + F.sin(_rad(lat2)) * F.sin(_rad(lat1))
    clamped = F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)
    return F.lit(radius) * F.acos(clamped)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = 6371.0) -> Column:
    """Haversine distance; NULL coordinates give NULL."""
    half_dlat = F.sin((_rad(lat2) - _rad(lat1)) / 2)
    half_dlon = F.sin((_rad(lon2) - _rad(lon1)) / 2)
    h = half_dlat * half_dlat + F.cos(_rad(lat1)) * F.cos(_rad(lat2)) * half_dlon * half_dlon
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))
