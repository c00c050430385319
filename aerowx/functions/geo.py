"""Great-circle distance and 3-D unit vectors as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees.

    With a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2), the distance is
    R·2·atan2(√a, √(1−a)). Rounding can push a just above 1 near antipodes,
    which would give NaN, so a is capped at 1 (a null input stays null).
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point on the unit sphere for a latitude and longitude in degrees."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def km_for_chord(chord: float) -> float:
    """Great-circle distance in km for a chord length of the unit sphere."""
    import math
    return 2.0 * EARTH_RADIUS_KM * math.asin(min(chord, 2.0) / 2.0)
