"""Coordinate rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City boundary of the coordinate rule: west of this longitude and north of this
# latitude (both strict) is Jersey City, everything else New York.
JC_MAX_LON = -74.02
JC_MIN_LAT = 40.66
# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def classify_city(lat: Column, lon: Column) -> Column:
    """'jc' when lon < -74.02 and lat > 40.66, otherwise 'nyc' (NULLs included)."""
    return F.when((lon < JC_MAX_LON) & (lat > JC_MIN_LAT), F.lit("jc")).otherwise(F.lit("nyc"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
