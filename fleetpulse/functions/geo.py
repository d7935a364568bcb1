"""Great-circle distance between two positions given in degrees."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from fleetpulse.schemas import EARTH_RADIUS_M


def haversine_m(lat: Column, lon: Column, prev_lat: Column, prev_lon: Column) -> Column:
    """Metres between (lat, lon) and (prev_lat, prev_lon) by the haversine formula.

    Degrees are subtracted before they are converted to radians, and nothing is clamped or
    range-checked: a position of (0, 0) is a position like any other. Symmetric, and exactly
    0.0 for equal points.
    """
    half_dlat = F.radians(lat - prev_lat) / 2
    half_dlon = F.radians(lon - prev_lon) / 2
    sin_lat = F.sin(half_dlat)
    sin_lon = F.sin(half_dlon)
    a = sin_lat * sin_lat + F.cos(F.radians(lat)) * F.cos(F.radians(prev_lat)) * sin_lon * sin_lon
    central_angle = F.atan2(F.sqrt(a), F.sqrt(1 - a)) * 2
    return F.lit(EARTH_RADIUS_M) * central_angle
