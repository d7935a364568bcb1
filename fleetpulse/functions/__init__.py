"""Column expressions shared by tables and streams."""

from fleetpulse.functions.codes import numeric_code, strict_numeric_code
from fleetpulse.functions.fixtime import FIX_TIME_PATTERN, duration_ms, fix_millis, parse_fix_time
from fleetpulse.functions.geo import haversine_m
from fleetpulse.functions.ids import random_row_id, row_id
from fleetpulse.functions.speed import speed_kind, speed_kmh

__all__ = [
    "FIX_TIME_PATTERN",
    "duration_ms",
    "fix_millis",
    "haversine_m",
    "numeric_code",
    "parse_fix_time",
    "random_row_id",
    "row_id",
    "speed_kind",
    "speed_kmh",
    "strict_numeric_code",
]
