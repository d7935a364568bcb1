"""Speed of a segment and the kinds of speed a ride can carry."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def speed_kmh(distance_m: Column, duration_ms: Column) -> Column:
    """``(metres / 1000) / (ms / 3600000)`` in IEEE doubles.

    A zero duration gives NaN for zero distance and +Infinity otherwise, and a negative
    duration gives a negative speed (or -0.0 for zero distance). The zero case is an explicit
    branch because ANSI mode raises on division by zero.
    """
    km = distance_m / F.lit(1000.0)
    hours = duration_ms.cast("double") / F.lit(3600000.0)
    return F.when(duration_ms == 0, distance_m * F.lit(float("inf"))).otherwise(km / hours)


def speed_kind(speed: Column, is_first: Column) -> Column:
    """One label per ride: first, nan, infinity, zero, negative or positive."""
    return (F.when(is_first, F.lit("first"))
            .when(F.isnan(speed), F.lit("nan"))
            .when(speed == F.lit(float("inf")), F.lit("infinity"))
            .when(speed == F.lit(float("-inf")), F.lit("negative"))
            .when(speed == 0, F.lit("zero"))
            .when(speed < 0, F.lit("negative"))
            .otherwise(F.lit("positive")))
