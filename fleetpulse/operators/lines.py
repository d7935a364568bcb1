"""Reports on the vehicles of a line, from the pings of whole-fleet snapshots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetpulse.functions.fixtime import fix_instant, parse_fix_time
from fleetpulse.functions.geo import haversine_m

#: The feed's clocks, and the age at which a fix means that its vehicle is out of service.
FEED_ZONE, MAX_FIX_AGE_S = "+01:00", 300


def in_service(pings: DataFrame, zone: str = FEED_ZONE, max_age_s: int = MAX_FIX_AGE_S) -> DataFrame:
    """Snapshot pings whose fix was at most ``max_age_s`` seconds old when the snapshot was fetched."""
    age = F.unix_micros("fetched_at") - F.unix_micros(fix_instant(parse_fix_time(F.col("Time")), zone))
    return pings.where(age <= max_age_s * 1_000_000)


def _nearest(places: pa.Array) -> pa.Array:
    """For each list of places, the index of the nearest other one (the first of equals) for every place in it."""
    flat, sizes = places.flatten(), np.diff(places.offsets.to_numpy())
    lat, lon = (np.radians(flat.field(c).to_numpy(zero_copy_only=False)) for c in ("Lat", "Lon"))
    found, start = np.zeros(len(lat), np.int32), 0
    for size in sizes:
        a, b = lat[start:start + size], lon[start:start + size]
        for at in range(0, size, 256):
            rows = np.arange(at, min(at + 256, size))
            apart = (np.sin((a[rows, None] - a) / 2) ** 2
                     + np.cos(a[rows, None]) * np.cos(a) * np.sin((b[rows, None] - b) / 2) ** 2)
            apart[np.arange(len(rows)), rows] = np.inf
            found[start + rows] = apart.argmin(axis=1)
        start += size
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(found))


def line_spacing(pings: DataFrame) -> DataFrame:
    """Per snapshot and vehicle the nearest other vehicle with the same ``Lines``, and how far away it is.

    A vehicle that a snapshot lists more than once counts with its last place in the list; one that is alone on its line has no row.
    Of equally near vehicles the one with the smallest number is named. A line's vehicles in one snapshot make up
    one row while they are compared, so no pairs are written or shuffled.
    """
    fields = ["VehicleNumber", "Lines", "Lat", "Lon"]
    last = pings.groupBy("snapshot_id", "VehicleNumber").agg(
        F.max_by(F.struct("fetched_at", "Lines", "Lat", "Lon"), "pos").alias("p")).select("snapshot_id", "p.*", "VehicleNumber")
    by_line = (last.groupBy("snapshot_id", "fetched_at", "Lines")
               .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("all")).where(F.size("all") > 1))
    nearest = F.arrow_udf(_nearest, "array<int>")
    pairs = by_line.withColumn("near", nearest("all")).select(
        "*", F.explode(F.arrays_zip(F.col("all").alias("own"), F.col("near").alias("near"))).alias("v"))
    own, other = F.col("v.own"), F.get("all", F.col("v.near"))
    return pairs.select("snapshot_id", "fetched_at", own["VehicleNumber"].alias("VehicleNumber"), "Lines",
                        F.size("all").cast("bigint").alias("line_vehicles"), other["VehicleNumber"].alias("nearest_vehicle"),
                        haversine_m(own["Lat"], own["Lon"], other["Lat"], other["Lon"]).alias("distance_m"))


def peak_vehicles(pings: DataFrame) -> DataFrame:
    """Per vehicle type and ``Lines``: the most vehicles on the line in one UTC minute of fetching, the first minute
    with that many, and how many different vehicles there were in all."""
    minute = F.floor(F.unix_seconds("fetched_at") / 60)
    seen = pings.select("vehicle_type", "Lines", minute.alias("minute"), "VehicleNumber").distinct()
    line = ["vehicle_type", "Lines"]
    peaks = (seen.groupBy(*line, "minute").agg(F.count(F.lit(1)).alias("n")).groupBy(*line)
             .agg(F.max(F.struct("n", (-F.col("minute")).alias("before"))).alias("peak")))
    vehicles = seen.groupBy(*line).agg(F.count_distinct("VehicleNumber").alias("vehicles"))
    return peaks.join(vehicles, line).select(
        *line, F.col("peak.n").alias("peak_vehicles"), F.timestamp_seconds(-F.col("peak.before") * 60).alias("peak_minute"), "vehicles")
