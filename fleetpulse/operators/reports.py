"""Fleet reports over rides, segments, pings and records.

All groupings are aggregations Spark combines before the shuffle (counts, sums, minima, maxima,
sketches), so a vehicle or route with a large share of rows costs one partial row per task.
Runs that follow a series' order use the split-series window of ``fleetpulse.operators.series``.
Comparisons exclude NaN explicitly: Spark orders NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetpulse.functions.speed import speed_kind
from fleetpulse.operators.motion import SERIES_KEY, finite_segments, taking_part
from fleetpulse.operators.series import (
    DEFAULT_ROWS_PER_BLOCK,
    block_series,
    with_neighbours,
    with_prefix_max,
    with_run_start,
)



def utc_hour(ts: Column) -> Column:
    """The instant truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def congestion_map(rides: DataFrame, cells_per_degree: int = 200, limit_kmh: float = 120.0) -> DataFrame:
    """Per UTC hour of arrival and map cell: segments that end there, their vehicles, and the distance covered over the
    time it took. Segments without a positive duration or faster than ``limit_kmh`` are left out; standing ones count."""
    usable = rides.filter(F.col("has_prev") & (F.col("Duration") > 0) & (F.col("Speed") <= limit_kmh))
    cells = [F.floor(F.col(c) * cells_per_degree).cast("bigint").alias(f"cell_{c.lower()}") for c in ("Lat", "Lon")]
    return (usable.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), *cells)
            .agg(F.count(F.lit(1)).alias("segments"), F.count_distinct("VehicleNumber").alias("vehicles"),
                 (F.sum("Distance") / F.sum("Duration") * 3600).alias("mean_kmh")))


def speed_outliers(rides: DataFrame, limit_kmh: float = 120.0) -> DataFrame:
    """Segments faster than ``limit_kmh`` (+Infinity included) or negative; NaN and -0.0 are not
    outliers."""
    speed = F.col("Speed")
    outlier = ~F.isnan(speed) & ((speed > F.lit(limit_kmh)) | (speed < 0))
    return (rides.filter(F.col("has_prev") & outlier)
            .select("seq", "VehicleNumber", "Distance", "Duration", "Speed"))


def vehicle_distance_totals(rides: DataFrame) -> DataFrame:
    """Per vehicle: taking-part pings, segments, total distance and time spent moving forward."""
    seg = F.col("has_prev")
    return rides.groupBy("VehicleNumber").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(seg, F.lit(1))).alias("segments"),
        F.coalesce(F.sum(F.when(seg, F.col("Distance"))), F.lit(0.0)).alias("distance_m"),
        F.coalesce(F.sum(F.when(seg & (F.col("Duration") > 0), F.col("Duration"))), F.lit(0)).cast("bigint").alias("moving_ms"),
    )


def line_speed_profile(rides: DataFrame) -> DataFrame:
    """Per route code: finite segments, mean and top speed."""
    return finite_segments(rides).groupBy("Lines").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg("Speed").alias("mean_kmh"),
        F.max("Speed").alias("max_kmh"),
    )


def line_hourly_speed(rides: DataFrame) -> DataFrame:
    """Per route code and UTC hour of arrival: finite segments, mean and top speed."""
    return (finite_segments(rides).groupBy("Lines", utc_hour(F.col("arrival_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("segments"), F.avg("Speed").alias("mean_kmh"), F.max("Speed").alias("max_kmh")))


def silent_vehicles(state: DataFrame, pings: DataFrame) -> DataFrame:
    """Vehicles with a saved last ride and no later taking-part ping, with how long they have
    been silent: ms (rounded down) from the saved ride's arrival to the newest arrival among all
    pings."""
    newest_us = pings.agg(F.max(F.unix_micros("arrival_ts")).alias("t")).first()["t"]
    seen = taking_part(pings).select("VehicleNumber").distinct()
    silent = state.join(seen, "VehicleNumber", "left_anti")
    if newest_us is None:
        gap = F.lit(None)
    else:
        gap = F.floor((F.lit(newest_us) - F.unix_micros("arrival_ts")) / F.lit(1000))
    return silent.select("VehicleNumber", "vehicle_type", "seq", "arrival_ts", gap.cast("bigint").alias("silent_ms"))


def speed_percentiles_by_line(rides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route code: exact segment count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error 1/accuracy) and
    merges sketches across tasks, so a busy route is never sorted in one task.
    """
    pct = F.percentile_approx("Speed", [0.5, 0.9], accuracy)
    return (finite_segments(rides).groupBy("Lines")
            .agg(F.count(F.lit(1)).alias("segments"), pct.alias("_p"))
            .select("Lines", "segments", F.col("_p")[0].alias("p50_kmh"), F.col("_p")[1].alias("p90_kmh")))


def speed_kind_counts(emitted: DataFrame) -> DataFrame:
    """Emitted rides counted per vehicle type and kind of speed."""
    kind = speed_kind(F.col("Speed"), ~F.col("has_prev"))
    return emitted.groupBy("vehicle_type", kind.alias("kind")).agg(F.count(F.lit(1)).alias("rides"))


def stale_fix_report(rides: DataFrame) -> DataFrame:
    """Vehicles with segments whose fix is older than the one before it."""
    seg = rides.filter(F.col("has_prev"))
    stale = F.col("Duration") < 0
    return (seg.groupBy("VehicleNumber")
            .agg(F.count(F.when(stale, F.lit(1))).alias("stale"),
                 F.min(F.when(stale, F.col("Duration"))).alias("worst_ms"),
                 F.count(F.lit(1)).alias("segments"))
            .filter(F.col("stale") > 0)
            .select("VehicleNumber", "stale", "worst_ms", "segments"))


def repeated_fix_report(rides: DataFrame) -> DataFrame:
    """Vehicles with segments that repeat the previous fix exactly (same Time, Lat and Lon)."""
    seg = rides.filter(F.col("has_prev"))
    repeat = ((F.col("Time") == F.col("prev_Time")) & (F.col("Lat") == F.col("prev_Lat"))
              & (F.col("Lon") == F.col("prev_Lon")))
    return (seg.groupBy("VehicleNumber")
            .agg(F.count(F.when(repeat, F.lit(1))).alias("repeats"), F.count(F.lit(1)).alias("segments"))
            .filter(F.col("repeats") > 0))


def _ping_series(pings: DataFrame, carry: list[str], rows_per_block: int) -> DataFrame:
    blocked = block_series(pings, SERIES_KEY, ["seq"], F.col("seq"), rows_per_block)
    return with_neighbours(blocked, carry)


def gps_gaps(pings: DataFrame, gap_seconds: int = 60, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Pings arriving more than ``gap_seconds`` after the vehicle's previous ping (all pings), with
    the gap in ms rounded down."""
    paired = _ping_series(pings.select("VehicleNumber", "seq", "arrival_ts"), ["seq", "arrival_ts"], rows_per_block)
    gap_us = F.unix_micros("arrival_ts") - F.unix_micros("prev_arrival_ts")
    return (paired.filter(F.col("has_prev") & (gap_us > F.lit(gap_seconds * 1_000_000)))
            .select("VehicleNumber", "seq", F.col("prev_seq"),
                    F.floor(gap_us / F.lit(1000)).cast("bigint").alias("gap_ms")))


def vehicle_duties(pings: DataFrame, gap_seconds: int = 300, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Runs of a vehicle's pings separated by more than ``gap_seconds`` without a ping."""
    cols = pings.select("VehicleNumber", "seq", "arrival_ts", "Lines")
    blocked = block_series(cols, SERIES_KEY, ["seq"], F.col("seq"), rows_per_block)
    paired = with_neighbours(blocked, ["arrival_ts"])
    gap_us = F.unix_micros("arrival_ts") - F.unix_micros("prev_arrival_ts")
    starts = paired.withColumn("_start", ~F.col("has_prev") | (gap_us > F.lit(gap_seconds * 1_000_000)))
    labelled = with_run_start(blocked.over(starts), "_start", "seq", "first_seq")
    return (labelled.groupBy("VehicleNumber", "first_seq")
            .agg(F.min("arrival_ts").alias("start_ts"), F.max("arrival_ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("pings"), F.array_sort(F.collect_set("Lines")).alias("lines"))
            .select("VehicleNumber", "first_seq", "start_ts", "end_ts", "pings", "lines"))


def stop_dwells(pings: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Maximal runs of two or more consecutive taking-part pings at exactly the same position."""
    parts = taking_part(pings).select("VehicleNumber", "seq", "Lat", "Lon", "fix_ms")
    blocked = block_series(parts, SERIES_KEY, ["seq"], F.col("seq"), rows_per_block)
    paired = with_neighbours(blocked, ["Lat", "Lon"])
    moved = (~F.col("has_prev") | (F.col("Lat") != F.col("prev_Lat")) | (F.col("Lon") != F.col("prev_Lon")))
    labelled = with_run_start(blocked.over(paired.withColumn("_start", moved)), "_start", "seq", "first_seq")
    return (labelled.groupBy("VehicleNumber", "first_seq")
            .agg(F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("pings"),
                 F.min_by("Lat", "seq").alias("Lat"), F.min_by("Lon", "seq").alias("Lon"),
                 F.min_by("fix_ms", "seq").alias("_first_fix"), F.max_by("fix_ms", "seq").alias("_last_fix"))
            .filter(F.col("pings") >= 2)
            .select("VehicleNumber", "first_seq", "last_seq", "pings", "Lat", "Lon",
                    (F.col("_last_fix") - F.col("_first_fix")).alias("dwell_ms")))


def hourly_fleet_activity(pings: DataFrame) -> DataFrame:
    """Pings and distinct vehicles per UTC hour and vehicle type."""
    return (pings.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "vehicle_type")
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("VehicleNumber").alias("vehicles")))


def line_vehicle_counts(pings: DataFrame) -> DataFrame:
    """Per route code: pings, distinct vehicles and distinct duty codes."""
    return (pings.filter(F.col("Lines").isNotNull()).groupBy("Lines")
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("VehicleNumber").alias("vehicles"),
                 F.count_distinct("Brigade").alias("brigades")))


def vehicle_series(pings: DataFrame) -> DataFrame:
    """One row per vehicle describing its series: size, first and last ping, routes served."""
    return pings.groupBy("VehicleNumber").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("arrival_ts", "seq").alias("first_arrival"),
        F.max_by("arrival_ts", "seq").alias("last_arrival"),
        F.array_sort(F.collect_set("Lines")).alias("lines"),
    )


def vehicle_trajectories(rides: DataFrame) -> DataFrame:
    """Each vehicle's ordered track as one list of (seq, Time, Lat, Lon).

    Lists are built per (vehicle, block) in parallel, sorted there, and only then concatenated
    in block order, so no task sorts a busy vehicle's whole track.
    """
    point = F.struct("seq", "Time", "Lat", "Lon")
    pieces = (rides.groupBy("VehicleNumber", "_block")
              .agg(F.array_sort(F.collect_list(point)).alias("_points")))
    return (pieces.groupBy("VehicleNumber")
            .agg(F.array_sort(F.collect_list(F.struct("_block", "_points"))).alias("_pieces"))
            .select("VehicleNumber", F.flatten(F.transform("_pieces", lambda p: p["_points"])).alias("points"))
            .select("VehicleNumber", F.size("points").cast("bigint").alias("points_n"), "points"))


def busiest_vehicles(rides: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` vehicles by valid rides, ties by VehicleNumber in byte order."""
    counts = rides.groupBy("VehicleNumber").agg(F.count(F.lit(1)).alias("rides"))
    best = counts.orderBy(F.desc("rides"), F.asc("VehicleNumber")).limit(top)
    w = Window.orderBy(F.desc("rides"), F.asc("VehicleNumber"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "VehicleNumber", "rides")


def distinct_vehicles_per_hour(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of arrival: exact ride count and approximate distinct vehicles (HyperLogLog++)."""
    return (rides.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.approx_count_distinct("VehicleNumber", rsd).alias("vehicles_approx")))


def resent_values(records: DataFrame) -> DataFrame:
    """Value texts carried by two or more distinct records (topic, partition, offset), with
    first and last arrival; landing copies of a record count once.

    Candidates are found on 64-bit hashes of the texts, so the shuffle that counts records per
    hash moves a hash and a record id instead of the text; only records whose hash has several
    records are deduplicated and grouped by their exact text, which also discards collisions.
    """
    from fleetpulse.operators.encode import broadcast_if_small

    record = F.struct("topic", "partition", "offset")
    hashed = records.select("topic", "partition", "offset", "value", "arrival_ts",
                            F.xxhash64("value").alias("_h"))
    repeated = (hashed.groupBy("_h").agg(F.count_distinct(record).alias("_n"))
                .filter(F.col("_n") >= 2).select("_h"))
    candidates = (hashed.join(broadcast_if_small(repeated), "_h", "left_semi")
                  .dropDuplicates(["topic", "partition", "offset"]))
    return (candidates.groupBy("value")
            .agg(F.count(F.lit(1)).alias("records"), F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .filter(F.col("records") >= 2))


def out_of_order_arrivals(records: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per topic partition: records, late records (broker time earlier than an earlier offset's)
    and the largest shortfall in ms."""
    keys = ["topic", "partition"]
    cols = records.select(*keys, "offset", F.unix_micros("arrival_ts").alias("_arrival_us"))
    blocked = block_series(cols, keys, ["offset"], F.col("offset"), rows_per_block)
    with_max = with_prefix_max(blocked, "_arrival_us", "_earlier_max")
    late = F.col("_arrival_us") < F.col("_earlier_max")
    shortfall_ms = F.floor(F.col("_earlier_max") / 1000) - F.floor(F.col("_arrival_us") / 1000)
    return (with_max.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(late, F.lit(1))).alias("late"),
                 F.coalesce(F.max(F.when(late, shortfall_ms)), F.lit(0)).cast("bigint").alias("max_lateness_ms")))
