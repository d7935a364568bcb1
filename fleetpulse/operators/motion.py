"""Per-vehicle motion on tables: predecessor pairing, segment distance, duration and speed.

A series is one exact ``VehicleNumber`` (case and spaces count); a change of route or duty does
not start a new one. Within a series pings are taken in arrival order, never in GPS-time order,
so a stale fix is an ordinary predecessor and gives a negative speed. Pings whose ``Time`` is not
a real date-time take no part.

Speeds of a series' rows:

    speed(first)  = 1.234
    speed(i)      = (haversine_m(p_i, p_i-1) / 1000) / (duration_ms(p_i, p_i-1) / 3600000)

and the speed job releases a row only once the vehicle's next ping exists, so each vehicle's
last ping is held back (it is the vehicle's live state).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.functions.fixtime import duration_ms, fix_instant, fix_millis, parse_fix_time
from fleetpulse.functions.geo import haversine_m
from fleetpulse.functions.speed import speed_kmh
from fleetpulse.operators.series import (
    DEFAULT_ROWS_PER_BLOCK,
    Blocked,
    block_series,
    with_neighbours,
    without_copies,
)
from fleetpulse.schemas import FIRST_PING_SPEED

SERIES_KEY = ["VehicleNumber"]


def taking_part(df: DataFrame) -> DataFrame:
    """Rows whose ``Time`` is a real date-time, with ``fix_ms`` (wall-clock ms) added."""
    fix = parse_fix_time(F.col("Time"))
    return df.withColumn("fix_ms", fix_millis(fix)).filter(F.col("fix_ms").isNotNull())


def pair_rides(df: DataFrame, order: list[str | Column], position: Column,
               carry: list[str] | None = None,
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
               keys: list[str] = SERIES_KEY, first_speed: float | None = FIRST_PING_SPEED,
               sized_by: DataFrame | None = None, copies: bool = False) -> DataFrame:
    """Pair each taking-part row with its series predecessor and add the segment columns.

    ``df`` holds rows with ``VehicleNumber``, ``Lat``, ``Lon``, ``Time`` and ``fix_ms``.
    ``order`` is the arrival order within a series and ``position`` an integral, non-decreasing
    version of it used to split hot vehicles (see
    :func:`fleetpulse.operators.series.block_series`). Rows must be unique in ``order``,
    unless ``copies`` says that equal ones are copies of one row, of which one takes part.

    Adds ``prev_<c>`` for ``Lat``, ``Lon``, ``Time``, ``fix_ms`` and each ``carry`` column,
    ``has_prev``, ``has_next``, ``Distance`` and ``Duration`` (NULL on a first row), ``Speed``
    (``first_speed`` on a first row) and ``_block``, the series split the rows were paired in.
    ``keys`` are the columns that tell one series from another. ``sized_by`` is counted instead of ``df`` to find busy
    vehicles, such as the same rides with landing copies, which need no shuffle to be removed first.
    """
    carried = ["Lat", "Lon", "Time", "fix_ms", *(carry or [])]
    blocked: Blocked = block_series(df, keys, order, position, rows_per_block, sized_by)
    if copies:
        blocked = without_copies(blocked)
    paired = with_neighbours(blocked, carried)
    return with_segment(paired, first_speed)


def with_segment(paired: DataFrame, first_speed: float | None = FIRST_PING_SPEED) -> DataFrame:
    """Distance (m), Duration (ms) and Speed (km/h) of the segment ending at each row."""
    distance = haversine_m(F.col("Lat"), F.col("Lon"), F.col("prev_Lat"), F.col("prev_Lon"))
    duration = duration_ms(F.col("fix_ms"), F.col("prev_fix_ms"))
    first = ~F.col("has_prev")
    return (paired
            .withColumn("Distance", F.when(~first, distance))
            .withColumn("Duration", F.when(~first, duration))
            .withColumn("Speed", F.when(first, F.lit(first_speed).cast("double"))
                        .otherwise(speed_kmh(F.col("Distance"), F.col("Duration")))))


def last_rides(rides: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """Each series' last row (``columns``) with ``Speed`` of the segment ending at it, found by
    two aggregations instead of pairing every row.

    ``rides`` holds taking-part rows as for :func:`pair_rides`; rows equal in ``order`` must be
    copies of one record (they may repeat, which changes nothing here). The last row per vehicle
    is a ``max_by`` over the order, combined before the shuffle, so each task sends at most one
    row per vehicle however busy the vehicle is. Its predecessor is the ``max_by`` over the rows
    ordered before it; the last rows' keys reach every task by a size-checked broadcast, so no
    ride is shuffled. Speeds are those :func:`pair_rides` gives the same row.
    """
    from fleetpulse.operators.encode import broadcast_if_small

    key = F.struct(*[F.col(c) for c in order])
    kept = list(dict.fromkeys([*columns, *order, "Lat", "Lon", "fix_ms"]))
    last = (rides.groupBy(*SERIES_KEY)
            .agg(F.max_by(F.struct(*[F.col(c) for c in kept if c not in SERIES_KEY]), key).alias("_last")))
    last_key = F.struct(*[F.col(f"_last.{c}").alias(c) for c in order]).alias("_last_key")
    before = (rides.join(broadcast_if_small(last.select(*SERIES_KEY, last_key)), SERIES_KEY)
              .filter(key < F.col("_last_key")))
    prev = (before.groupBy(*SERIES_KEY)
            .agg(F.max_by(F.struct("Lat", "Lon", "fix_ms"), key).alias("_prev")))
    both = last.join(prev, SERIES_KEY, "left")
    distance = haversine_m(F.col("_last.Lat"), F.col("_last.Lon"), F.col("_prev.Lat"), F.col("_prev.Lon"))
    duration = duration_ms(F.col("_last.fix_ms"), F.col("_prev.fix_ms"))
    speed = (F.when(F.col("_prev").isNull(), F.lit(FIRST_PING_SPEED))
             .otherwise(speed_kmh(distance, duration)))
    return both.select(*[F.col(c) if c in SERIES_KEY else F.col(f"_last.{c}").alias(c) for c in columns],
                       speed.alias("Speed"))


def ping_rides(pings: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every taking-part stored ping with its pairing and speed; series ordered by ``seq``."""
    return pair_rides(taking_part(pings), ["seq"], F.col("seq"), carry=["seq"],
                      rows_per_block=rows_per_block)


def local_rides(pings: DataFrame, zone: str, keys: list[str],
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Stored pings whose ``Time`` is on the clocks of ``zone``, paired within series told apart by ``keys``.

    Durations are taken between the instants (``fix_ts``), so a clock change alters no speed. A series' first ping has
    no speed."""
    fixed = pings.withColumn("fix_ts", fix_instant(parse_fix_time(F.col("Time")), zone))
    parts = fixed.withColumn("fix_ms", F.unix_millis("fix_ts")).filter(F.col("fix_ms").isNotNull())
    return pair_rides(parts, ["seq"], F.col("seq"), rows_per_block=rows_per_block, keys=keys, first_speed=None)


def rides_from_saved_state(pings: DataFrame, state: DataFrame,
                           rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Continue each vehicle's series from a saved last ride.

    Each saved row becomes ping 0 of its vehicle (its ``seq`` is smaller than the vehicle's new
    pings), so the first new ping is measured from it instead of getting 1.234. Saved rows keep
    their saved ``Speed``; ``saved`` marks them.
    """
    new = taking_part(pings).withColumn("saved", F.lit(False)).withColumn("saved_speed", F.lit(None).cast("double"))
    old = (state.withColumn("fix_ms", fix_millis(parse_fix_time(F.col("Time"))))
           .withColumn("saved", F.lit(True))
           .withColumn("saved_speed", F.col("Speed"))
           .drop("Speed"))
    cols = ["seq", "vehicle_type", "Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade",
            "arrival_ts", "fix_ms", "saved", "saved_speed"]
    both = new.select(*cols).unionByName(old.select(*cols))
    paired = pair_rides(both, ["seq"], F.col("seq"), carry=["seq"], rows_per_block=rows_per_block)
    return paired.withColumn("Speed", F.when(F.col("saved"), F.col("saved_speed")).otherwise(F.col("Speed")))


RIDE_OUTPUT = ["seq", "vehicle_type", "Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade",
               "arrival_ts", "Speed"]


def previous_ping(rides: DataFrame) -> DataFrame:
    return rides.select("seq", "VehicleNumber", "prev_seq", "prev_Lat", "prev_Lon", "prev_Time")


def ping_speed(rides: DataFrame) -> DataFrame:
    return rides.select(*RIDE_OUTPUT)


def delayed_emit(rides: DataFrame) -> DataFrame:
    """Rides released once the vehicle's next ping exists: all but each vehicle's last."""
    return rides.filter(F.col("has_next")).select(*RIDE_OUTPUT)


def latest_state(rides: DataFrame) -> DataFrame:
    """Each vehicle's last ride: exactly the rows :func:`delayed_emit` holds back."""
    return rides.filter(~F.col("has_next")).select(*RIDE_OUTPUT)


def segment_metrics(rides: DataFrame) -> DataFrame:
    """One row per ping that has a predecessor, reported on arrival (no hold-back)."""
    return (rides.filter(F.col("has_prev"))
            .select("seq", "VehicleNumber", "Lon", "Lat", "Distance", "Duration", "Speed"))


def finite_segments(rides: DataFrame) -> DataFrame:
    """Segments usable for speed statistics: a route code, a finite speed, positive duration."""
    speed = F.col("Speed")
    return rides.filter(F.col("has_prev") & F.col("Lines").isNotNull() & ~F.isnan(speed)
                        & (F.abs(speed) != F.lit(float("inf"))) & (F.col("Duration") > 0))


def tumbling_panes(pings: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Each vehicle's taking-part pings grouped into tumbling windows of arrival time.

    The group key is (vehicle, window), so a busy vehicle spreads over many groups and each list
    holds only one window's pings.
    """
    parts = taking_part(pings)
    return (parts.groupBy("VehicleNumber", F.window("arrival_ts", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("pings"), F.sort_array(F.collect_list("seq")).alias("seqs"))
            .select("VehicleNumber", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "pings", "seqs"))
