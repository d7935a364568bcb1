"""Queries over the stored ping table (and the saved per-vehicle state).

Each function takes a SparkSession and the folder that holds the tables, and returns a lazy
DataFrame, except where the job's purpose is to write a table (then it writes, and returns the
table read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.functions.codes import numeric_code as to_number
from fleetpulse.functions.fixtime import parse_fix_time as fix_time_of
from fleetpulse.functions.ids import row_id as make_row_id
from fleetpulse.operators import motion, reports
from fleetpulse.operators.encode import encode_ping, with_topic
from fleetpulse.operators.shaping import position_rows as shape_position_rows
from fleetpulse.operators.shaping import speed_rows as shape_speed_rows
from fleetpulse.schemas import VEHICLE_STATE
from fleetpulse.sinks.tables import read_batches, replace_table, write_batch
from fleetpulse.sources.tables import read_table
from fleetpulse.storage import run_dir


def _rides(spark: SparkSession, base: str) -> DataFrame:
    return motion.ping_rides(read_table(spark, base, "pings"))


def previous_ping(spark: SparkSession, base: str) -> DataFrame:
    """Each taking-part ping with its series predecessor in arrival order."""
    return motion.previous_ping(_rides(spark, base))


def ping_speed(spark: SparkSession, base: str) -> DataFrame:
    """Speed over the segment ending at every taking-part ping, the last one included."""
    return motion.ping_speed(_rides(spark, base))


def delayed_emit(spark: SparkSession, base: str) -> DataFrame:
    """Ride speeds released once each vehicle's next ping exists."""
    return motion.delayed_emit(_rides(spark, base))


def segment_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Distance, duration and speed of every segment, on arrival."""
    return motion.segment_metrics(_rides(spark, base))


def latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's last-arrived ping with its speed."""
    return motion.latest_state(_rides(spark, base))


def haversine_m(spark: SparkSession, base: str) -> DataFrame:
    """Great-circle metres from each taking-part ping back to its vehicle's previous ping."""
    segments = _rides(spark, base).filter(F.col("has_prev"))
    return segments.select("seq", "VehicleNumber", "prev_seq", "Distance")


def duration_ms(spark: SparkSession, base: str) -> DataFrame:
    """Signed milliseconds between each ping's fix time and its predecessor's (stale fixes negative)."""
    segments = _rides(spark, base).filter(F.col("has_prev"))
    return segments.select("seq", "VehicleNumber", "prev_seq", "Duration")


def speed_kmh(spark: SparkSession, base: str) -> DataFrame:
    """Speed of each segment from its distance and duration, NaN and infinities included."""
    segments = _rides(spark, base).filter(F.col("has_prev"))
    return segments.select("seq", "VehicleNumber", "Distance", "Duration", "Speed")


def write_time(spark: SparkSession, base: str) -> DataFrame:
    """The write time each speed-table row gets: one value for the whole run, not the GPS time."""
    return speed_table(spark, base).select("seq", "Time")


def tumbling_panes(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's pings grouped into 10-second windows of arrival time."""
    return motion.tumbling_panes(read_table(spark, base, "pings"))


def speed_table(spark: SparkSession, base: str) -> DataFrame:
    """The speed table's rows for the stored pings (rides of :func:`delayed_emit`)."""
    emitted = _rides(spark, base).filter(F.col("has_next"))
    return shape_speed_rows(emitted, identity=["VehicleNumber", "Time", "seq"], extra=["seq"])


def speed_table_from_pings(spark: SparkSession, base: str) -> DataFrame:
    """Run the speed job over the stored pings: append the rows to the speed table as one batch
    (a rerun replaces the batch), and return the table."""
    out = run_dir(spark, "speed_table_from_pings")
    write_batch(speed_table(spark, base), out, "pings")
    return read_batches(spark, out)


def speed_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Segments faster than 120 km/h (or infinite) or negative."""
    return reports.speed_outliers(_rides(spark, base))


def vehicle_trajectories(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's full ordered track."""
    return reports.vehicle_trajectories(_rides(spark, base))


def line_vehicle_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles and duties per route code."""
    return reports.line_vehicle_counts(read_table(spark, base, "pings"))


def line_hourly_speed(spark: SparkSession, base: str) -> DataFrame:
    """Mean and top finite segment speed per route code and UTC hour."""
    return reports.line_hourly_speed(_rides(spark, base))


def silent_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles of the saved state that sent no usable ping since, and for how long."""
    return reports.silent_vehicles(read_table(spark, base, "vehicle_state"), read_table(spark, base, "pings"))


def speed_percentiles_by_line(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of segment speed per route code."""
    return reports.speed_percentiles_by_line(_rides(spark, base))


def vehicle_distance_totals(spark: SparkSession, base: str) -> DataFrame:
    """Distance travelled and time moving per vehicle."""
    return reports.vehicle_distance_totals(_rides(spark, base))


def line_speed_profile(spark: SparkSession, base: str) -> DataFrame:
    """Typical and top speed per route code."""
    return reports.line_speed_profile(_rides(spark, base))


def speed_kind_counts(spark: SparkSession, base: str) -> DataFrame:
    """Emitted rides per vehicle type and kind of speed."""
    emitted = _rides(spark, base).filter(F.col("has_next"))
    return reports.speed_kind_counts(emitted)


def stale_fix_report(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles whose fixes arrive older than the fix before them."""
    return reports.stale_fix_report(_rides(spark, base))


def repeated_fix_report(spark: SparkSession, base: str) -> DataFrame:
    """Pings that repeat the vehicle's previous fix exactly, per vehicle."""
    return reports.repeated_fix_report(_rides(spark, base))


def gps_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps of more than a minute between a vehicle's consecutive pings."""
    return reports.gps_gaps(read_table(spark, base, "pings"))


def vehicle_duties(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's duties: runs separated by more than five minutes without a ping."""
    return reports.vehicle_duties(read_table(spark, base, "pings"))


def stop_dwells(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive pings at exactly the same position."""
    return reports.stop_dwells(read_table(spark, base, "pings"))


def hourly_fleet_activity(spark: SparkSession, base: str) -> DataFrame:
    """Pings and active vehicles per hour and vehicle type."""
    return reports.hourly_fleet_activity(read_table(spark, base, "pings"))


def vehicle_series(spark: SparkSession, base: str) -> DataFrame:
    """One row per vehicle describing its series."""
    return reports.vehicle_series(read_table(spark, base, "pings"))


def parse_fix_time(spark: SparkSession, base: str) -> DataFrame:
    """Each ping's GPS time read as a wall-clock timestamp, NULL when unreadable or impossible."""
    pings = read_table(spark, base, "pings")
    return pings.select("seq", "Time", fix_time_of(F.col("Time")).alias("fix_ts"))


def numeric_code(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct route or duty code with its numeric value, where it has one."""
    pings = read_table(spark, base, "pings")
    codes = (pings.select(F.col("Lines").alias("code"))
             .union(pings.select(F.col("Brigade").alias("code")))
             .filter(F.col("code").isNotNull()).distinct())
    return codes.select("code", to_number(F.col("code")).alias("value"))


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each stored ping serialised as a six-field JSON message."""
    return read_table(spark, base, "pings").select("seq", encode_ping().alias("value"))


def route_topic(spark: SparkSession, base: str) -> DataFrame:
    """Each ping with the topic of its vehicle type."""
    pings = read_table(spark, base, "pings").select("seq", "vehicle_type")
    return with_topic(pings, read_table(spark, base, "vehicle_kinds")).select("seq", "vehicle_type", "topic")


def position_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored pings shaped for the raw position archive."""
    pings = read_table(spark, base, "pings")
    return shape_position_rows(pings, identity=["seq"], extra=["seq"])


def row_id(spark: SparkSession, base: str) -> DataFrame:
    """A stable UUID-shaped id per emitted ride."""
    emitted = motion.delayed_emit(_rides(spark, base))
    return emitted.select("seq", _ride_id().alias("Uuid"))


def _ride_id():
    return make_row_id(F.col("VehicleNumber"), F.col("Time"), F.col("seq"))


def speed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Saved rides shaped into the speed table's eight columns (plus seq)."""
    state = read_table(spark, base, "vehicle_state")
    return shape_speed_rows(state, identity=["VehicleNumber", "Time", "seq"], extra=["seq"])


def speed_from_pings_resumed(spark: SparkSession, base: str) -> DataFrame:
    """Continue every vehicle's series from its saved state; write the new state for the next
    run and return the released rides."""
    pings = read_table(spark, base, "pings")
    state = read_table(spark, base, "vehicle_state")
    rides = motion.rides_from_saved_state(pings, state)
    out = run_dir(spark, "speed_from_pings_resumed")
    replace_table(_state_rows(rides.filter(~F.col("has_next"))), f"{out}/vehicle_state")
    return motion.delayed_emit(rides)


def _state_rows(last: DataFrame) -> DataFrame:
    return last.select(*[f.name for f in VEHICLE_STATE.fields])


def merged_state(spark: SparkSession, base: str) -> DataFrame:
    """The new per-vehicle state: saved rows advanced by the new pings (lazy)."""
    pings = read_table(spark, base, "pings")
    state = read_table(spark, base, "vehicle_state")
    rides = motion.rides_from_saved_state(pings, state)
    return _state_rows(rides.filter(~F.col("has_next")))


def latest_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the saved state with the new pings and replace the state table with the result."""
    out = run_dir(spark, "latest_state_upsert")
    replace_table(merged_state(spark, base), f"{out}/vehicle_state")
    return spark.read.schema(VEHICLE_STATE).parquet(f"{out}/vehicle_state")
