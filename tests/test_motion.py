"""Pairing, speeds, hold-back and latest state on a small hand-made trace.

The trace interleaves vehicles and covers a first ping, standing still, a repeated fix (NaN), a
move in no time (+Infinity), a stale fix (negative speed), a vehicle seen once and a gap of
several windows.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import motion
from fleetpulse.schemas import PINGS

# (seq, VehicleNumber, clock time on 2021-03-01, Lat, Lon)
TRACE = [
    (1, "1001", "12:00:00", 52.230, 21.010),
    (2, "2002", "12:00:00", 52.250, 21.000),
    (3, "1001", "12:00:10", 52.231, 21.010),
    (4, "1001", "12:00:20", 52.231, 21.012),
    (5, "3003", "12:00:20", 52.200, 20.980),
    (6, "1001", "12:00:30", 52.231, 21.012),
    (7, "1001", "12:00:30", 52.231, 21.012),
    (8, "1001", "12:00:30", 52.232, 21.012),
    (9, "1001", "12:00:25", 52.233, 21.012),
    (10, "2002", "12:01:00", 52.255, 21.005),
    (11, "1001", "12:01:05", 52.234, 21.012),
]

# seq -> (Distance m, Duration ms, Speed km/h), rounded to 3 places; None for first pings.
SEGMENTS = {
    3: (111.195, 10000, 40.030),
    4: (136.209, 10000, 49.035),
    6: (0.0, 10000, 0.0),
    7: (0.0, 0, math.nan),
    8: (111.195, 0, math.inf),
    9: (111.195, -5000, -80.060),
    10: (651.883, 60000, 39.113),
    11: (111.195, 40000, 10.008),
}


def trace_pings(spark):
    rows = [(seq, 1, "17", lon, vehicle, f"2021-03-01 {clock}", lat, "3", None) for seq, vehicle, clock, lat, lon in TRACE]
    return spark.createDataFrame(rows, PINGS).withColumn(
        "arrival_ts", F.timestamp_seconds(F.lit(1614600000) + F.col("seq") * 3))


@pytest.fixture(scope="module")
def rides(spark):
    return motion.ping_rides(trace_pings(spark)).cache()


def _speed_close(actual, expected):
    if math.isnan(expected):
        return math.isnan(actual)
    if math.isinf(expected):
        return actual == expected
    return round(actual, 3) == pytest.approx(expected, abs=1e-9)


def test_delayed_emit_holds_back_each_vehicles_last_ping(rides):
    emitted = {r["seq"]: r["Speed"] for r in motion.delayed_emit(rides).collect()}
    assert sorted(emitted) == [1, 2, 3, 4, 6, 7, 8, 9]
    assert emitted[1] == 1.234 and emitted[2] == 1.234
    for seq in (3, 4, 6, 7, 8, 9):
        assert _speed_close(emitted[seq], SEGMENTS[seq][2]), (seq, emitted[seq])


def test_segment_metrics_report_every_ping_with_a_predecessor(rides):
    seg = {r["seq"]: r for r in motion.segment_metrics(rides).collect()}
    assert sorted(seg) == sorted(SEGMENTS)
    for seq, (distance, duration, speed) in SEGMENTS.items():
        assert round(seg[seq]["Distance"], 3) == pytest.approx(distance, abs=1e-9)
        assert seg[seq]["Duration"] == duration
        assert _speed_close(seg[seq]["Speed"], speed)


def test_latest_state_is_what_delayed_emit_holds_back(rides):
    latest = {r["seq"]: r["Speed"] for r in motion.latest_state(rides).collect()}
    assert sorted(latest) == [5, 10, 11]
    assert latest[5] == 1.234
    assert _speed_close(latest[10], 39.113) and _speed_close(latest[11], 10.008)


def test_previous_ping_follows_arrival_order_not_fix_time(rides):
    prev = {r["seq"]: r["prev_seq"] for r in motion.previous_ping(rides).collect()}
    assert prev[11] == 9  # the stale fix is still the predecessor
    assert prev[10] == 2 and prev[1] is None and prev[5] is None
    used = [p for p in prev.values() if p is not None]
    assert len(used) == len(set(used))


def test_zero_distance_over_negative_time_is_negative_zero(spark):
    rows = [(1, 1, "1", 21.0, "v", "2021-03-01 12:00:10", 52.0, "1", None),
            (2, 1, "1", 21.0, "v", "2021-03-01 12:00:00", 52.0, "1", None)]
    df = spark.createDataFrame(rows, PINGS).withColumn("arrival_ts", F.current_timestamp())
    speed = motion.segment_metrics(motion.ping_rides(df)).first()["Speed"]
    assert speed == 0.0 and math.copysign(1.0, speed) == -1.0


def test_bad_fix_times_take_no_part(spark):
    times = ["2021-03-01 12:00:00", None, "2021-03-01T12:00:05", "2021-02-30 12:00:06",
             "2021-03-01 25:00:00", "2021-03-01  12:00:07", "2021-03-01", "2021-3-1 12:0:20.5"]
    rows = [(i, 1, "1", 21.0, "v", t, 52.0 + i / 1000, "1", None) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, PINGS).withColumn("arrival_ts", F.current_timestamp())
    out = {r["seq"]: r for r in motion.ping_speed(motion.ping_rides(df)).collect()}
    assert sorted(out) == [0, 7]
    seg = motion.segment_metrics(motion.ping_rides(df)).first()
    assert seg["Duration"] == 20500


def test_split_series_give_the_same_rows(spark):
    """A vehicle cut into many blocks pairs exactly like one unsplit series."""
    pings = trace_pings(spark)
    many = spark.range(0, 600).select(
        (F.col("id") + 100).alias("seq"), F.lit(1).alias("vehicle_type"), F.lit("17").alias("Lines"),
        (F.lit(21.0) + (F.col("id") % 7) / 1000).alias("Lon"), F.lit("busy").alias("VehicleNumber"),
        F.format_string("2021-03-01 13:%02d:%02d", (F.col("id") / 60).cast("int"), F.col("id") % 60).alias("Time"),
        (F.lit(52.0) + (F.col("id") % 5) / 1000).alias("Lat"), F.lit("3").alias("Brigade"),
        F.timestamp_seconds(F.lit(1614600000) + F.col("id")).alias("arrival_ts"))
    df = pings.unionByName(many)
    whole = motion.ping_rides(df)
    split = motion.ping_rides(df, rows_per_block=40)
    cols = ["seq", "prev_seq", "has_prev", "has_next", "Duration"]
    assert sorted(whole.select(*cols).collect()) == sorted(split.select(*cols).collect())
    assert split.select("_block").distinct().count() > 10


def test_write_time_is_one_value_per_run(spark, sf001):
    from fleetpulse.plans import pings as plans
    times = plans.write_time(spark, sf001).select("Time").distinct().collect()
    assert len(times) == 1 and times[0]["Time"] is not None


def test_last_rides_equal_the_last_rows_of_the_full_pairing(spark):
    """The two-aggregation shortcut gives each vehicle's held-back row and speed, including a
    vehicle seen once (1.234), a repeated fix (NaN) and a stale fix (negative speed)."""
    pings = trace_pings(spark).unionByName(spark.createDataFrame(
        [(900, 1, "4", 21.0, "lone", "2021-03-01 12:00:00", 52.0, "1", None)], PINGS
    ).withColumn("arrival_ts", F.timestamp_seconds(F.lit(1614600000))))
    full = motion.ping_rides(pings)
    expected = {r["VehicleNumber"]: (r["seq"], r["Speed"]) for r in full.filter(~F.col("has_next")).collect()}
    got = {r["VehicleNumber"]: (r["seq"], r["Speed"])
           for r in motion.last_rides(motion.taking_part(pings), ["seq"], ["VehicleNumber", "seq"]).collect()}
    assert set(got) == set(expected) and got["lone"] == (900, 1.234)
    for vehicle, (seq, speed) in expected.items():
        assert got[vehicle][0] == seq
        assert got[vehicle][1] == speed or (math.isnan(speed) and math.isnan(got[vehicle][1])), vehicle


def test_last_rides_of_the_topics_match_the_full_pairing(spark, sf001):
    from fleetpulse.plans import messages as plans
    from fleetpulse.sources.tables import read_table
    decoded = plans.decode_once(read_table(spark, sf001, "messages"))
    columns = ["VehicleNumber", "topic", "partition", "offset", "Lat", "Lon", "Time"]
    full = plans.decoded_rides(decoded).filter(~F.col("has_next")).select(*columns, "Speed")
    short = motion.last_rides(plans._rides_of(decoded), plans.ARRIVAL_ORDER, columns)
    from tests.compare import assert_same_rows, from_arrow
    expected = from_arrow(full.toArrow())
    assert len(expected) > 0
    assert_same_rows(from_arrow(short.toArrow()), expected, ["topic", "partition", "offset"])
