"""Properties on generated input: distance symmetry, encode/decode round trip, and pairing
against a brute-force re-implementation."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from fleetpulse.functions.geo import haversine_m
from fleetpulse.operators import motion
from fleetpulse.operators.decode import classify_values
from fleetpulse.operators.encode import encode_ping
from fleetpulse.schemas import PINGS

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@SLOW
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=60))
def test_distance_is_symmetric_and_zero_for_equal_points(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    out = df.select(
        haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("ab"),
        haversine_m(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("ba"),
        haversine_m(F.col("a"), F.col("b"), F.col("a"), F.col("b")).alias("aa")).collect()
    for r in out:
        assert r["aa"] == 0.0
        assert r["ab"] >= 0 and math.isclose(r["ab"], r["ba"], rel_tol=1e-9, abs_tol=1e-6)


text = st.text(min_size=1, max_size=12)
finite = st.floats(allow_nan=False, allow_infinity=False)
fix_time = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)).map(
    lambda t: t.strftime("%Y-%m-%d %H:%M:%S"))


@SLOW
@given(st.lists(st.tuples(text, finite, text, fix_time, finite, text), min_size=1, max_size=40))
def test_encoded_pings_decode_back_exactly(spark, rows):
    df = spark.createDataFrame(rows, "Lines string, Lon double, VehicleNumber string, Time string, Lat double, Brigade string")
    encoded = df.select(encode_ping().alias("value"), *[F.col(c).alias("_" + c) for c in df.columns])
    decoded = classify_values(encoded).collect()
    for r in decoded:
        assert r["status"] == "valid", r["value"]
        for c in df.columns:
            assert r[c] == r["_" + c]


def brute_force_rides(rows):
    """Pairing written out by hand: per vehicle in seq order, the speed of the segment ending at
    each ping, and whether a later ping exists."""
    by_vehicle = {}
    for seq, vehicle, secs, lat_, lon_ in sorted(rows):
        by_vehicle.setdefault(vehicle, []).append((seq, secs, lat_, lon_))
    out = {}
    for series in by_vehicle.values():
        for i, (seq, secs, la, lo) in enumerate(series):
            if i == 0:
                speed = 1.234
            else:
                _, psecs, pla, plo = series[i - 1]
                a = (math.sin(math.radians(la - pla) / 2) ** 2
                     + math.cos(math.radians(la)) * math.cos(math.radians(pla)) * math.sin(math.radians(lo - plo) / 2) ** 2)
                d = 6371000.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))
                ms = (secs - psecs) * 1000
                speed = (d * math.inf if d else math.nan) if ms == 0 else (d / 1000) / (ms / 3600000)
            out[seq] = (speed, i < len(series) - 1)
    return out


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "b ", "C"]), st.integers(0, 3000),
                          st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=80))
def test_pairing_matches_brute_force(spark, draws):
    rows = [(seq, vehicle, secs, 52.0 + dlat / 1000, 21.0 + dlon / 1000)
            for seq, (vehicle, secs, dlat, dlon) in enumerate(draws)]
    pings = spark.createDataFrame(
        [(seq, 1, "1", lo, v, (dt.datetime(2021, 3, 1) + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), la, "1", None)
         for seq, v, s, la, lo in rows], PINGS).withColumn("arrival_ts", F.current_timestamp())
    expected = brute_force_rides(rows)
    got = {r["seq"]: (r["Speed"], r["has_next"]) for r in motion.ping_rides(pings, rows_per_block=7).collect()}
    assert set(got) == set(expected)
    for seq, (speed, has_next) in expected.items():
        g_speed, g_next = got[seq]
        assert g_next == has_next
        if math.isnan(speed):
            assert math.isnan(g_speed)
        else:
            assert math.isclose(g_speed, speed, rel_tol=1e-9, abs_tol=1e-9), (seq, g_speed, speed)
