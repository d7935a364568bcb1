"""Fix times on local clocks, around the hours that clocks skip and repeat."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.fixtime import fix_instant, parse_fix_time
from fleetpulse.operators.motion import local_rides

PING = "seq bigint, vehicle_type int, VehicleNumber string, Time string, Lat double, Lon double"


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York", "Australia/Lord_Howe", "+01:00"])
def test_local_times_name_instants(spark, zone):
    """Every quarter of an hour of two years' clock changes, against the standard library's rule (fold=1: the second)."""
    starts = [dt.datetime(2026, m, d) for m in (3, 4, 10, 11) for d in (1, 5, 8, 25, 29)]
    times = [start + dt.timedelta(minutes=15 * i) for start in starts for i in range(20)]
    clock = dt.timezone(dt.timedelta(hours=1)) if zone[0] == "+" else ZoneInfo(zone)
    want = {}
    for t in times:
        instant = t.replace(tzinfo=clock, fold=1).astimezone(dt.UTC)
        if instant.astimezone(clock).replace(tzinfo=None) == t:  # not skipped
            want[str(t)] = int(instant.timestamp() * 1000)
    rows = spark.createDataFrame([(t,) for t in want], "t string").select(
        "t", F.unix_millis(fix_instant(parse_fix_time(F.col("t")), zone)).alias("ms")).collect()
    assert {r["t"]: r["ms"] for r in rows} == want


def test_speeds_across_a_clock_change(spark):
    """A tram that moves on evenly while clocks go forward, and a bus with the same number that stands."""
    times = ["2026-03-29 01:59:40", "2026-03-29 01:59:50", "2026-03-29 03:00:00", "2026-03-29 03:00:10"]
    rows = [(i, 2, "7", t, 52.0 + i / 1000, 21.0) for i, t in enumerate(times)] + [(i, 1, "7", t, 52.0, 21.0) for i, t in enumerate(times)]
    rides = local_rides(spark.createDataFrame([*rows, (9, 1, "7", "never", 0.0, 0.0)], PING), "Europe/Berlin", ["vehicle_type", "VehicleNumber"])
    got = {(r["vehicle_type"], r["seq"]): r["Speed"] for r in rides.collect()}
    assert len(got) == 8 and got[1, 0] is None and got[2, 0] is None
    assert all(got[1, i] == 0 and got[2, i] == pytest.approx(40.03, abs=0.01) for i in (1, 2, 3))
