"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import pytest

from fleetpulse.plans import messages, pings

QUERIES = [
    (pings.delayed_emit, ["seq", "Speed"]),
    (pings.hourly_fleet_activity, ["hour", "vehicle_type", "pings", "vehicles"]),
    (pings.tumbling_panes, ["VehicleNumber", "window_start", "pings"]),
    (pings.parse_fix_time, ["seq", "fix_ts"]),
    (messages.extract_rides, ["topic", "partition", "offset", "Lines", "Lon", "Lat", "Time", "Speed"]),
]


def snapshot(spark, folder):
    return [sorted(map(repr, fn(spark, folder).select(*cols).collect())) for fn, cols in QUERIES]


@pytest.fixture()
def other_settings(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_same_results_without_ansi_and_in_another_zone(spark, sf0001, request):
    expected = snapshot(spark, sf0001)
    request.getfixturevalue("other_settings")
    assert snapshot(spark, sf0001) == expected
