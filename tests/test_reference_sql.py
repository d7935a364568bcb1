"""The Spark queries return what the reference SQL states, on the sf0.01 tables and on the small
tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from fleetpulse.plans import messages, pings, snapshots
from fleetpulse.plans.oracles import ORACLES
from tests.compare import assert_same_rows, from_arrow

TABLES = ("messages", "snapshots", "pings", "vehicle_state", "vehicle_kinds")

QUERIES = {
    "delayed_emit": (pings.delayed_emit, ["seq"]),
    "ping_speed": (pings.ping_speed, ["seq"]),
    "latest_state": (pings.latest_state, ["VehicleNumber"]),
    "previous_ping": (pings.previous_ping, ["seq"]),
    "segment_metrics": (pings.segment_metrics, ["seq"]),
    "haversine_m": (pings.haversine_m, ["seq"]),
    "duration_ms": (pings.duration_ms, ["seq"]),
    "speed_kmh": (pings.speed_kmh, ["seq"]),
    "speed_outliers": (pings.speed_outliers, ["seq"]),
    "vehicle_distance_totals": (pings.vehicle_distance_totals, ["VehicleNumber"]),
    "line_speed_profile": (pings.line_speed_profile, ["Lines"]),
    "stale_fix_report": (pings.stale_fix_report, ["VehicleNumber"]),
    "line_hourly_speed": (pings.line_hourly_speed, ["Lines", "hour"]),
    "silent_vehicles": (pings.silent_vehicles, ["VehicleNumber"]),
    "repeated_fix_report": (pings.repeated_fix_report, ["VehicleNumber"]),
    "speed_kind_counts": (pings.speed_kind_counts, ["vehicle_type", "kind"]),
    "stop_dwells": (pings.stop_dwells, ["first_seq"]),
    "tumbling_panes": (pings.tumbling_panes, ["VehicleNumber", "window_start"]),
    "gps_gaps": (pings.gps_gaps, ["seq"]),
    "vehicle_duties": (pings.vehicle_duties, ["first_seq"]),
    "hourly_fleet_activity": (pings.hourly_fleet_activity, ["hour", "vehicle_type"]),
    "line_vehicle_counts": (pings.line_vehicle_counts, ["Lines"]),
    "vehicle_series": (pings.vehicle_series, ["VehicleNumber"]),
    "route_topic": (pings.route_topic, ["seq"]),
    "numeric_code": (pings.numeric_code, ["code"]),
    "drop_empty": (messages.drop_empty, ["topic", "partition", "offset", "value"]),
    "snapshot_scan": (snapshots.snapshot_scan, ["snapshot_id"]),
    "select_vehicle_type": (snapshots.select_vehicle_type, ["snapshot_id", "body"]),
    "explode_snapshot": (snapshots.explode_snapshot, ["snapshot_id", "pos"]),
    "snapshot_fleet_counts": (snapshots.snapshot_fleet_counts, ["snapshot_id"]),
    "parse_fix_time": (pings.parse_fix_time, ["seq"]),
    "speed_from_pings_resumed": (pings.speed_from_pings_resumed, ["seq"]),
    "latest_state_upsert": (pings.latest_state_upsert, ["VehicleNumber"]),
    "vehicle_trajectories": (pings.vehicle_trajectories, ["VehicleNumber"]),
    "extract_rides": (messages.extract_rides, ["topic", "partition", "offset"]),
    "message_quarantine": (messages.message_quarantine, ["topic", "partition", "offset"]),
    "parse_messages": (messages.parse_messages, ["topic", "partition", "offset"]),
    "message_topic_summary": (messages.message_topic_summary, ["topic"]),
    "message_field_profile": (messages.message_field_profile, ["topic", "field", "json_type"]),
    "busiest_vehicles": (messages.busiest_vehicles, ["rank"]),
    "latest_positions_from_messages": (messages.latest_positions_from_messages, ["VehicleNumber"]),
    "fleet_positions_as_of": (messages.fleet_positions_as_of, ["VehicleNumber"]),
    "congestion_map": (messages.congestion_map, ["hour", "cell_lat", "cell_lon"]),
    "line_spacing": (snapshots.line_spacing, ["snapshot_id", "VehicleNumber"]),
    "peak_vehicles_by_line": (snapshots.peak_vehicles_by_line, ["vehicle_type", "Lines"]),
    "dedupe_messages": (messages.dedupe_messages, ["topic", "partition", "offset"]),
    "message_source": (messages.message_source, ["topic", "partition", "offset"]),
    "out_of_order_arrivals": (messages.out_of_order_arrivals, ["topic", "partition"]),
    "resent_values": (messages.resent_values, ["value"]),
}


FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    """A table folder and a DuckDB connection with its tables registered as views."""
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    yield folder, con
    con.close()


def test_every_reference_sql_has_a_query():
    assert set(ORACLES) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, duck = tables
    fn, key = QUERIES[name]
    actual = from_arrow(fn(spark, folder).toArrow())
    expected = from_arrow(duck.sql(ORACLES[name]).to_arrow_table())
    if name in ("drop_empty", "select_vehicle_type"):
        # Copies landed twice are kept, so compare the row multisets.
        from collections import Counter
        from tests.compare import rows
        cols = list(expected.columns)
        assert Counter(rows(actual, cols)) == Counter(rows(expected, cols))
        return
    assert_same_rows(actual, expected, key)


from fleetpulse.plans import oracles

WITHOUT_IDS = {
    "speed_table_from_messages": (messages.speed_table_from_messages, oracles.SPEED_TABLE_FROM_MESSAGES_WITHOUT_IDS,
                                  ["topic", "partition", "offset"], ["Uuid", "Time"]),
    "speed_table_from_pings": (pings.speed_table_from_pings, oracles.SPEED_TABLE_FROM_PINGS_WITHOUT_IDS, ["seq"], ["Uuid", "Time"]),
    "speed_rows": (pings.speed_rows, oracles.SPEED_ROWS_WITHOUT_IDS, ["seq"], ["Uuid", "Time"]),
    "snapshot_speed_table": (snapshots.snapshot_speed_table, oracles.SNAPSHOT_SPEED_TABLE_WITHOUT_IDS,
                             ["snapshot_id", "pos"], ["Uuid", "Time"]),
    "position_archive": (messages.position_archive, oracles.POSITION_ARCHIVE_WITHOUT_IDS, ["topic", "partition", "offset"], ["Uuid"]),
    "position_rows": (pings.position_rows, oracles.POSITION_ROWS_WITHOUT_IDS, ["seq"], ["Uuid"]),
}


@pytest.mark.parametrize("name", sorted(WITHOUT_IDS))
def test_output_tables_match_apart_from_ids(spark, tables, name):
    folder, duck = tables
    fn, sql, key, open_columns = WITHOUT_IDS[name]
    result = fn(spark, folder)
    ids = result.select("Uuid")
    assert ids.count() == ids.distinct().count()
    actual = from_arrow(result.drop(*open_columns).toArrow())
    expected = from_arrow(duck.sql(sql).to_arrow_table())
    assert_same_rows(actual, expected, key)
