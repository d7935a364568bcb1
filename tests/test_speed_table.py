"""The lasting speed table: loads, repeats, merges, and runs that stop halfway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import speed_table as table
from fleetpulse.plans.messages import speed_table_from_messages
from fleetpulse.sinks.runs import RunTables
from fleetpulse.sources.messages import RECORD_ID
from fleetpulse.sources.tables import read_table
from tests.compare import assert_same_rows, from_arrow

VALUES = ["Lines", "Lon", "VehicleNumber", "Lat", "Brigade", "Speed", *RECORD_ID]


@pytest.fixture(scope="module")
def one_run(spark, sf0001):
    return from_arrow(speed_table_from_messages(spark, sf0001).select(*VALUES).toArrow())


def rows_of(df):
    return from_arrow(df.select(*VALUES).toArrow())


def test_hourly_loads_equal_one_run(spark, sf0001, one_run):
    loaded = table.speed_table_hourly_loads(spark, sf0001).persist()
    assert_same_rows(rows_of(loaded), one_run, RECORD_ID)
    assert loaded.select("Uuid").distinct().count() == loaded.count()
    hours = loaded.groupBy("load_hour").agg(F.count_distinct("Time").alias("times")).collect()
    assert len(hours) > 1 and all(r["times"] == 1 for r in hours)
    # The next ride's arrival is the one that releases a row.
    rides = read_table(spark, sf0001, "messages").select(*RECORD_ID, "arrival_ts").distinct()
    early = loaded.join(rides, RECORD_ID).where("arrival_ts >= load_hour + interval 1 hour")
    assert early.isEmpty()


def test_a_merge_equals_one_run(spark, sf0001, one_run):
    merged = table.speed_table_backfill(spark, sf0001).persist()
    assert_same_rows(rows_of(merged), one_run, RECORD_ID)
    assert merged.select("Uuid").distinct().count() == merged.count()
    times = {r["kept"]: r for r in merged.groupBy((F.col("change") == "kept").alias("kept")).agg(
        F.min("Time").alias("low"), F.max("Time").alias("high")).collect()}
    assert times[True]["low"] == times[True]["high"] < times[False]["low"] == times[False]["high"]
    # What changed is told by the order of the rides alone.
    rows = sorted(read_rides(spark, sf0001), key=lambda r: (r["VehicleNumber"], r["arrival_ts"], r["partition"], r["offset"], r["topic"]))
    lost = lambda r: r["partition"] % 4 == 3
    later = {}
    for r in rows:
        if not lost(r):
            later[r["VehicleNumber"]] = r
    want, before = {}, None
    for r in rows:
        first = before is None or before["VehicleNumber"] != r["VehicleNumber"]
        added = lost(r) or later[r["VehicleNumber"]] is r
        want[tuple(r[c] for c in RECORD_ID)] = "added" if added else "changed" if not first and lost(before) else "kept"
        before = r
    got = {tuple(r[c] for c in RECORD_ID): r["change"] for r in merged.collect()}
    assert got == {k: want[k] for k in got}


def read_rides(spark, base):
    from fleetpulse.plans.messages import extract_rides
    return extract_rides(spark, base).collect()


def test_merges_of_many_parts_in_any_order(spark, sf0001, one_run, scratch):
    """Each merge works on what the ones before it left, and overlapping ones add nothing twice."""
    messages = read_table(spark, sf0001, "messages")
    tables = RunTables(spark, f"{scratch}/tables")
    part = F.pmod(F.hash("offset"), F.lit(4))
    table.load_messages(tables, messages.where(part == 2), "2")
    for load in (0, 3, 1):
        table.merge_messages(tables, messages.where((part == load) | (F.col("offset") % 50 == 0)), str(load))
    assert_same_rows(rows_of(table.read_speed_table(tables)), one_run, RECORD_ID)
    state = tables.read_last("vehicle_state", table.STATE)
    assert state.count() == state.select("VehicleNumber").distinct().count() == len({r["VehicleNumber"] for r in read_rides(spark, sf0001)})


def test_a_run_that_stops_halfway_leaves_nothing(spark, sf0001, scratch, monkeypatch):
    tables = RunTables(spark, f"{scratch}/tables")
    messages = read_table(spark, sf0001, "messages").limit(300).persist()
    assert table.read_speed_table(tables).isEmpty()
    with monkeypatch.context() as patch:
        patch.setattr("fleetpulse.sinks.runs.Run.commit", lambda run: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.load_messages(tables, messages, "a")
    assert table.read_speed_table(tables).isEmpty()
    table.load_messages(tables, messages, "a")
    rows = rows_of(table.read_speed_table(tables))
    assert len(rows)
    table.load_messages(tables, messages, "a")
    table.load_messages(tables, messages.limit(0), "b")
    table.merge_messages(tables, messages.limit(0), "c")
    assert_same_rows(rows_of(table.read_speed_table(tables)), rows, RECORD_ID)


def test_a_merge_stores_no_segment_columns(spark, sf001, monkeypatch):
    stored, materialize = {}, table.materialize
    monkeypatch.setattr(table, "materialize", lambda df, name: stored.update({name: df.columns}) or materialize(df, name))
    table.speed_table_backfill(spark, sf001)
    for name in ("continued_rides", "merged_rides"):
        assert not {"prev_Lat", "prev_Time", "Distance", "fix_ms"} & set(stored[name])


@pytest.mark.parametrize("rows_per_block", [2, 2_000_000])
def test_copies_of_rides_count_once_without_a_shuffle_of_their_own(spark, rows_per_block):
    """Rides made up for the test, some landed up to four times, the last one of a vehicle among them."""
    rows = [("t", 0, i, dt.datetime(2026, 3, 2, 5, 0, i // 2), "1", 20.9 + i / 1000, f"v{i % 2}", f"2026-03-02 06:00:{i:02}", 52.2, "1")
            for i in range(20)]
    state = spark.createDataFrame([("t", 0, -1, dt.datetime(2026, 3, 2, 4), "1", 20.8, "v0", "2026-03-02 05:59:00", 52.2, "1", 7.5)], table.STATE)
    rides = spark.createDataFrame([row for i, row in enumerate(rows) for _ in range(1 + i % 4)], table.RIDES).persist()
    got = table.continued_rides(rides, state, rows_per_block)
    want = table.continued_rides(spark.createDataFrame(rows, table.RIDES), state, rows_per_block)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and got.count() == 21
    if rows_per_block > 100:
        plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
        assert plan.count("Exchange hashpartitioning") == 1


def test_a_load_reads_only_the_records_of_its_hour(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(table, "load_messages", lambda tables, messages, load: plans.append(
        messages._jdf.queryExecution().executedPlan().toString()))
    table.speed_table_hourly_loads(spark, sf0001)
    assert len(plans) > 2 and all("PartitionFilters: [isnotnull(hour" in plan for plan in plans)


def test_a_merge_stores_recovered_rides_only_in_the_lasting_table(spark, sf0001, monkeypatch):
    stored, materialize = [], table.materialize
    monkeypatch.setattr(table, "materialize", lambda df, name: stored.append(name) or materialize(df, name))
    table.speed_table_backfill(spark, sf0001)
    assert stored == ["continued_rides", "recovered_spans", "rides_around", "merged_rides", "series_ends"]
