"""The topics' speed job resumed from a saved state table.

Checked by exact laws rather than SQL: two resumed runs split at an arrival time give the rows
and the final state of one run, an empty state gives the plain speed job's rows, splitting a
busy vehicle into blocks changes nothing, and a small hand-built case pins each rule.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import messages as plans
from fleetpulse.schemas import MESSAGES, VEHICLE_KINDS, VEHICLE_STATE
from fleetpulse.sinks.tables import read_batches
from fleetpulse.sources.tables import read_table
from fleetpulse.storage import run_dir
from tests.compare import assert_same_rows, from_arrow

SPEED_COLUMNS = ["Uuid", "topic", "partition", "offset", "VehicleNumber", "Lines", "Brigade",
                 "Lon", "Lat", "Speed"]
STATE_COLUMNS = plans.RESUMED_STATE_COLUMNS


def _frame(df, columns):
    return from_arrow(df.select(*columns).toArrow())


def _run(spark, messages, state, kinds, batch="all", rows_per_block=None):
    out = run_dir(spark, "resume-test")
    plans.resume_speed_job(plans.decode_once(messages), state, kinds, out, batch, rows_per_block)
    speed = read_batches(spark, f"{out}/speed")
    new_state = spark.read.parquet(f"{out}/vehicle_state")
    return speed, new_state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_resumed_runs_equal_one_run(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    messages = read_table(spark, base, "messages")
    state = read_table(spark, base, "vehicle_state")
    kinds = read_table(spark, base, "vehicle_kinds")
    cut = messages.select(F.percentile_approx("arrival_ts", 0.5)).first()[0]
    whole_speed, whole_state = _run(spark, messages, state, kinds)
    first_speed, mid_state = _run(spark, messages.filter(F.col("arrival_ts") <= cut), state, kinds, "1")
    second_speed, last_state = _run(spark, messages.filter(F.col("arrival_ts") > cut), mid_state, kinds, "2")
    assert first_speed.count() > 0 and second_speed.count() > 0
    assert_same_rows(_frame(first_speed.unionByName(second_speed), SPEED_COLUMNS),
                     _frame(whole_speed, SPEED_COLUMNS), ["Uuid"])
    assert_same_rows(_frame(last_state, STATE_COLUMNS), _frame(whole_state, STATE_COLUMNS),
                     ["VehicleNumber"])


def test_an_empty_state_gives_the_plain_speed_job(spark, sf001):
    messages = read_table(spark, sf001, "messages")
    empty = spark.createDataFrame([], VEHICLE_STATE)
    resumed, _ = _run(spark, messages, empty, read_table(spark, sf001, "vehicle_kinds"))
    plain = plans.speed_rows_from_messages(messages)
    assert_same_rows(_frame(resumed, SPEED_COLUMNS), _frame(plain, SPEED_COLUMNS), ["Uuid"])


def test_split_vehicles_resume_like_whole_ones(spark, sf001):
    messages = read_table(spark, sf001, "messages")
    state = read_table(spark, sf001, "vehicle_state")
    kinds = read_table(spark, sf001, "vehicle_kinds")
    whole, _ = _run(spark, messages, state, kinds)
    split, _ = _run(spark, messages, state, kinds, rows_per_block=50)
    assert_same_rows(_frame(split, SPEED_COLUMNS), _frame(whole, SPEED_COLUMNS), ["Uuid"])


def _ts(second):
    return dt.datetime(2026, 3, 2, 4, 0, second, tzinfo=dt.timezone.utc)


def _message(offset, vehicle, time, lat, lon, second, value=None):
    text = value if value is not None else (
        f'{{"Lines":"17","Lon":{lon},"VehicleNumber":"{vehicle}","Time":"{time}",'
        f'"Lat":{lat},"Brigade":"3"}}')
    return ("bus", 0, offset, None, text, _ts(second))


def test_saved_rows_lead_each_series(spark):
    # Made-up positions for the test; the second copy of offset 3 is a landing copy.
    rows = [
        _message(1, "A", "2026-03-02 05:00:01", 52.0, 21.0, 1),      # before A's saved ride: left out
        _message(2, "A", "2026-03-02 05:00:20", 52.001, 21.0, 20),
        _message(3, "A", "2026-03-02 05:00:30", 52.002, 21.0, 30),
        _message(3, "A", "2026-03-02 05:00:30", 52.002, 21.0, 30),
        _message(4, "C", "2026-03-02 05:00:10", 52.1, 21.1, 10),      # no saved row: starts afresh
        _message(5, "C", "2026-03-02 05:00:20", 52.1, 21.1, 21),
        _message(6, "A", "", 0, 0, 31, value='{"Lines":"17"'),        # not JSON: rejected
    ]
    messages = spark.createDataFrame(rows, MESSAGES)
    state = spark.createDataFrame([
        ("A", 1, "17", 21.0, "2026-03-02 05:00:10", 52.0, "3", 9.5, 7, _ts(5)),
        ("B", 2, "4", 20.9, "2026-03-02 05:00:00", 52.2, "1", 3.0, 8, _ts(4)),   # no new rides
    ], VEHICLE_STATE)
    kinds = spark.createDataFrame([(1, "bus", "bus")], VEHICLE_KINDS)
    speed, new_state = _run(spark, messages, state, kinds)
    got = {(r["VehicleNumber"], r["offset"]): r for r in speed.collect()}
    assert set(got) == {("A", None), ("A", 2), ("C", 4)}
    assert got[("A", None)]["Speed"] == 9.5
    # 0.001 degrees of latitude (about 111.19 m) in 10 s from the saved fix.
    assert got[("A", 2)]["Speed"] == pytest.approx(40.03, abs=0.01)
    assert got[("C", 4)]["Speed"] == 1.234
    ids = [r["Uuid"] for r in speed.collect()]
    assert len(set(ids)) == len(ids)
    last = {r["VehicleNumber"]: r for r in new_state.collect()}
    assert set(last) == {"A", "B", "C"}
    assert last["A"]["offset"] == 3 and last["A"]["seq"] is None and last["A"]["vehicle_type"] == 1
    assert last["B"]["seq"] == 8 and last["B"]["Speed"] == 3.0 and last["B"]["topic"] is None


def test_a_resumed_run_stores_only_what_its_outputs_need(spark, sf001, monkeypatch):
    stored, materialize = {}, plans.materialize
    monkeypatch.setattr(plans, "materialize", lambda df, name: stored.update({name: df.columns}) or materialize(df, name))
    plans.speed_table_resumed_from_messages(spark, sf001)
    assert set(stored["resumed_rides"]) == {*plans.RESUMED_STATE_COLUMNS, "has_next"}
