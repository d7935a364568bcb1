"""Physical plans: pruned scans, one shuffle for the speed job, no Python on the table path."""

from __future__ import annotations

import re

from fleetpulse.plans import messages, pings
from fleetpulse.operators import motion
from fleetpulse.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_speed_plan_over_stored_pings_has_one_shuffle_and_no_python(spark, sf001):
    plan = physical(pings.segment_metrics(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<seq:bigint,Lon:double,VehicleNumber:string,Time:string,Lat:double>" in plan


def test_speed_plan_over_the_topics_collapses_copies_before_shuffling(spark, sf001):
    plan = physical(messages.speed_rows_from_messages(read_table(spark, sf001, "messages")))
    # Copies are removed by a partial aggregate before the record-id exchange, then one exchange
    # by vehicle feeds the pairing window.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Exchange hashpartitioning(topic" in plan and "Exchange hashpartitioning(VehicleNumber" in plan
    assert "partial_first" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_split_vehicles_join_a_broadcast_list_of_hot_keys(spark, sf001):
    plan = physical(motion.ping_rides(read_table(spark, sf001, "pings"), rows_per_block=100))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning(VehicleNumber") >= 1


def test_latest_positions_shuffle_only_partial_aggregates(spark, sf001):
    plan = physical(messages.latest_positions_from_messages(spark, sf001))
    # No ride is shuffled by record id or sorted into a series: every exchange by vehicle sits
    # above a partial aggregate, and the last keys join back by broadcast.
    assert "Exchange hashpartitioning(topic" not in plan
    assert "Window" not in plan
    assert plan.count("Exchange hashpartitioning(VehicleNumber") == plan.count("partial_max")
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_resumed_speed_plan_broadcasts_the_state_and_shuffles_rides_once_by_vehicle(spark, sf001):
    decoded = messages.decode_once(read_table(spark, sf001, "messages"))
    rides = messages.resumed_rides(decoded, read_table(spark, sf001, "vehicle_state"),
                                   read_table(spark, sf001, "vehicle_kinds"))
    plan = physical(rides)
    # Copies collapse before the record-id exchange; the narrow state and the kinds join by
    # broadcast; one exchange by vehicle feeds the pairing window.
    assert plan.count("Exchange hashpartitioning(VehicleNumber") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(topic#\d+, partition#\d+, offset#\d+L", plan)) == 1
    assert plan.count("BroadcastHashJoin") >= 2
    assert not any(node in plan for node in PYTHON_NODES)
