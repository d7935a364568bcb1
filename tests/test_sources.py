"""Landed snapshot files read as snapshots, as a table and as a stream."""

from __future__ import annotations

import os

from fleetpulse.operators.snapshot import kept_elements, scan_snapshots, snapshot_elements
from fleetpulse.sources.snapshots import read_landed_snapshots
from fleetpulse.streaming import jobs

# Feed responses made up for the test.
BODIES = {
    "vehicle_type=1/20210301T120000-00.json": '{"result":[{"Lines":"17","Lon":21.01,"VehicleNumber":"1001","Time":"2021-03-01 12:00:00","Lat":52.23,"Brigade":"3"}]}',
    "vehicle_type=1/20210301T120010-00.json": '{"result":[{"Lines":"17","Lon":21.02,"VehicleNumber":"1001","Time":"2021-03-01 12:00:10","Lat":52.23,"Brigade":"3"},7]}',
    "vehicle_type=2/20210301T120000-00.json": '{"result":"request refused"}',
}


def land(folder):
    for i, (name, body) in enumerate(sorted(BODIES.items())):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as handle:
            handle.write(body)
        os.utime(path, (1_614_600_000 + i, 1_614_600_000 + i))


def test_landed_files_read_as_snapshots(spark, scratch):
    land(f"{scratch}/landing")
    snaps = read_landed_snapshots(spark, f"{scratch}/landing")
    rows = {r["snapshot_id"]: r for r in snaps.collect()}
    assert set(rows) == set(BODIES)
    assert rows["vehicle_type=2/20210301T120000-00.json"]["vehicle_type"] == 2
    assert rows["vehicle_type=1/20210301T120010-00.json"]["body"] == BODIES["vehicle_type=1/20210301T120010-00.json"]
    scan = {r["snapshot_id"]: r["elements"] for r in scan_snapshots(snaps).collect()}
    assert scan == {"vehicle_type=1/20210301T120000-00.json": 1, "vehicle_type=1/20210301T120010-00.json": 2,
                    "vehicle_type=2/20210301T120000-00.json": None}
    assert kept_elements(snapshot_elements(snaps)).count() == 2


def test_landed_files_stream_into_the_speed_table(spark, scratch):
    land(f"{scratch}/landing")
    stream = read_landed_snapshots(spark, f"{scratch}/landing", streaming=True, max_files_per_trigger=1)
    for q in jobs.start_snapshot_speed(stream, f"{scratch}/out", f"{scratch}/ckpt", {"availableNow": True}):
        q.awaitTermination()
    speed = spark.read.parquet(f"{scratch}/out/speed").collect()
    assert [(r["VehicleNumber"], r["Speed"]) for r in speed] == [("1001", 1.234)]
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted((r["snapshot_id"], r["pos"] if r["pos"] is not None else -1) for r in quarantine) == [
        ("vehicle_type=1/20210301T120010-00.json", 1), ("vehicle_type=2/20210301T120000-00.json", -1)]
