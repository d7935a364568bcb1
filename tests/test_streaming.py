"""Streams equal tables: the trace streamed in micro-batches, with a restart from the checkpoint."""

from __future__ import annotations

import glob
import math
import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from fleetpulse.schemas import MESSAGES, PINGS, SNAPSHOTS
from fleetpulse.sinks.tables import read_batches
from fleetpulse.streaming import jobs
from tests.test_motion import trace_pings

BATCHES = [(1, 2), (3, 7), (8, 11)]
DRAIN = {"availableNow": True}


def land_batch(spark, pings, lo, hi, folder, stamp):
    """Land seq lo..hi as one Parquet file with modification time ``stamp``."""
    staging = f"{folder}-staging-{lo}"
    pings.filter(F.col("seq").between(lo, hi)).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    target = os.path.join(folder, f"{stamp}.parquet")
    shutil.move(part, target)
    os.utime(target, (stamp, stamp))


def stream_of(spark, folder):
    return spark.readStream.schema(PINGS).option("maxFilesPerTrigger", 1).parquet(folder)


def released_per_batch(spark, out):
    rows = spark.read.parquet(out).select("batch", "seq").collect()
    per = {}
    for r in rows:
        per.setdefault(int(r["batch"]), set()).add(r["seq"])
    return per


def test_rides_are_released_with_the_next_ping(spark, scratch):
    pings = trace_pings(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, (lo, hi) in enumerate(BATCHES):
        land_batch(spark, pings, lo, hi, landing, 1_600_000_000 + i)
    jobs.start_ride_speeds(stream_of(spark, landing), out, ckpt, DRAIN).awaitTermination()
    per = released_per_batch(spark, out)
    assert per.get(0, set()) == set()
    assert per[1] == {1, 3, 4, 6}
    assert per[2] == {2, 7, 8, 9}
    speeds = {r["seq"]: r["Speed"] for r in read_batches(spark, out).collect()}
    assert math.isnan(speeds[7]) and speeds[8] == math.inf and round(speeds[9], 3) == -80.06


def test_restart_continues_each_series(spark, scratch):
    pings = trace_pings(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, (lo, hi) in enumerate(BATCHES[:2]):
        land_batch(spark, pings, lo, hi, landing, 1_600_000_000 + i)
    jobs.start_ride_speeds(stream_of(spark, landing), out, ckpt, DRAIN).awaitTermination()
    land_batch(spark, pings, *BATCHES[2], landing, 1_600_000_002)
    jobs.start_ride_speeds(stream_of(spark, landing), out, ckpt, DRAIN).awaitTermination()
    rows = read_batches(spark, out).collect()
    assert sorted(r["seq"] for r in rows) == [1, 2, 3, 4, 6, 7, 8, 9]
    by_seq = {r["seq"]: r["Speed"] for r in rows}
    assert round(by_seq[9], 3) == -80.06  # measured from the ping read before the restart


def test_segment_metrics_are_reported_on_arrival(spark, scratch):
    pings = trace_pings(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, (lo, hi) in enumerate(BATCHES):
        land_batch(spark, pings, lo, hi, landing, 1_600_000_000 + i)
    jobs.start_segment_metrics(stream_of(spark, landing), out, ckpt, DRAIN).awaitTermination()
    per = released_per_batch(spark, out)
    assert per.get(0, set()) == set()
    assert per[1] == {3, 4, 6, 7}
    assert per[2] == {8, 9, 10, 11}


def test_latest_state_table_keeps_each_vehicles_last_ping(spark, scratch):
    pings = trace_pings(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, (lo, hi) in enumerate(BATCHES):
        land_batch(spark, pings, lo, hi, landing, 1_600_000_000 + i)
    jobs.start_latest_state(stream_of(spark, landing), out, ckpt, DRAIN).awaitTermination()
    state = jobs.read_latest_state(spark, out)
    assert sorted(r["seq"] for r in state.collect()) == [5, 10, 11]


def test_a_replayed_record_is_not_paired_with_itself(spark, scratch):
    pings = trace_pings(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land_batch(spark, pings, 1, 7, landing, 1_600_000_000)
    land_batch(spark, pings, 5, 11, landing, 1_600_000_001)  # seq 5..7 landed again
    jobs.start_ride_speeds(stream_of(spark, landing), out, ckpt, DRAIN).awaitTermination()
    rows = read_batches(spark, out).collect()
    assert sorted(r["seq"] for r in rows) == [1, 2, 3, 4, 6, 7, 8, 9]



def random_pings(spark, seed, n=60):
    """Made-up pings of four vehicles with repeated fixes, stale fixes and a bad time."""
    import datetime as dt
    import random

    rng = random.Random(seed)
    clock = {v: 0 for v in ("a", "b", "b ", "C")}
    rows = []
    for seq in range(1, n + 1):
        vehicle = rng.choice(sorted(clock))
        clock[vehicle] += rng.choice([0, 5, 10, -3])
        when = dt.datetime(2021, 3, 1, 12) + dt.timedelta(seconds=clock[vehicle])
        text = "2021-02-30 12:00:00" if rng.random() < 0.05 else when.strftime("%Y-%m-%d %H:%M:%S")
        rows.append((seq, 1, "17", 21.0 + rng.randint(0, 3) / 1000, vehicle, text,
                     52.0 + rng.randint(0, 3) / 1000, "3", None))
    return spark.createDataFrame(rows, PINGS).withColumn(
        "arrival_ts", F.timestamp_seconds(F.lit(1614600000) + F.col("seq")))


def test_stream_result_does_not_depend_on_the_split(spark, tmp_path):
    import random

    from fleetpulse.operators import motion

    for seed in (1, 2, 3):
        pings = random_pings(spark, seed)
        expected = {r["seq"]: r["Speed"] for r in motion.delayed_emit(motion.ping_rides(pings)).collect()}
        rng = random.Random(seed)
        cuts = sorted(rng.sample(range(1, 60), rng.randint(0, 4)))
        bounds = list(zip([1] + [c + 1 for c in cuts], cuts + [60]))
        base = tmp_path / f"seed{seed}"
        landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
        for i, (lo, hi) in enumerate(bounds):
            land_batch(spark, pings, lo, hi, landing, 1_600_000_000 + i)
        jobs.start_ride_speeds(stream_of(spark, landing), out, ckpt, DRAIN).awaitTermination()
        got = {r["seq"]: r["Speed"] for r in read_batches(spark, out).collect()}
        assert set(got) == set(expected), (seed, bounds)
        for seq, speed in expected.items():
            assert (math.isnan(speed) and math.isnan(got[seq])) or got[seq] == speed, (seed, seq)


def test_late_records_are_paired_and_repeated_ones_are_not(spark, scratch):
    """Made-up records of one vehicle. Offset 4 has an earlier broker time than offset 3."""
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    batches = [[(1, 1), (2, 2), (3, 9)], [(4, 5), (2, 2), (3, 9)], [(4, 5), (5, 6)], [(6, 10)]]
    os.makedirs(landing)
    for i, batch in enumerate(batches):
        rows = [("t", 0, offset, None, '{"Lines":"1","Lon":21.0,"VehicleNumber":"7","Time":"2024-05-06 07:00:0%d","Lat":52.%d,"Brigade":"1"}'
                 % (offset, offset), datetime(2024, 5, 6, 5, 0, second)) for offset, second in batch]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{scratch}/staging-{i}")
        (part,) = glob.glob(f"{scratch}/staging-{i}/part-*.parquet")
        shutil.copy(part, f"{landing}/{i}.parquet")
        os.utime(f"{landing}/{i}.parquet", (1_600_000_000 + i,) * 2)
    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(landing)
    for query in jobs.start_speed_job(stream, out, ckpt, DRAIN):
        query.awaitTermination()
    speeds = {r["offset"]: r["Speed"] for r in read_batches(spark, f"{out}/speed").collect()}
    assert sorted(speeds) == [1, 2, 3, 4, 5]
    assert speeds[1] == 1.234 and all(speeds[o] > 1000 for o in (2, 3, 4, 5))  # a tenth of a degree in a second
    assert read_batches(spark, f"{out}/rejects").count() == 0


def test_the_speed_job_reads_the_topics_once_and_takes_records_that_fill_a_gap(spark, scratch):
    """Made-up records of one vehicle. Offset 2 comes after offset 3, and so does a broken value."""
    ping = '{"Lines":"1","Lon":21.0,"VehicleNumber":"7","Time":"2024-05-06 07:00:0%d","Lat":52.%d,"Brigade":"1"}'
    batches = [[(1, ping % (1, 1)), (3, ping % (3, 3))], [(2, ping % (4, 2)), (4, "{broken")], [(5, ping % (5, 5)), (4, "{broken")]]
    for i, batch in enumerate(batches):
        rows = [("t", 0, offset, None, value, datetime(2024, 5, 6, 5, 0, offset)) for offset, value in batch]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        (part,) = glob.glob(f"{scratch}/landing/{i}/part-*.parquet")
        os.utime(part, (1_600_000_000 + i,) * 2)
    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing/*")
    (query,) = jobs.start_speed_job(stream, f"{scratch}/out", f"{scratch}/ckpt", DRAIN)
    query.awaitTermination()
    assert sorted(r["offset"] for r in read_batches(spark, f"{scratch}/out/speed").collect()) == [1, 2, 3]
    assert [r["offset"] for r in read_batches(spark, f"{scratch}/out/rejects").collect()] == [4]


def test_snapshots_are_decoded_once_and_paired_as_they_are_delivered(spark, scratch):
    """Made-up snapshots of one vehicle: one landed twice, one without an id, a late one, and a broken element."""
    ping = '{"Lines":"1","Lon":21.0,"VehicleNumber":"7","Time":"2024-05-06 07:00:0%d","Lat":52.%d,"Brigade":"1"}'
    batches = [[(None, [ping % (2, 2)]), ("a", [ping % (1, 1), '{"Lon":1}'])], [("c", [ping % (3, 3)]), ("a", [ping % (1, 1)])],
               [("b", [ping % (5, 5), ping % (5, 5)])], [("d", [])], [("e", [ping % (6, 6)])]]
    for i, batch in enumerate(batches):
        rows = [(name, 1, datetime(2024, 5, 6, 5), '{"result":[%s]}' % ",".join(pings)) for name, pings in batch]
        spark.createDataFrame(rows, SNAPSHOTS).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        (part,) = glob.glob(f"{scratch}/landing/{i}/part-*.parquet")
        os.utime(part, (1_600_000_000 + i,) * 2)
    stream = spark.readStream.schema(SNAPSHOTS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing/*")
    (query,) = jobs.start_snapshot_speed(stream, f"{scratch}/out", f"{scratch}/ckpt", DRAIN)
    query.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out/speed").orderBy("batch", "Lat").collect()
    assert [(r["batch"], r["snapshot_id"], r["pos"]) for r in rows] == [(0, "a", 0), (1, None, 0), (2, "c", 0), (2, "b", 0), (4, "b", 1)]
    assert rows[0]["Speed"] == 1.234 and all(r["Speed"] > 1000 for r in rows[1:4]) and math.isnan(rows[4]["Speed"])
    assert [(r["snapshot_id"], r["pos"]) for r in read_batches(spark, f"{scratch}/out/quarantine").collect()] == [("a", 1)]
