"""Writes are idempotent: a rerun or a replayed batch leaves the table unchanged."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetpulse.plans import pings, sinks, snapshots
from fleetpulse.sinks.tables import read_batches, write_batch


def test_replayed_batch_replaces_its_rows(spark, scratch):
    rows = spark.range(0, 10).withColumn("v", F.col("id") * 2)
    write_batch(rows.filter("id < 5"), scratch, 1)
    write_batch(rows.filter("id < 5"), scratch, 1)
    write_batch(rows.filter("id >= 5"), scratch, 2)
    back = read_batches(spark, scratch)
    assert sorted(r["id"] for r in back.collect()) == list(range(10))


def test_speed_sink_keeps_each_ride_once_with_a_stable_id(spark, sf001):
    first = sinks.speed_sink(spark, sf001)
    assert first.count() == first.select("seq").distinct().count() == pings.delayed_emit(spark, sf001).count()
    again = sinks.speed_sink(spark, sf001)
    ids = first.select("seq", "Uuid").exceptAll(again.select("seq", "Uuid"))
    assert ids.count() == 0
    assert first.filter(~F.col("Uuid").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0


def test_position_sink_rerun_adds_nothing(spark, sf001):
    table = sinks.position_sink(spark, sf001)
    rows = pings.position_rows(spark, sf001)
    assert table.count() == rows.count() == table.select("seq").distinct().count()
    assert table.select(*rows.columns).exceptAll(rows).count() == 0


def test_message_sink_keeps_each_key_in_seq_order(spark, sf001):
    table = sinks.message_sink(spark, sf001)
    assert table.count() == table.select("seq").distinct().count()
    files = glob.glob(table.inputFiles()[0].replace("file:", "").rsplit("/", 2)[0] + "/topic=*/*.parquet")
    assert files
    for path in files:
        t = pq.read_table(path, columns=["key", "seq"]).to_pylist()
        pairs = [(r["key"], r["seq"]) for r in t]
        assert pairs == sorted(pairs)


def test_a_batch_without_rows_clears_its_old_ones_and_can_be_read(spark, scratch):
    rows = spark.range(4).withColumn("name", F.lit("x"))
    write_batch(rows, scratch, 1)
    write_batch(rows.limit(0), scratch, 1)
    assert read_batches(spark, scratch).columns == ["id", "name"]
    assert read_batches(spark, scratch).isEmpty()


def test_jobs_with_nothing_to_return_return_no_rows(spark, sf0001, scratch):
    for name in ("pings", "snapshots", "vehicle_kinds"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table if name == "vehicle_kinds" else table.limit(0)).write.parquet(f"{scratch}/{name}.parquet")
    for query in (sinks.message_sink, sinks.speed_sink, sinks.position_sink, snapshots.ingest_snapshots,
                  snapshots.snapshot_speed_table):
        assert query(spark, scratch).count() == 0
