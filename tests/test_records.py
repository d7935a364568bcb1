"""Offset ranges and versioned tables behind the streams that take each record once."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from fleetpulse.sinks.versions import PLACES, VersionedTable
from fleetpulse.streaming.records import RANGES, delivered_ranges, new_records, not_delivered, offset_ranges


def test_each_record_is_new_once(spark):
    """Offsets in any order, with copies and gaps: what is new equals a plain set of seen records."""
    rng, seen = random.Random(1), set()
    ranges = spark.createDataFrame([], RANGES)
    for _ in range(4):
        batch = [(topic, 0, rng.choice((rng.randrange(30), 99_990 + rng.randrange(20)))) for topic in "ab" for _ in range(25)]
        records = spark.createDataFrame(batch, "topic string, partition int, offset bigint")
        found = [tuple(r) for r in new_records(records, ranges).collect()]
        assert sorted(found) == sorted(set(batch) - seen)
        seen |= set(batch)
        ranges = spark.createDataFrame(delivered_ranges(records, ranges).collect(), RANGES)
        rows = ranges.collect()
        assert {(r["topic"], r["partition"], o) for r in rows for o in range(r["first"], r["last"] + 1)} == seen
        assert len(rows) == sum((t, p, o - 1) not in seen for t, p, o in seen)  # as few ranges as there can be


def test_versions_take_turns_and_a_broken_one_is_not_read(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/state")
    assert table.read("id bigint").isEmpty() and table.current() is None
    for version in range(2 * PLACES + 1):
        table.write(table.read("id bigint", before=version).union(spark.range(version, version + 1)), version)
    everything = set(range(2 * PLACES + 1))
    assert {r["id"] for r in table.read("id bigint").collect()} == everything
    assert len([d for d in os.listdir(f"{scratch}/state/data") if d.startswith("place=")]) == PLACES
    # A micro-batch that stopped after its data and before its pointer, and then its repetition.
    spark.range(5).write.mode("overwrite").parquet(f"{scratch}/state/data/place={(2 * PLACES + 1) % PLACES}")
    assert {r["id"] for r in table.read("id bigint").collect()} == everything
    table.write(table.read("id bigint", before=2 * PLACES).where(F.col("id") > 3), 2 * PLACES)
    assert {r["id"] for r in table.read("id bigint").collect()} == everything - {0, 1, 2, 3, 2 * PLACES}


def test_a_record_is_only_compared_with_the_ranges_around_it(spark):
    """Missing offsets leave thousands of ranges behind, which no record may have to go through."""
    ranges = spark.range(3_000).select(F.lit("a").alias("topic"), F.lit(0).alias("partition"), (F.col("id") * 10).alias("first"),
                                       (F.col("id") * 10 + 7).alias("last"))
    ranges = ranges.union(spark.createDataFrame([("a", 0, 40_000, 10_000_000_000)], RANGES))
    records = spark.range(5, 60_000).select(F.lit("a").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    new = not_delivered(records, ranges)
    assert {r["offset"] for r in new.collect()} == {o for o in range(5, 40_000) if o >= 30_000 or o % 10 > 7}
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    anti = next(line for line in plan.splitlines() if "LeftAnti" in line)
    assert re.search(r"FLOOR\(.*\) = block", anti)


def test_stored_ranges_save_further_reads_of_the_records(spark, scratch):
    """Among the records are copies, and some without an offset or topic."""
    rows = [("a", 0, o) for o in (3, 4, 4, 100_001, None)] + [("b", 1, 7), (None, 0, 4)]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint").write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    offset_ranges(records).write.parquet(f"{scratch}/ranges")
    ranges = spark.read.parquet(f"{scratch}/ranges")
    before = spark.createDataFrame([("a", 0, 4, 9), ("b", 0, 7, 7)], RANGES)

    def same(one, other):
        assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))

    new, merged = not_delivered(records, before, ranges), delivered_ranges(records, before, ranges)
    same(new, not_delivered(records, before))
    same(merged, delivered_ranges(records, before))
    assert new.count() == 5
    narrow = "ReadSchema: struct<topic:string,partition:int,offset:bigint>"  # as only the records are read
    assert new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count(narrow) == 1
    assert not any("/records/" in file for file in merged.inputFiles())
