"""Queries whose purpose is a write: publish, replay and read back the output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.operators.encode import keyed_messages
from fleetpulse.plans.pings import position_rows as position_rows_of
from fleetpulse.plans.pings import speed_table
from fleetpulse.sinks.tables import read_batches, replace_partitions, write_batch
from fleetpulse.sources.tables import read_table
from fleetpulse.storage import reliable_checkpoint, run_dir


def message_sink(spark: SparkSession, base: str) -> DataFrame:
    """Publish one keyed message per stored ping to its type's topic folder, twice (a rerun
    replaces the folders), and read the messages back."""
    pings = read_table(spark, base, "pings")
    messages = keyed_messages(pings, read_table(spark, base, "vehicle_kinds")).select("topic", "key", "value", "seq")
    ordered = messages.repartitionByRange("key", "seq").sortWithinPartitions("topic", "key", "seq")
    out = run_dir(spark, "message_sink")
    replace_partitions(ordered, out, ["topic"])
    replace_partitions(ordered, out, ["topic"])
    return spark.read.schema(ordered.schema).parquet(out).select("topic", "key", "value", "seq")


def speed_sink(spark: SparkSession, base: str) -> DataFrame:
    """Write the speed rows in two batches split by seq, replaying the first, and read back.

    The rows are computed once and kept in the shared checkpoint folder, so the replay writes
    exactly the rows of the first attempt, write time included."""
    rows = reliable_checkpoint(speed_table(spark, base))
    split = rows.select(F.percentile_approx("seq", 0.5, 10000).alias("m")).first()["m"]
    first = rows.filter(F.col("seq") <= F.lit(split))
    second = rows.filter(F.col("seq") > F.lit(split))
    out = run_dir(spark, "speed_sink")
    write_batch(first, out, 1)
    write_batch(first, out, 1)
    write_batch(second, out, 2)
    return read_batches(spark, out)


def position_sink(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw position archive twice (a rerun) and read it back."""
    rows = position_rows_of(spark, base)
    out = run_dir(spark, "position_sink")
    write_batch(rows, out, "pings")
    write_batch(rows, out, "pings")
    return read_batches(spark, out)
