"""The position topics: records as landed, read once per record in arrival order.

A record is identified by (topic, partition, offset); a record landed twice appears as two equal
rows. Arrival order is (arrival_ts, partition, offset), with the topic name breaking any tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetpulse.operators.ranking import with_global_rank
from fleetpulse.schemas import MESSAGES

RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["arrival_ts", "partition", "offset", "topic"]


def arrival_position() -> Column:
    """Integral position that never decreases along arrival order (microseconds)."""
    return F.unix_micros(F.col("arrival_ts"))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): landing replays removed, re-sent values kept."""
    return messages.dropDuplicates(RECORD_ID)


# Copied record ids small enough to broadcast; beyond this copies are removed by a full shuffle.
COPIED_IDS_BROADCAST_LIMIT = 1_000_000


def drop_landing_copies(messages: DataFrame) -> DataFrame:
    """Like :func:`distinct_records`, without shuffling the records that were landed once.

    A narrow aggregation finds the record ids landed more than once; when there are at most
    ``COPIED_IDS_BROADCAST_LIMIT`` of them, only their rows are deduplicated (copies collapse
    before the shuffle) and every other row passes through where it was read. Otherwise all
    records are deduplicated by one shuffle.
    """
    copied = (messages.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select(*RECORD_ID))
    if copied.limit(COPIED_IDS_BROADCAST_LIMIT + 1).count() > COPIED_IDS_BROADCAST_LIMIT:
        return distinct_records(messages)
    ids = F.broadcast(copied)
    once = messages.join(ids, RECORD_ID, "left_anti")
    deduplicated = messages.join(ids, RECORD_ID, "left_semi").dropDuplicates(RECORD_ID)
    return once.unionByName(deduplicated)


def drop_empty(messages: DataFrame) -> DataFrame:
    """Rows whose value is not null and has at least one character; no trimming."""
    return messages.filter(F.col("value").isNotNull() & (F.length("value") > 0))


def with_arrival_rank(records: DataFrame) -> DataFrame:
    """Add ``arrival_rank``: 1-based position of each record in arrival order."""
    return with_global_rank(records, ARRIVAL_ORDER, "arrival_rank")


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed topic records (Parquet files with the message columns)."""
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               streaming: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """The position topics read from Kafka, shaped like the landed message table.

    Needs the Kafka connector on the classpath. ``maxOffsetsPerTrigger`` bounds each micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"))
