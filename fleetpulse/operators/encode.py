"""Publishing pings as messages: the six-field JSON value and the topic of each vehicle kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.schemas import PING_FIELDS

# Dimension tables at most this many rows are broadcast; the count is checked first.
BROADCAST_ROW_LIMIT = 100_000


def encode_ping(*fields: str) -> Column:
    """JSON object with exactly the six ping fields in feed order; nulls written as null.

    Doubles are written so that decoding gives back the same value.
    """
    names = fields or PING_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged so the
    planner joins it by shuffle. Counting a dimension table is a cheap job."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_topic(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add ``topic``: the topic of the row's ``vehicle_type`` in ``kinds``, NULL when no kind
    matches."""
    topics = kinds.select("vehicle_type", "topic").dropDuplicates(["vehicle_type"])
    return df.join(broadcast_if_small(topics), "vehicle_type", "left")


def keyed_messages(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """One keyed message per row: ``topic`` of its kind, ``key`` = VehicleNumber, ``value`` =
    the encoded ping. Rows whose kind is unknown have no topic and are dropped."""
    routed = with_topic(df, kinds).filter(F.col("topic").isNotNull())
    return routed.withColumn("key", F.col("VehicleNumber")).withColumn("value", encode_ping())
