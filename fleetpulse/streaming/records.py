"""Take each topic record once, remembering ranges of offsets instead of single records.

A topic partition numbers its records, so what it has delivered is a few ranges of offsets: one, and one more for each
gap that late records have yet to fill. A record counts as new if no range holds its offset, however late it comes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.encode import broadcast_if_small
from fleetpulse.sinks.tables import write_batch
from fleetpulse.sinks.versions import VersionedTable
from fleetpulse.sources.messages import RECORD_ID

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, first bigint, last bigint"
#: Offsets are first joined into ranges within blocks of so many, so that a large micro-batch isn't sorted in one task.
BLOCK = 100_000
#: Ranges are looked up by blocks of so many offsets, so that a record meets only the few ranges around its own offset.
LOOKUP = 1_000


def join_ranges(ranges: DataFrame, within: list[str]) -> DataFrame:
    """Join ranges of offsets that overlap or touch, among rows that are equal in ``within``."""
    order = Window.partitionBy(*within).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("apart", (F.col("first") > F.coalesce(reached + 1, F.lit(-1))).cast("int"))
    numbered = marked.withColumn("range", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("range")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges within blocks."""
    single = records.select(*PARTITION, F.col("offset").alias("first"), F.col("offset").alias("last"),
                            F.floor(F.col("offset") / BLOCK).alias("block"))
    return join_ranges(single, [*PARTITION, "block"]).drop("block")


def delivered_ranges(records: DataFrame, before: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """The ranges ``before``, with the offsets of ``records`` added. ``ranges`` are their :func:`offset_ranges`, if these
    are stored already."""
    return join_ranges(before.unionByName(offset_ranges(records) if ranges is None else ranges), PARTITION)


def not_delivered(records: DataFrame, delivered: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Those of ``records`` whose offsets are in no range of ``delivered``; copies among them are kept. With their stored
    :func:`offset_ranges`, ``records`` are not read just to find where they begin and end."""
    first, last = ("offset", "offset") if ranges is None else ("first", "last")
    spans = (records if ranges is None else ranges).groupBy(*PARTITION).agg(F.min(first).alias("low"), F.max(last).alias("high"))
    near = delivered.join(spans, PARTITION).where((F.col("last") >= F.col("low")) & (F.col("first") <= F.col("high")))
    start, end = F.greatest("first", "low"), F.least("last", "high")
    near = near.select(*PARTITION, "first", "last",
                       F.explode(F.sequence(F.floor(start / LOOKUP), F.floor(end / LOOKUP))).alias("block"))
    inside = [F.col(f"records.{c}") == F.col(f"near.{c}") for c in PARTITION]
    inside += [F.floor(F.col("records.offset") / LOOKUP) == F.col("near.block"),
               F.col("records.offset").between(F.col("near.first"), F.col("near.last"))]
    return records.alias("records").join(broadcast_if_small(near).alias("near"), inside, "left_anti")


def new_records(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """Those of ``records`` whose offsets are in no range of ``delivered``, each once."""
    return not_delivered(records, delivered).dropDuplicates(RECORD_ID)


def start_once_per_record(messages: DataFrame, shape: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                          trigger: dict) -> StreamingQuery:
    """Write ``shape(records)`` of each micro-batch's new records to the table at ``out``.

    The ranges are a table of their own under ``checkpoint``. A repeated micro-batch starts from the ranges before it
    and so writes the same rows again.
    """
    delivered = VersionedTable(messages.sparkSession, f"{checkpoint}/delivered")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = delivered.read(RANGES, before=batch_id)
        write_batch(shape(new_records(batch, before)), out, batch_id)
        delivered.write(delivered_ranges(batch, before), batch_id)

    return messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/stream").trigger(**trigger).start()
