"""The speed job on live topics, with every record taken in the order of its delivery.

A topic partition delivers its records by offset. A record counts as delivered at the latest arrival time up to its own
offset, so a late record is its vehicle's next ping and never an earlier one. Vehicles may use several partitions,
which don't progress evenly; rides wait until all partitions are past their time, and are then paired in one order.

Every micro-batch is one run on the lasting tables of :mod:`fleetpulse.plans.speed_table`. With its rows it commits how far
each partition is, the waiting rides and each vehicle's last ride. Repeating a micro-batch therefore changes nothing,
whenever the job was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.decode import VALID
from fleetpulse.operators.encode import broadcast_if_small
from fleetpulse.operators.series import DEFAULT_ROWS_PER_BLOCK, block_series, with_prefix_max, without_copies
from fleetpulse.plans.messages import decode_once, quarantine_of_decoded
from fleetpulse.plans.speed_table import RIDE_COLUMNS, RIDES, add_rides
from fleetpulse.sinks.runs import RunTables
from fleetpulse.storage import materialize
from fleetpulse.streaming.jobs import POLL_TRIGGER

PARTITION = ["topic", "partition"]
PARTITIONS = "topic string, partition int, last_offset bigint, delivered_ts timestamp"


def delivered_records(decoded: DataFrame, partitions: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Decoded records that their topic partition hasn't delivered before, each once, with the time of delivery (``at``).
    ``partitions`` tells how far each one is, which is all that is kept of earlier records."""
    new = (decoded.join(broadcast_if_small(partitions), PARTITION, "left")
           .where(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))))
    series = without_copies(block_series(new, PARTITION, ["offset"], F.col("offset"), rows_per_block))
    return (with_prefix_max(series, "arrival_ts", "earlier")
            .withColumn("at", F.greatest("arrival_ts", "earlier", "delivered_ts"))
            .drop("earlier", "delivered_ts", "last_offset", "_block"))


def load_delivered(tables: RunTables, records: DataFrame, load: str, expected: DataFrame) -> None:
    """Add one micro-batch of records. A ``load`` that has been committed before changes nothing.

    ``expected`` lists the topic partitions (topic, partition), so that rides also wait for those that have yet to
    deliver their first record. A partition that isn't listed is waited for once it has delivered one.
    """
    run = tables.start(load)
    if run is None:
        return
    before = tables.read_last("partitions", PARTITIONS)
    delivered = materialize(delivered_records(decode_once(records), before), "delivered_records")
    run.write("rejects", quarantine_of_decoded(delivered))
    unheard = expected.select(*PARTITION, F.lit(-1).cast("bigint").alias("last_offset"),
                              F.timestamp_seconds(F.lit(0)).alias("delivered_ts"))
    reached = before.unionByName(unheard).unionByName(delivered.select(*PARTITION, F.col("offset").alias("last_offset"), F.col("at").alias("delivered_ts")))
    reached = materialize(reached.groupBy(*PARTITION).agg(
        F.max("last_offset").alias("last_offset"), F.max("delivered_ts").alias("delivered_ts")), "partitions")
    run.write("partitions", reached)
    # The slowest partition may still deliver records of its own last time.
    passed = F.unix_micros("at") < F.lit(reached.agg(F.min(F.unix_micros("delivered_ts"))).first()[0]).cast("bigint")
    rides = tables.read_last("waiting", RIDES).unionByName(delivered.where(F.col("status") == VALID).select(*RIDE_COLUMNS))
    run.write("waiting", rides.where(~passed))
    add_rides(run, rides.where(passed))
    run.commit()


def release_waiting(tables: RunTables, load: str = "end") -> None:
    """Pair all rides that still wait for slower partitions: at the end of the topics, or when a partition is given up."""
    run = tables.start(load)
    if run is None:
        return
    run.write("partitions", tables.read_last("partitions", PARTITIONS))
    waiting = tables.read_last("waiting", RIDES)
    run.write("waiting", waiting.limit(0))
    add_rides(run, waiting)
    run.commit()


def start_speed_in_delivery_order(messages: DataFrame, expected: DataFrame, out: str, checkpoint: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Run the job on streamed records of the ``expected`` topic partitions; :func:`fleetpulse.plans.speed_table.read_speed_table` reads its table, where
    ``at`` is the time of delivery."""

    def load(batch: DataFrame, batch_id: int) -> None:
        load_delivered(RunTables(batch.sparkSession, out), batch, f"micro-batch {batch_id}", expected)

    writer = messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or POLL_TRIGGER)).start()
