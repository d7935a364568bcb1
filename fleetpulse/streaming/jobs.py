"""Streaming jobs: the table operators run continuously over landed files or topics.

Every job checkpoints its offsets and state under ``checkpoint`` and writes each micro-batch
with ``foreachBatch`` into a ``batch=<id>`` partition, replacing that partition if the batch is
replayed after a failure; row ids are derived from the rows, so a replay writes identical rows.
Restarting with the same checkpoint continues every series where it stopped.

``trigger`` defaults to one micro-batch every 10 seconds of processing time, the feed's poll
period; pass ``{"availableNow": True}`` to drain what has landed and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators import motion
from fleetpulse.operators.decode import REJECTED, VALID, classify_values
from fleetpulse.operators.encode import keyed_messages
from fleetpulse.operators.shaping import position_rows, speed_rows
from fleetpulse.operators.snapshot import kept_elements, rejected_elements, snapshot_elements
from fleetpulse.plans.messages import narrow_records, quarantine_of_decoded, valid_records
from fleetpulse.plans.snapshots import SNAPSHOT_ORDER
from fleetpulse.plans.speed_table import STATE as STORED_STATE, continued_rides, landed_rides
from fleetpulse.schemas import PINGS
from fleetpulse.sinks.tables import replace_table, write_batch, write_cassandra
from fleetpulse.sinks.versions import VersionedTable
from fleetpulse.sources.messages import RECORD_ID
from fleetpulse.streaming.pairing import Replays, pair_stream
from fleetpulse.streaming.records import RANGES, delivered_ranges, not_delivered, offset_ranges, start_once_per_record

POLL_TRIGGER = {"processingTime": "10 seconds"}
#: The live state table: a vehicle's last ping and its speed.
STATE = T.StructType([*PINGS.fields, T.StructField("Speed", T.DoubleType())])
#: A ride from a snapshot, as it is kept until its vehicle's next one comes.
SNAPSHOT_RIDE = ("snapshot_id string, pos int, Lines string, Lon double, VehicleNumber string, Time string, Lat double, "
                 "Brigade string, fix_ms bigint")
SNAPSHOT_RIDE_COLUMNS = [field.split()[0] for field in SNAPSHOT_RIDE.split(", ")]


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as a table that is needed within one micro-batch only, so that the next one's takes its place."""
    replace_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_rows(rows: DataFrame, path: str | None, batch_id: int, partition_by: list[str] | None = None,
               cassandra: tuple[str, str] | None = None) -> None:
    """Write ``rows`` as a batch of the table at ``path`` and/or upsert them into a Cassandra table."""
    if cassandra is not None:
        rows = rows.persist()
        write_cassandra(rows, *cassandra)
    if path is not None:
        write_batch(rows, path, batch_id, partition_by)
    if cassandra is not None:
        rows.unpersist()


def start_sink(stream: DataFrame, path: str | None, checkpoint: str, trigger: dict | None = None,
               name: str | None = None,
               transform: Callable[[DataFrame, int], DataFrame] | None = None,
               partition_by: list[str] | None = None,
               cassandra: tuple[str, str] | None = None) -> StreamingQuery:
    """Write each micro-batch of ``stream`` (optionally transformed) as batch ``<id>`` of the table
    at ``path`` (a replayed batch replaces its own rows only), and/or upsert it into the Cassandra
    table ``cassandra = (keyspace, table)``, where derived row ids make a replay rewrite the same
    rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_rows(transform(batch, batch_id) if transform else batch, path, batch_id, partition_by, cassandra)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or POLL_TRIGGER)).start()


# --- topics ----------------------------------------------------------------------------------

def decoded_stream(messages: DataFrame) -> DataFrame:
    """Streamed records classified as skipped, rejected or valid (stateless)."""
    return classify_values(messages.select(*RECORD_ID, "arrival_ts", "value"))


def rejected_rows(messages: DataFrame) -> DataFrame:
    """Rejected records with their reason."""
    return decoded_stream(messages).filter(F.col("status") == REJECTED).select(*RECORD_ID, "value", "reason")


def valid_stream(messages: DataFrame) -> DataFrame:
    """Valid rides of the streamed records, with their fix time in ms."""
    valid = decoded_stream(messages).filter(F.col("status") == VALID).drop("status", "reason", "value")
    return motion.taking_part(valid)


def start_speed_job(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    cassandra: tuple[str, str] | None = None) -> list[StreamingQuery]:
    """The speed job on the topics: speed rows to ``out/speed`` (and to the Cassandra table
    ``cassandra`` when given) and rejects to ``out/rejects``.

    Each ride is released in the micro-batch that holds its vehicle's next valid ride. A micro-batch is decoded once for
    both outputs and paired as a table. Each vehicle's last ride and the ranges of offsets read so far are tables under
    ``checkpoint``, of which a repeated micro-batch reads the versions before its own.
    """
    spark = messages.sparkSession
    delivered, state = VersionedTable(spark, f"{checkpoint}/delivered"), VersionedTable(spark, f"{checkpoint}/vehicle_state")

    def load(batch: DataFrame, batch_id: int) -> None:
        decoded = stored(narrow_records(batch), f"{checkpoint}/current/decoded")
        before = delivered.read(RANGES, before=batch_id)
        ranges = stored(offset_ranges(decoded), f"{checkpoint}/current/ranges")
        new = not_delivered(decoded, before, ranges)
        paired = stored(continued_rides(landed_rides(new), state.read(STORED_STATE, before=batch_id), sized_by=valid_records(decoded)),
                        f"{checkpoint}/current/paired")
        write_rows(speed_rows(paired.where("has_next"), identity=RECORD_ID, extra=RECORD_ID), f"{out}/speed", batch_id,
                   cassandra=cassandra)
        write_batch(quarantine_of_decoded(new), f"{out}/rejects", batch_id)
        state.write(paired.where("not has_next").drop("is_new", "has_next"), batch_id)
        delivered.write(delivered_ranges(decoded, before, ranges), batch_id)

    writer = messages.writeStream.foreachBatch(load).option("checkpointLocation", f"{checkpoint}/stream")
    return [writer.trigger(**(trigger or POLL_TRIGGER)).start()]


def start_quarantine(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Divert rejected records to a quarantine table as they arrive, each record once."""
    return start_once_per_record(messages, rejected_rows, out, checkpoint, trigger or POLL_TRIGGER)


def start_position_archive(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive valid raw pings, shaped for the position table, each record once."""
    return start_once_per_record(messages, lambda new: position_rows(valid_stream(new), identity=RECORD_ID, extra=RECORD_ID),
                                 out, checkpoint, trigger or POLL_TRIGGER)


def processing_time_panes(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Record what each processing-time pane held: per micro-batch and vehicle, the valid rides
    it delivered (count and record ids in arrival order) and when it fired."""

    def pane(batch: DataFrame, batch_id: int) -> DataFrame:
        order = F.struct("arrival_ts", "partition", "offset", "topic")
        return (batch.groupBy("VehicleNumber")
                .agg(F.count(F.lit(1)).alias("pings"),
                     F.array_sort(F.collect_list(F.struct(order.alias("o"), F.struct(*RECORD_ID).alias("r")))).alias("_l"))
                .select(F.lit(batch_id).cast("long").alias("pane"), F.current_timestamp().alias("fired_at"),
                        "VehicleNumber", "pings", F.transform("_l", lambda e: e["r"]).alias("records")))

    return start_sink(valid_stream(messages), out, checkpoint, trigger, transform=pane)


# --- stored pings ----------------------------------------------------------------------------

def ping_pairs_stream(pings: DataFrame, delayed: bool) -> DataFrame:
    return pair_stream(motion.taking_part(pings), ["seq"], delayed=delayed)


def start_ride_speeds(pings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rides of streamed pings, each held until its vehicle's next ping arrives."""
    rides = ping_pairs_stream(pings, delayed=True).select(*motion.RIDE_OUTPUT)
    return start_sink(rides, out, checkpoint, trigger)


def start_segment_metrics(pings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Segment distance, duration and speed of each streamed ping, in its own micro-batch."""
    rows = ping_pairs_stream(pings, delayed=False).filter(F.col("has_prev")).select(
        "seq", "VehicleNumber", "Lon", "Lat", "Distance", "Duration", "Speed")
    return start_sink(rows, out, checkpoint, trigger)


def start_latest_state(pings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a state table with each vehicle's last ping and speed.

    Each micro-batch merges its newest row per vehicle into the version before it and writes the result as the next
    version. The work per batch grows with the fleet, never with the history, and so does the space that the table takes.
    """
    state = VersionedTable(pings.sparkSession, out)
    rows = ping_pairs_stream(pings, delayed=False).select(*motion.RIDE_OUTPUT)
    ride = F.max_by(F.struct(*motion.RIDE_OUTPUT), "seq").alias("r")

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("VehicleNumber").agg(ride).select("r.*")
        merged = newest.unionByName(state.read(STATE, before=batch_id)).groupBy("VehicleNumber").agg(ride).select("r.*")
        state.write(merged, batch_id)

    return rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**(trigger or POLL_TRIGGER)).start()


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a state table written by :func:`start_latest_state`."""
    return VersionedTable(spark, path).read(STATE)


def tumbling_panes_stream(pings: DataFrame, lateness: str = "1 hour", width: str = "10 seconds") -> DataFrame:
    """10-second panes of arrival time per vehicle, each emitted once when the watermark
    (newest arrival time minus ``lateness``) passes its end. Pings arriving later than that are
    dropped by the watermark, so ``lateness`` should cover how far out of order arrival times
    can be; the state holds at most ``lateness`` worth of panes per vehicle."""
    parts = motion.taking_part(pings.withWatermark("arrival_ts", lateness))
    return (parts.groupBy("VehicleNumber", F.window("arrival_ts", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("pings"), F.collect_list("seq").alias("_seqs"))
            .select("VehicleNumber", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pings", F.sort_array("_seqs").alias("seqs")))


# --- snapshots -------------------------------------------------------------------------------

def distinct_snapshot_stream(snapshots: DataFrame) -> DataFrame:
    """Each snapshot once, even when its file landed twice. The state is one short id per file, and
    files may come in any order of time."""
    return snapshots.dropDuplicates(["snapshot_id"])


def start_ingest(snapshots: DataFrame, kinds: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Publish per-vehicle messages from landed snapshots as files arrive; quarantine the rest."""

    def publish(batch: DataFrame, batch_id: int) -> DataFrame:
        elements = snapshot_elements(batch)
        write_batch(rejected_elements(elements), f"{out}/quarantine", batch_id)
        messages = keyed_messages(kept_elements(elements), kinds)
        return (messages.select("snapshot_id", "pos", "topic", "key", "value")
                .repartitionByRange("key", "snapshot_id", "pos").sortWithinPartitions("topic", "key", "snapshot_id", "pos"))

    return start_sink(distinct_snapshot_stream(snapshots), f"{out}/topics", checkpoint, trigger,
                      transform=publish, partition_by=["topic"])


def start_snapshot_speed(snapshots: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Snapshots to the speed table continuously, with per-vehicle state across files.

    A micro-batch is split and decoded once, for the speed table (``out/speed``) and the bad snapshots and elements
    (``out/quarantine``), and paired as a table. Each vehicle's last ride is a table under ``checkpoint``, of which a
    repeated micro-batch reads the version before its own.
    """
    state = VersionedTable(snapshots.sparkSession, f"{checkpoint}/vehicle_state")

    def speeds(batch: DataFrame, batch_id: int) -> DataFrame:
        elements = stored(snapshot_elements(batch, dedupe=False), f"{checkpoint}/current/elements")
        write_batch(rejected_elements(elements), f"{out}/quarantine", batch_id)
        kept = motion.taking_part(kept_elements(elements)).select(*SNAPSHOT_RIDE_COLUMNS)
        saved = state.read(f"{SNAPSHOT_RIDE}, Speed double", before=batch_id)
        rides = pair_stream(kept, SNAPSHOT_ORDER, replays=Replays.NONE, saved=saved)
        rides = stored(rides.select(*SNAPSHOT_RIDE_COLUMNS, "Speed", "has_next"), f"{checkpoint}/current/rides")
        state.write(rides.where("not has_next").drop("has_next"), batch_id)
        return speed_rows(rides.where("has_next"), identity=SNAPSHOT_ORDER, extra=SNAPSHOT_ORDER)

    return [start_sink(distinct_snapshot_stream(snapshots), f"{out}/speed", f"{checkpoint}/stream", trigger, transform=speeds)]
