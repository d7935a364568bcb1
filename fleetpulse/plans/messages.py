"""Queries over the landed position topics (the ``messages`` table).

Records are deduplicated by (topic, partition, offset). Decoding runs before deduplication so
that only narrow decoded rows are shuffled, never the raw multi-kilobyte values; copies decode
identically, so the order does not change any result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetpulse.functions.fixtime import fix_millis, parse_fix_time
from fleetpulse.functions.ids import row_id
from fleetpulse.operators import motion, reports
from fleetpulse.operators.decode import (
    REJECTED,
    SKIPPED,
    VALID,
    classify_values,
    parse_flags,
    rejects,
    valid_rides,
    with_members,
)
from fleetpulse.operators.encode import broadcast_if_small
from fleetpulse.operators.ranking import with_order_id
from fleetpulse.operators.shaping import position_rows, speed_rows
from fleetpulse.schemas import MESSAGES, PINGS, VEHICLE_STATE
from fleetpulse.sinks.tables import read_batches, replace_table, write_batch
from fleetpulse.sources.messages import (
    ARRIVAL_ORDER,
    RECORD_ID,
    arrival_position,
    distinct_records,
    drop_landing_copies,
    with_arrival_rank,
)
from fleetpulse.sources.messages import drop_empty as drop_empty_rows
from fleetpulse.sources.tables import read_table, spread
from fleetpulse.storage import materialize, run_dir

RIDE_FIELDS = ["Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade", "Speed"]


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "messages"))


def _decoded(messages: DataFrame) -> DataFrame:
    """Every record decoded and classified, values dropped (not yet deduplicated)."""
    return classify_values(messages.select(*RECORD_ID, "arrival_ts", "value")).withColumn(
        "value", F.lit(None).cast("string"))


def decoded_records(messages: DataFrame) -> DataFrame:
    """One classified row per distinct record: status, reason and the ride fields."""
    return _decoded(messages).dropDuplicates(RECORD_ID)


def extract_rides_of(messages: DataFrame) -> DataFrame:
    """Valid rides, one per distinct record."""
    return _distinct_rides(_decoded(messages))


def _distinct_rides(decoded: DataFrame) -> DataFrame:
    return (valid_rides(decoded.filter(F.col("status") == VALID)).drop("value")
            .dropDuplicates(RECORD_ID)
            .select(*RECORD_ID, "arrival_ts", *RIDE_FIELDS))


def quarantine_of_decoded(decoded: DataFrame) -> DataFrame:
    """Rejected records of a :func:`decode_once` table, one per distinct record."""
    return (decoded.filter(F.col("status") == REJECTED).dropDuplicates(RECORD_ID)
            .select(*RECORD_ID, "value", "reason"))


def quarantine_of(messages: DataFrame) -> DataFrame:
    """Rejected records with the first reason that applies, one per distinct record."""
    rejected = rejects(classify_values(messages.select(*RECORD_ID, "value")))
    return rejected.dropDuplicates(RECORD_ID).select(*RECORD_ID, "value", "reason")


def narrow_records(messages: DataFrame) -> DataFrame:
    """Every record with its status, reason and ride fields, and the raw text only of rejected records (lazy)."""
    decoded = classify_values(messages.select(*RECORD_ID, "arrival_ts", "value"))
    return decoded.withColumn("value", F.when(F.col("status") == REJECTED, F.col("value")))


def decode_once(messages: DataFrame) -> DataFrame:
    """The :func:`narrow_records` as a table kept in the shared checkpoint folder. Jobs that write several
    outputs read this instead of parsing the JSON again for each one."""
    return materialize(narrow_records(messages), "decoded_messages")


def valid_records(decoded: DataFrame) -> DataFrame:
    """Valid records of a decoded table as they were landed, copies included."""
    return decoded.filter(F.col("status") == VALID)


def rides_of_decoded(decoded: DataFrame) -> DataFrame:
    """Valid rides of classified records, each record once, with their fix time in ms.

    Landing copies are removed with an aggregation on the record id, which Spark runs partly
    before the shuffle: however many copies a record has, each task sends it on once.
    """
    valid = valid_records(decoded).drop("status", "reason", "value")
    return motion.taking_part(valid.dropDuplicates(RECORD_ID))


def message_rides(messages: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Valid rides paired per vehicle in arrival order.

    The records are decoded once into a narrow table in the shared folder; finding busy vehicles
    and pairing both read that table (only the columns they need), never the raw values again.
    """
    return decoded_rides(decode_once(messages), rows_per_block)


def decoded_rides(decoded: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Like :func:`message_rides`, over a table already decoded by :func:`decode_once`."""
    kwargs = {} if rows_per_block is None else {"rows_per_block": rows_per_block}
    return motion.pair_rides(rides_of_decoded(decoded), ARRIVAL_ORDER, arrival_position(),
                             carry=RECORD_ID, sized_by=valid_records(decoded), **kwargs)


# --- queries -------------------------------------------------------------------------------

def message_source(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct record as stored, with its 1-based rank in arrival order.

    The rank is computed over narrow (record id, arrival time) rows only and joined back on the
    record id, the key the deduplicated records are already partitioned by, so the values are
    shuffled once and never checkpointed.
    """
    messages = read_table(spark, base, "messages")
    ranks = with_arrival_rank(distinct_records(messages.select(*RECORD_ID, "arrival_ts")))
    records = distinct_records(messages)
    return records.join(ranks.select(*RECORD_ID, "arrival_rank"), RECORD_ID).select(
        *RECORD_ID, "key", "value", "arrival_ts", "arrival_rank")


def drop_empty(spark: SparkSession, base: str) -> DataFrame:
    """Every row whose value has at least one character (copies kept)."""
    return drop_empty_rows(_messages(spark, base))


def parse_messages(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct non-blank record: whether the value is one well-formed JSON object.

    Values are parsed where they are read and only the narrow flags are deduplicated; copies of
    a record carry the same text, so they get the same flag."""
    return distinct_records(parse_flags(_messages(spark, base).select(*RECORD_ID, "value")))


def extract_rides(spark: SparkSession, base: str) -> DataFrame:
    """Valid records bound to typed rides; the rejected ones are written to a table with their reason."""
    decoded = decode_once(_messages(spark, base))
    write_batch(quarantine_of_decoded(decoded), f"{run_dir(spark, 'extract_rides')}/rejects", "all")
    return _distinct_rides(decoded)


def message_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records with the reason; written to a quarantine table and returned."""
    out = run_dir(spark, "message_quarantine")
    write_batch(quarantine_of(_messages(spark, base)), out, "all")
    return read_batches(spark, out)


def dedupe_messages(spark: SparkSession, base: str) -> DataFrame:
    """The message table without landing replays; the cleaned table is written and returned."""
    out = run_dir(spark, "dedupe_messages")
    replace_table(drop_landing_copies(read_table(spark, base, "messages")), out)
    return spark.read.schema(MESSAGES).parquet(out)


def message_topic_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: rows, distinct records, landing copies and the skipped/rejected/valid split."""
    messages = _messages(spark, base)
    rows = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    status = F.col("status")
    per_record = (decoded_records(messages).groupBy("topic")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.count(F.when(status == SKIPPED, F.lit(1))).alias("skipped"),
                       F.count(F.when(status == REJECTED, F.lit(1))).alias("rejected"),
                       F.count(F.when(status == VALID, F.lit(1))).alias("valid"),
                       F.count_distinct(F.when(status == VALID, F.col("VehicleNumber"))).alias("vehicles")))
    return (rows.join(per_record, "topic")
            .select("topic", "rows", "records", (F.col("rows") - F.col("records")).alias("landed_twice"),
                    "skipped", "rejected", "valid", "vehicles"))


def message_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per topic, field name and JSON type: how many records have it, of how many objects, and from when to when.

    Every field that was ever sent has its rows, whether the speed job knows it or not. Records with the
    same names and types in the same order are of one format, and there are few of these. So a record is told from its copies
    by three numbers, its format among them, and no list of fields is sorted or shuffled for every record."""
    messages = with_members(_messages(spark, base).select(*RECORD_ID, "arrival_ts", "value"), "value", "members").drop("value")
    read = materialize(messages, "message_members").where("members is not null")
    numbered = read.select("topic", "members").distinct().withColumn("format", F.monotonically_increasing_id())
    formats = materialize(numbered, "message_formats")
    per_format = read.join(broadcast_if_small(formats), ["topic", "members"]).groupBy("format").agg(
        F.count_distinct("partition", "offset").alias("records"), F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
    # A member without a name stands for the object itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    members = per_format.join(formats, "format").select("topic", "records", "first", "last", F.inline(F.concat("members", itself)))
    counts = members.groupBy("topic", "field", "json_type").agg(
        F.sum("records").alias("records"), F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
    objects = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("topic"))
    return counts.withColumn("objects", objects).where("field is not null").select(
        "topic", "field", "json_type", "records", "objects", "first_arrival", "last_arrival")


def resent_values(spark: SparkSession, base: str) -> DataFrame:
    """Value texts sent as two or more distinct records."""
    from fleetpulse.operators.decode import is_skipped
    records = read_table(spark, base, "messages").select(*RECORD_ID, "value", "arrival_ts")
    return reports.resent_values(records.filter(~is_skipped(F.col("value"))))


def out_of_order_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: records that arrived earlier than an earlier offset did."""
    records = distinct_records(_messages(spark, base).select(*RECORD_ID, "arrival_ts"))
    return reports.out_of_order_arrivals(records)


def busiest_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Top ten vehicles by valid rides."""
    return reports.busiest_vehicles(extract_rides_of(_messages(spark, base)))


def distinct_vehicles_per_hour_approx(spark: SparkSession, base: str) -> DataFrame:
    """Valid rides and approximate distinct vehicles per UTC hour of arrival."""
    return reports.distinct_vehicles_per_hour(extract_rides_of(_messages(spark, base)))


def latest_positions_from_messages(spark: SparkSession, base: str) -> DataFrame:
    """Current fleet map: each vehicle's last valid ride and its speed.

    Only each vehicle's last two rides matter, so they are found by aggregations combined before
    the shuffle instead of sorting every ride into its series. Landing copies of a record are
    identical and share its arrival order, so they need no deduplication shuffle here."""
    return _last_positions(_messages(spark, base))


def _rides_of(decoded: DataFrame) -> DataFrame:
    """Valid rides of classified records with their fix time in ms, landing copies included."""
    return motion.taking_part(decoded.filter(F.col("status") == VALID).drop("status", "reason", "value"))


def _last_positions(messages: DataFrame) -> DataFrame:
    return motion.last_rides(_rides_of(decode_once(messages)), ARRIVAL_ORDER,
                             ["VehicleNumber", *RECORD_ID, "arrival_ts", "Lines", "Brigade", "Lon", "Lat", "Time"])


def fleet_positions_as_of(spark: SparkSession, base: str,
                          as_of: dt.datetime = dt.datetime(2026, 3, 2, 7, tzinfo=dt.UTC)) -> DataFrame:
    """The fleet map at a past moment: each vehicle's last valid ride that had arrived by ``as_of`` (an aware
    date-time), and its speed. The time limit reaches the scan, so later files aren't read."""
    instant = F.timestamp_micros(F.lit(round(as_of.timestamp() * 1_000_000)))
    return _last_positions(spread(read_table(spark, base, "messages").where(F.col("arrival_ts") <= instant)))


def congestion_map(spark: SparkSession, base: str) -> DataFrame:
    """Mean speed of the traffic per UTC hour and map cell of 0.005 degrees."""
    return reports.congestion_map(message_rides(_messages(spark, base)))


def speed_rows_from_messages(messages: DataFrame) -> DataFrame:
    """The speed table's rows for the topics, each ride carrying its record id (lazy)."""
    emitted = message_rides(messages).filter(F.col("has_next"))
    return speed_rows(emitted, identity=RECORD_ID, extra=RECORD_ID)


def speed_table_from_messages(spark: SparkSession, base: str) -> DataFrame:
    """The speed job over the topics: write rejects (with reasons) and append the speed rows as
    one batch (a rerun replaces it), then return the speed table."""
    decoded = decode_once(_messages(spark, base))
    out = run_dir(spark, "speed_table_from_messages")
    write_batch(quarantine_of_decoded(decoded), f"{out}/rejects", "all")
    emitted = decoded_rides(decoded).filter(F.col("has_next"))
    write_batch(speed_rows(emitted, identity=RECORD_ID, extra=RECORD_ID), f"{out}/speed", "all")
    return read_batches(spark, f"{out}/speed")


RESUMED_STATE_COLUMNS = [f.name for f in VEHICLE_STATE.fields] + RECORD_ID


def resumed_rides(decoded: DataFrame, state: DataFrame, kinds: DataFrame,
                  rows_per_block: int | None = None) -> DataFrame:
    """Valid rides of a :func:`decode_once` table continuing each vehicle's series from its saved
    last ride (lazy).

    Each saved row becomes ride 0 of its vehicle: the first new ride is measured from it instead
    of getting 1.234, and the saved row, once its vehicle has a new ride, is released with its
    saved ``Speed``. Records up to the saved ride in arrival order (time, partition, offset, topic)
    are already counted in that state and are left out; later ones of the same millisecond count.
    ``saved`` marks saved rows. New rides get their ``vehicle_type`` from ``kinds`` by topic and a
    NULL ``seq``; saved rows keep theirs, and keep their record id when the state was written by this
    job (NULL otherwise).
    """
    kwargs = {} if rows_per_block is None else {"rows_per_block": rows_per_block}
    old = state
    for name, kind in (("topic", "string"), ("partition", "int"), ("offset", "long")):
        if name not in old.columns:
            old = old.withColumn(name, F.lit(None).cast(kind))
    place = F.struct(*ARRIVAL_ORDER)
    saved_at = old.select("VehicleNumber", place.alias("_saved_at"))
    types = kinds.select("topic", "vehicle_type").dropDuplicates(["topic"])
    new = (rides_of_decoded(decoded).drop("Speed")
           .join(broadcast_if_small(saved_at), "VehicleNumber", "left")
           .filter(F.col("_saved_at").isNull() | (place > F.col("_saved_at")))
           .join(broadcast_if_small(types), "topic", "left")
           .withColumn("seq", F.lit(None).cast("long"))
           .withColumn("saved", F.lit(False))
           .withColumn("saved_speed", F.lit(None).cast("double")))
    old = (old.withColumn("fix_ms", fix_millis(parse_fix_time(F.col("Time"))))
           .withColumn("saved", F.lit(True))
           .withColumn("saved_speed", F.col("Speed")))
    cols = [*RECORD_ID, "arrival_ts", "seq", "vehicle_type", "Lines", "Lon", "VehicleNumber", "Time",
            "Lat", "Brigade", "fix_ms", "saved", "saved_speed"]
    both = new.select(*cols).unionByName(old.select(*cols))
    paired = motion.pair_rides(both, ARRIVAL_ORDER, arrival_position(), carry=RECORD_ID,
                               sized_by=valid_records(decoded), **kwargs)
    return paired.withColumn("Speed", F.when(F.col("saved"), F.col("saved_speed")).otherwise(F.col("Speed")))


def resumed_speed_rows(rides: DataFrame) -> DataFrame:
    """Speed-table rows of released :func:`resumed_rides`, with the record id.

    A ride from the topics keeps the id the speed job gives its record; a saved row without a
    record id (a state saved from stored pings) takes its id from its vehicle and ``seq``.
    """
    rows = speed_rows(rides, identity=RECORD_ID, extra=[*RECORD_ID, "seq"])
    from_pings = F.col("topic").isNull()
    return (rows.withColumn("Uuid", F.when(from_pings, row_id(F.col("VehicleNumber"), F.col("seq")))
                            .otherwise(F.col("Uuid")))
            .drop("seq"))


def resume_speed_job(decoded: DataFrame, state: DataFrame, kinds: DataFrame, out: str,
                     batch_id: str | int = "all", rows_per_block: int | None = None) -> None:
    """One run of the speed job continued from ``state``: appends the released speed rows as
    batch ``batch_id`` of ``{out}/speed`` and writes the advanced state to ``{out}/vehicle_state``
    (every vehicle's last ride, saved rows of vehicles without new rides kept), ready to be the
    next run's state.

    The pairing runs once; both outputs read its stored result.
    """
    rides = resumed_rides(decoded, state, kinds, rows_per_block).select(*RESUMED_STATE_COLUMNS, "has_next")
    rides = materialize(rides, "resumed_rides")
    write_batch(resumed_speed_rows(rides.filter(F.col("has_next"))), f"{out}/speed", batch_id)
    replace_table(rides.filter(~F.col("has_next")).select(*RESUMED_STATE_COLUMNS), f"{out}/vehicle_state")


def speed_table_resumed_from_messages(spark: SparkSession, base: str) -> DataFrame:
    """The speed job over the topics after a restart without a stream checkpoint: every vehicle
    carries on from its row in the saved state table instead of starting afresh. Writes the
    rejects, the speed rows and the new state table; returns the speed table with record ids."""
    decoded = decode_once(_messages(spark, base))
    out = run_dir(spark, "speed_table_resumed_from_messages")
    write_batch(quarantine_of_decoded(decoded), f"{out}/rejects", "all")
    resume_speed_job(decoded, read_table(spark, base, "vehicle_state"),
                     read_table(spark, base, "vehicle_kinds"), out)
    return read_batches(spark, f"{out}/speed")


def position_archive_rows(messages: DataFrame) -> DataFrame:
    """Every valid raw ping with its record id, shaped for the position table (lazy)."""
    return position_rows(extract_rides_of(messages), identity=RECORD_ID, extra=RECORD_ID)


def position_archive(spark: SparkSession, base: str) -> DataFrame:
    """Append every valid raw ping to the position table (rerun replaces the batch)."""
    out = run_dir(spark, "position_archive")
    write_batch(position_archive_rows(_messages(spark, base)), out, "all")
    return read_batches(spark, out)


def decode_to_pings(messages: DataFrame, kinds: DataFrame) -> DataFrame:
    """Valid records as stored pings with ``seq`` in arrival order and the topic's vehicle type."""
    rides = extract_rides_of(messages)
    types = kinds.select("topic", "vehicle_type").dropDuplicates(["topic"])
    typed = rides.join(broadcast_if_small(types), "topic", "left")
    ordered = with_order_id(typed, ARRIVAL_ORDER, "seq")
    return ordered.select(*RECORD_ID, "seq", "vehicle_type", "Lines", "Lon", "VehicleNumber",
                          "Time", "Lat", "Brigade", "arrival_ts")


def decode_messages_to_pings(spark: SparkSession, base: str) -> DataFrame:
    """Decode the topics into a stored ping table (and a rejects table); return the pings."""
    messages = _messages(spark, base)
    out = run_dir(spark, "decode_messages_to_pings")
    write_batch(quarantine_of(messages), f"{out}/rejects", "all")
    replace_table(decode_to_pings(messages, read_table(spark, base, "vehicle_kinds")), f"{out}/pings")
    schema = ", ".join(["topic string", "partition int", "offset bigint"]
                       + [f"{f.name} {f.dataType.simpleString()}" for f in PINGS.fields])
    return spark.read.schema(schema).parquet(f"{out}/pings")
