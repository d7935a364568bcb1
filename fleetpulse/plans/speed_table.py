"""One lasting speed table that every run adds to.

Runs are committed whole (see :mod:`fleetpulse.sinks.runs`), with the rides they released, each vehicle's last ride
for the next run, their rejects and all their valid rides. The latter let records that turn up much later be merged in:
only they, and the ride after each of them, are computed and written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.operators import motion
from fleetpulse.operators.encode import broadcast_if_small
from fleetpulse.operators.series import DEFAULT_ROWS_PER_BLOCK
from fleetpulse.operators.shaping import speed_rows
from fleetpulse.plans.messages import decode_once, quarantine_of_decoded, rides_of_decoded, valid_records
from fleetpulse.sinks.runs import Run, RunTables
from fleetpulse.sources.messages import RECORD_ID
from fleetpulse.sources.tables import read_table, spread
from fleetpulse.storage import materialize, run_dir

#: A stored ride; ``at`` is its time in the order of the series, here that of its arrival.
RIDES = ("topic string, partition int, offset bigint, at timestamp, Lines string, Lon double, VehicleNumber string, "
         "Time string, Lat double, Brigade string")
RIDE_COLUMNS = [field.split()[0] for field in RIDES.split(", ")]
SERIES_ORDER = ["at", "partition", "offset", "topic"]
STATE = f"{RIDES}, Speed double"
SPEED = ("Uuid string, Lines double, Lon double, VehicleNumber string, Time timestamp, Lat double, Brigade double, "
         "Speed double, topic string, partition int, offset bigint, at timestamp, change string")
SPEED_COLUMNS = [field.split()[0] for field in SPEED.split(", ")]
ADDED, CHANGED, KEPT = "added", "changed", "kept"


def write_speed(run: Run, released: DataFrame) -> None:
    """Released rides, with ``at`` and ``change``, as rows of the lasting speed table."""
    rows = speed_rows(released, identity=RECORD_ID, write_time=run.written_at, extra=[*RECORD_ID, "at", "change"])
    run.write("speed", rows.select(*SPEED_COLUMNS))


def continued_rides(rides: DataFrame, state: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                    sized_by: DataFrame | None = None) -> DataFrame:
    """Every vehicle's series carried on with new ``rides`` from its last ride in ``state``: the columns of both,
    ``is_new`` (0 for saved rides) and ``has_next``, which a vehicle's last ride lacks (lazy).

    A vehicle's saved ride comes first and keeps its speed; the new ones follow in order, even one whose time is earlier.
    Copies of a new ride count once.
    """
    both = (rides.select(*RIDE_COLUMNS).withColumn("saved_speed", F.lit(None).cast("double")).withColumn("is_new", F.lit(1))
            .unionByName(state.withColumnRenamed("Speed", "saved_speed").withColumn("is_new", F.lit(0))))
    position = F.when(F.col("is_new") == 0, F.lit(-2 ** 62)).otherwise(F.unix_micros("at"))
    paired = motion.pair_rides(motion.taking_part(both), ["is_new", *SERIES_ORDER], position,
                               rows_per_block=rows_per_block, sized_by=sized_by, copies=True)
    speed = F.when(F.col("is_new") == 0, F.col("saved_speed")).otherwise(F.col("Speed")).alias("Speed")
    return paired.select(*RIDE_COLUMNS, speed, "is_new", "has_next")


def landed_rides(decoded: DataFrame) -> DataFrame:
    """The valid rides of a decoded table as they were landed, copies included."""
    return valid_records(decoded).withColumnRenamed("arrival_ts", "at").select(*RIDE_COLUMNS)


def add_rides(run: Run, rides: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Carry every vehicle's series on with new ``rides``: write those that now have a next one to the speed table, and
    each vehicle's last ride as the state for the next run. Returns the new rides, each once."""
    state = run.tables.read_last("vehicle_state", STATE)
    paired = materialize(continued_rides(rides, state, rows_per_block, sized_by=rides), "continued_rides")
    write_speed(run, paired.where("has_next").withColumn("change", F.lit(ADDED)))
    run.write("vehicle_state", paired.where("not has_next").select(*RIDE_COLUMNS, "Speed"))
    return paired.where("is_new = 1").select(*RIDE_COLUMNS)


def _decoded_rides(run: Run, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid rides of the records, as they were landed and each once (lazy), when their rejects are written."""
    decoded = decode_once(messages)
    run.write("rejects", quarantine_of_decoded(decoded))
    return landed_rides(decoded), rides_of_decoded(decoded).withColumnRenamed("arrival_ts", "at").select(*RIDE_COLUMNS)


def load_messages(tables: RunTables, messages: DataFrame, load: str) -> None:
    """Add the next records of the topics, all of them newer than those loaded before. A ``load`` that has been
    committed before changes nothing."""
    run = tables.start(load)
    if run is None:
        return
    decoded = decode_once(messages)
    run.write("rejects", quarantine_of_decoded(decoded))
    run.write("rides", add_rides(run, landed_rides(decoded)))
    run.commit()


def merge_messages(tables: RunTables, messages: DataFrame, load: str) -> None:
    """Add recovered records of any time, so that the table equals one that had them from the start.

    Of the stored rides, only those between a vehicle's first and last recovered ride and one on either side are
    paired again. Written are the recovered rides, the ride after each of them, and a vehicle's former last ride if it
    is followed now. Records that the table has already are left out, and a repeated ``load`` changes nothing.
    """
    run = tables.start(load)
    if run is None:
        return
    stored, state = tables.read("rides", RIDES).select(*RIDE_COLUMNS), tables.read_last("vehicle_state", STATE)
    place = F.struct(*SERIES_ORDER)
    landed, found = _decoded_rides(run, messages)
    spans = landed.groupBy("VehicleNumber").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    near = stored.join(broadcast_if_small(materialize(spans, "recovered_spans")), "VehicleNumber")
    whole = F.struct(*RIDE_COLUMNS)
    within = place.between(F.col("first"), F.col("last"))
    # Both neighbours are found by aggregation, so of the rest of a long history no ride is shuffled.
    sides = near.where(~within).groupBy("VehicleNumber").agg(
        F.max_by(whole, F.when(place < F.col("first"), place)).alias("before"),
        F.min_by(whole, F.when(place > F.col("last"), place)).alias("after"))
    sides = sides.select(F.explode(F.array("before", "after")).alias("ride")).where("ride is not null").select("ride.*")
    around = materialize(near.where(within).select(*RIDE_COLUMNS).unionByName(sides), "rides_around")
    recovered = run.write("rides", found.join(around.select(*RECORD_ID), RECORD_ID, "left_anti").select(*RIDE_COLUMNS))

    held = state.select(*RECORD_ID, F.lit(True).alias("held"), F.col("Speed").alias("saved_speed"))
    series = recovered.withColumn("recovered", F.lit(True)).unionByName(around.withColumn("recovered", F.lit(False)))
    both = series.join(broadcast_if_small(held), RECORD_ID, "left").fillna(False, ["held"])
    paired = motion.pair_rides(motion.taking_part(both), SERIES_ORDER, F.unix_micros("at"), carry=["recovered"], sized_by=series)
    paired = materialize(paired.select(*RIDE_COLUMNS, "Speed", "saved_speed", "held", "recovered", "prev_recovered", "has_next"),
                         "merged_rides")
    # A former last ride keeps its speed unless a recovered one comes before it.
    known = F.col("held") & ~F.coalesce("prev_recovered", F.lit(False))
    paired = paired.withColumn("Speed", F.when(known, F.col("saved_speed")).otherwise(F.col("Speed")))
    # A stored ride that was not held back had a next one, whether or not it is among these.
    open_end = ~F.col("has_next") & (F.col("recovered") | F.col("held"))
    change = F.when(F.col("recovered") | F.col("held"), ADDED).when(F.col("prev_recovered"), CHANGED)
    write_speed(run, paired.where(~open_end).withColumn("change", change).where("change is not null"))
    ends = materialize(paired.where(open_end).select(*RIDE_COLUMNS, "Speed"), "series_ends")
    run.write("vehicle_state", ends.unionByName(state.join(ends, "VehicleNumber", "left_anti").select(*ends.columns)))
    run.commit()


def read_speed_table(tables: RunTables) -> DataFrame:
    """The table as of the last run: all rows but those that a later merge has computed anew. With them come the
    ``load`` that wrote them, its ``number`` and ``change``."""
    rows = tables.read("speed", SPEED)
    newer = rows.where(F.col("change") == CHANGED).select(*RECORD_ID, F.col("number").alias("newer"))
    replaced = [rows[c] == newer[c] for c in RECORD_ID] + [rows["number"] < newer["newer"]]
    return rows.join(newer, replaced, "left_anti")


OUTPUT = ["Uuid", "Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade", "Speed", *RECORD_ID]


def speed_table_hourly_loads(spark: SparkSession, base: str) -> DataFrame:
    """Load the topics hour by hour of arrival into one speed table. Each hour is loaded twice, as a scheduler does that
    has lost an answer; the second time finds the first one's commit. ``load_hour`` is the hour that released a row."""
    messages = read_table(spark, base, "messages")
    # Files of the topics may span many hours. Sorted out by hour once, no load reads the records of another.
    by_hour = materialize(messages.withColumn("hour", F.floor(F.unix_seconds("arrival_ts") / 3600)), "messages_by_hour", ["hour"])
    tables = RunTables(spark, run_dir(spark, "speed_table_hourly_loads"))
    for hour in sorted(row[0] for row in by_hour.select("hour").distinct().collect()):
        records, start = by_hour.where(F.col("hour") == hour).drop("hour"), hour * 3600
        load = dt.datetime.fromtimestamp(start, dt.UTC).isoformat()
        for _ in range(2):
            load_messages(tables, spread(records), load)
    return read_speed_table(tables).select(*OUTPUT, F.to_timestamp("load").alias("load_hour"))


def speed_table_backfill(spark: SparkSession, base: str, partitions: int = 4, lost: int = 3) -> DataFrame:
    """Build the speed table without every fourth topic partition, then merge in what these held. ``change`` tells
    which rows the merge has ``added`` or ``changed``, and which it ``kept``."""
    messages = read_table(spark, base, "messages")
    tables = RunTables(spark, run_dir(spark, "speed_table_backfill"))
    missing = F.col("partition") % partitions == lost
    load_messages(tables, spread(messages.where(~missing)), "first")
    for _ in range(2):
        merge_messages(tables, spread(messages.where(missing)), "recovered")
    return read_speed_table(tables).select(*OUTPUT, F.when(F.col("number") == 0, KEPT).otherwise(F.col("change")).alias("change"))
