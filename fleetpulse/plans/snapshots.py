"""Queries over landed whole-fleet snapshots (the ``snapshots`` table).

Snapshots are the ingest side: each landed feed response is split into one message per vehicle,
or fed straight into the speed job. A vehicle's series over snapshots is ordered by
(snapshot_id, pos); snapshot names sort by poll time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.operators import lines, motion
from fleetpulse.operators.encode import keyed_messages
from fleetpulse.operators.ranking import with_global_rank
from fleetpulse.operators.shaping import speed_rows
from fleetpulse.operators.snapshot import (
    fleet_counts,
    kept_elements,
    rejected_elements,
    scan_snapshots,
    snapshot_elements,
)
from fleetpulse.operators.snapshot import select_vehicle_type as select_type
from fleetpulse.schemas import VEHICLE_TYPES
from fleetpulse.sinks.tables import read_batches, replace_partitions, write_batch
from fleetpulse.sources.tables import read_table, spread
from fleetpulse.storage import materialize, run_dir

MESSAGE_COLUMNS = ["snapshot_id", "pos", "topic", "key", "value"]
SNAPSHOT_ORDER = ["snapshot_id", "pos"]


def _snapshots(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "snapshots"))


def snapshot_scan(spark: SparkSession, base: str) -> DataFrame:
    """One row per snapshot: whether its body holds a ping list, and its length."""
    return scan_snapshots(_snapshots(spark, base))


def select_vehicle_type(spark: SparkSession, base: str, vehicle_type: int = 2) -> DataFrame:
    """The tram feed (type 2) as landed, copies kept; other types are refused."""
    return select_type(_snapshots(spark, base), vehicle_type)


def explode_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One typed ping per kept element of every usable snapshot; bad snapshots and elements are written to a table with
    their reason."""
    elements = materialize(snapshot_elements(_snapshots(spark, base)), "snapshot_elements")
    write_batch(rejected_elements(elements), f"{run_dir(spark, 'explode_snapshot')}/rejects", "all")
    return kept_elements(elements)


def snapshot_fleet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per usable snapshot: elements, kept, rejected and distinct vehicles."""
    return fleet_counts(snapshot_elements(_snapshots(spark, base)))


def line_spacing(spark: SparkSession, base: str) -> DataFrame:
    """For every vehicle in service in a snapshot, the nearest other vehicle on its line."""
    return lines.line_spacing(lines.in_service(kept_elements(snapshot_elements(_snapshots(spark, base)))))


def peak_vehicles_by_line(spark: SparkSession, base: str) -> DataFrame:
    """How many vehicles each line needs at its busiest minute, and when."""
    return lines.peak_vehicles(lines.in_service(kept_elements(snapshot_elements(_snapshots(spark, base)))))


def ingest_messages(snapshots: DataFrame, kinds: DataFrame, vehicle_types=VEHICLE_TYPES) -> tuple[DataFrame, DataFrame]:
    """(messages, quarantine) for the chosen vehicle types: one keyed JSON message per kept
    element on its type's topic, and the bad snapshots and elements."""
    chosen = snapshots.filter(F.col("vehicle_type").isin(list(vehicle_types)))
    elements = snapshot_elements(chosen)
    messages = keyed_messages(kept_elements(elements), kinds).select(*MESSAGE_COLUMNS)
    return messages, rejected_elements(elements)


def publish_messages(messages: DataFrame, path: str) -> None:
    """Write messages into one folder per topic, replacing the folders a rerun rewrites.

    Rows are range-partitioned by (key, snapshot_id, pos) and sorted inside each file, so each
    file holds a vehicle's messages in publication order and a busy vehicle spreads over
    several files instead of one task. Sorting by topic first meets the writer's own ordering
    by the partition column, so it adds no sort that could reorder a vehicle's messages.
    """
    ordered = messages.repartitionByRange("key", *SNAPSHOT_ORDER).sortWithinPartitions("topic", "key", *SNAPSHOT_ORDER)
    replace_partitions(ordered, path, ["topic"])


def ingest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Landed snapshots of buses and trams to per-vehicle messages on each type's topic folder,
    with bad snapshots and elements quarantined; returns the published messages."""
    messages, quarantine = ingest_messages(_snapshots(spark, base), read_table(spark, base, "vehicle_kinds"))
    out = run_dir(spark, "ingest_snapshots")
    write_batch(quarantine, f"{out}/quarantine", "all")
    publish_messages(messages, f"{out}/topics")
    return spark.read.schema(messages.schema).parquet(f"{out}/topics").select(*MESSAGE_COLUMNS)


def snapshot_rides(snapshots: DataFrame, rows_per_block: int | None = None,
                   elements: DataFrame | None = None) -> DataFrame:
    """Kept snapshot pings paired per vehicle in (snapshot_id, pos) order.

    The position used to split busy vehicles is each snapshot's rank in name order among
    snapshots with kept pings, computed without a single-task sort over all snapshots.
    ``elements`` may pass the snapshots' elements already decoded.
    """
    decoded = elements if elements is not None else snapshot_elements(snapshots)
    kept = kept_elements(decoded)
    ranks = with_global_rank(kept.select("snapshot_id").distinct(), ["snapshot_id"], "_snap_rank")
    ranked = kept.join(ranks, "snapshot_id")
    kwargs = {} if rows_per_block is None else {"rows_per_block": rows_per_block}
    return motion.pair_rides(motion.taking_part(ranked), SNAPSHOT_ORDER, F.col("_snap_rank"),
                             carry=SNAPSHOT_ORDER, **kwargs)


def snapshot_speed_rows(snapshots: DataFrame) -> DataFrame:
    """Speed-table rows from snapshots, each with its snapshot_id and pos (lazy)."""
    emitted = snapshot_rides(snapshots).filter(F.col("has_next"))
    return speed_rows(emitted, identity=SNAPSHOT_ORDER, extra=SNAPSHOT_ORDER)


def snapshot_speed_table(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots straight to the speed table: quarantine bad input, append the rows as one batch,
    and return the table."""
    snapshots = _snapshots(spark, base)
    elements = materialize(snapshot_elements(snapshots), "snapshot_elements")
    out = run_dir(spark, "snapshot_speed_table")
    write_batch(rejected_elements(elements), f"{out}/quarantine", "all")
    emitted = snapshot_rides(snapshots, elements=elements).filter(F.col("has_next"))
    write_batch(speed_rows(emitted, identity=SNAPSHOT_ORDER, extra=SNAPSHOT_ORDER), f"{out}/speed", "all")
    return read_batches(spark, f"{out}/speed")
