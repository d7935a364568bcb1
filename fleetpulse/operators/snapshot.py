"""Whole-fleet snapshots: one landed feed response per row, split into per-vehicle pings.

A usable snapshot body is one JSON object whose ``result`` is an array. Each element is bound
like a message; a bad element is rejected alone and the rest of its snapshot is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetpulse.operators.decode import REJECTED, VALID, bind_ping, with_json_object, without_repeated_names
from fleetpulse.schemas import VEHICLE_TYPES

NO_RESULT = "no_result"
# Status of the placeholder row of a snapshot whose result array is empty.
EMPTY = "empty"


def select_vehicle_type(snapshots: DataFrame, vehicle_type: int) -> DataFrame:
    """Snapshots of one feed: bus (1) or tram (2). Any other type is refused before any work."""
    if vehicle_type not in VEHICLE_TYPES:
        raise ValueError(f"vehicle type must be one of {VEHICLE_TYPES}, got {vehicle_type!r}")
    return snapshots.filter(F.col("vehicle_type") == F.lit(vehicle_type))


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id; a file landed twice counts once."""
    return snapshots.dropDuplicates(["snapshot_id"])


def _with_result_array(snapshots: DataFrame) -> DataFrame:
    """Add ``_result``: the body's ``result`` as an array of VARIANT elements, NULL when the body
    is not one JSON object whose result is an array. When an element repeats a field name, the elements
    are parsed one by one."""
    parsed = with_json_object(snapshots, "body", "_body")
    result = F.try_variant_get(F.col("_body"), "$.result", "variant")
    is_array = F.coalesce(F.schema_of_variant(result).startswith("ARRAY<"), F.lit(False))
    texts = F.from_json("body", "result array<string>")["result"]
    one_by_one = F.transform(texts, lambda e: F.coalesce(
        F.try_parse_json(e), F.when(e.startswith("{"), without_repeated_names(e))))
    return (parsed.withColumn("_result", F.when(is_array, F.try_variant_get(F.col("_body"), "$.result", "array<variant>"))
                              .when(F.col("_body").isNotNull() & result.isNull(), one_by_one))
            .drop("_body"))


def scan_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: whether its body holds a ping list, and the list's length."""
    with_result = _with_result_array(distinct_snapshots(snapshots))
    has_result = F.col("_result").isNotNull()
    return with_result.select("snapshot_id", "vehicle_type", "fetched_at", has_result.alias("has_result"),
                              F.when(has_result, F.size("_result")).alias("elements"))


def snapshot_elements(snapshots: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every element of every usable snapshot, bound like a message, in one pass over the bodies.

    Columns: snapshot_id, vehicle_type, fetched_at, elements (the result array's length, NULL
    without one), pos, status, reason and the ride fields. A snapshot without a result array
    yields one rejected row with ``pos`` NULL and reason ``no_result``; an empty result array
    yields one row with status ``empty``, so the snapshot is still counted. ``dedupe=False`` skips
    removing repeated landings, for a caller that has removed them.
    """
    distinct = distinct_snapshots(snapshots) if dedupe else snapshots
    with_result = _with_result_array(distinct).select(
        "snapshot_id", "vehicle_type", "fetched_at", "_result",
        F.col("_result").isNull().alias("_no_result"),
        F.when(F.col("_result").isNotNull(), F.size("_result")).alias("elements"))
    placeholder = F.col("_no_result") | (F.col("elements") == 0)
    # A body without elements explodes to a single placeholder element.
    items = F.when(placeholder, F.array(F.lit(None).cast("variant"))).otherwise(F.col("_result"))
    exploded = with_result.select("snapshot_id", "vehicle_type", "fetched_at", "elements", "_no_result",
                                  F.posexplode(items).alias("_pos", "_elem"))
    elem = F.col("_elem")
    is_object = F.coalesce(F.schema_of_variant(elem).startswith("OBJECT<"), F.lit(False))
    prepared = (exploded.withColumn("_e", F.when(is_object, elem))
                .withColumn("pos", F.when(~F.col("_no_result") & (F.col("elements") > 0), F.col("_pos")).cast("int"))
                .drop("_elem", "_pos"))
    bound = bind_ping(prepared, "_e")
    empty = ~F.col("_no_result") & (F.col("elements") == 0)
    return (bound
            .withColumn("reason", F.when(F.col("_no_result"), F.lit(NO_RESULT))
                        .when(empty, F.lit(None).cast("string")).otherwise(F.col("reason")))
            .withColumn("status", F.when(empty, F.lit(EMPTY)).otherwise(F.col("status")))
            .drop("_no_result")
            .select("snapshot_id", "vehicle_type", "fetched_at", "elements", "pos", "status", "reason",
                    "Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade", "Speed"))


def kept_elements(elements: DataFrame) -> DataFrame:
    """Kept pings of :func:`snapshot_elements`: snapshot id, type, fetch time, pos and the six fields."""
    return (elements.filter(F.col("status") == VALID)
            .select("snapshot_id", "vehicle_type", "fetched_at", "pos", "Lines", "Lon",
                    "VehicleNumber", "Time", "Lat", "Brigade"))


def rejected_elements(elements: DataFrame) -> DataFrame:
    """Bad snapshots (``pos`` NULL) and bad elements, with snapshot_id, pos and reason."""
    return (elements.filter(F.col("status") == REJECTED)
            .select("snapshot_id", "vehicle_type", "fetched_at", "pos", "reason"))


def fleet_counts(elements: DataFrame) -> DataFrame:
    """Per snapshot with a result array (empty ones included): elements, kept, rejected and
    distinct vehicles among kept."""
    usable = elements.filter(F.col("elements").isNotNull())
    kept = F.col("status") == VALID
    return (usable.groupBy("snapshot_id", "vehicle_type", "fetched_at")
            .agg(F.max("elements").cast("int").alias("elements"),
                 F.count(F.when(kept, F.lit(1))).cast("int").alias("kept"),
                 F.count_distinct(F.when(kept, F.col("VehicleNumber"))).cast("int").alias("vehicles"))
            .select("snapshot_id", "vehicle_type", "fetched_at", "elements", "kept",
                    (F.col("elements") - F.col("kept")).alias("rejected"), "vehicles"))
