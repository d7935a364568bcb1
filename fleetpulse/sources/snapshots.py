"""Landed feed responses: one JSON file per poll under ``vehicle_type=<N>/`` folders.

Each file is read whole, in parallel across files, as one snapshot row. The snapshot id is the
file's path below the landing folder (``vehicle_type=1/20260302T050000-00.json``), the vehicle
type comes from the folder name, and the fetch time is the file's modification time, which the
landing process sets to the poll time. As a stream, files are picked up as they land, in
modification-time order, each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

_TEXT_WITH_TYPE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("vehicle_type", T.IntegerType()),
])


def read_landed_snapshots(spark: SparkSession, path: str, streaming: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshots (snapshot_id, vehicle_type, fetched_at, body) from landed response files."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("wholetext", "true").schema(_TEXT_WITH_TYPE)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(path)
    file_path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(file_path, r"(vehicle_type=[^/]+/[^/]+)$", 1).alias("snapshot_id"),
        F.col("vehicle_type"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
