"""A table that a stream writes anew with every micro-batch, of which only the last few versions are kept.

Versions take turns in a fixed number of places. A one-row pointer beside each place names the version in it and is
written after the data, so that a version which was cut short is never read. Finding the current version takes one
look at the pointers, however long the stream has been running, and old versions make room for new ones by themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

#: Versions that are kept. Readers have time until so many further ones have been written, less one.
PLACES = 6


class VersionedTable:
    """The table under ``path``. Versions are numbers that rise by one, such as the ids of micro-batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, rows: DataFrame, version: int) -> None:
        """Write ``version``; writing it again replaces it. ``rows`` may come from the version before."""
        place = version % PLACES
        rows.write.mode("overwrite").parquet(f"{self.path}/data/place={place}")
        pointer = self.spark.range(1).select(F.lit(version).cast("long").alias("version"))
        pointer.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/pointers/place={place}")

    def current(self, before: int | None = None) -> int | None:
        """The newest version, or the newest one below ``before``."""
        try:
            pointers = self.spark.read.schema("version long, place int").parquet(f"{self.path}/pointers")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return pointers.where(F.lit(True) if before is None else F.col("version") < before).agg(F.max("version")).first()[0]

    def read(self, schema: str | StructType, before: int | None = None) -> DataFrame:
        """The rows of the newest version (below ``before``); none if there is no such version."""
        version = self.current(before)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/data/place={version % PLACES}")
