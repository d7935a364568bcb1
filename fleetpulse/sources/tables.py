"""Stored tables of the fleet-position data, read with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (one Parquet dataset per table)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema; columns are pruned and filters pushed
    down to the Parquet scan by the optimizer."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many tasks as the cluster has cores.

    JSON decoding costs CPU per row, so a small table stored in a few row groups would leave
    most cores idle. Large inputs already split into more partitions than cores and pass through
    unchanged, without a shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster context (Spark Connect) keep the scan's
        # own partitioning.
        return df
    return df if partitions >= cores else df.repartition(cores)
