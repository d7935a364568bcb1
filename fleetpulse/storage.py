"""Shared storage for checkpoints and intermediate tables.

Jobs that cut lineage or keep streaming state write under the folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Every executor must reach it,
so a machine-local temporary folder is never used. Each run takes a fresh sub-folder, and the
library never deletes a path it did not create in the same run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; without one, a folder in the warehouse, which every
    executor reaches as well."""
    context = _context(spark)
    configured = (spark.conf.get(CHECKPOINT_CONF, None) or (context.getCheckpointDir() if context else None)
                  or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that do not expose it (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "fleetpulse", f"{name}-{uuid.uuid4().hex}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, keeping its partitions and their row order.

    Used where partition order matters (global ranks after a range sort). A lost executor then
    re-reads the checkpoint, and nondeterministic steps (range-partition sampling, partition ids)
    are fixed once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new run folder under the shared folder and read
    it back: later jobs read the stored columns they need instead of recomputing ``df``, and the
    lineage is cut. With ``partition_by``, a job that asks for some values of these columns reads no others."""
    spark = df.sparkSession
    path = os.path.join(run_dir(spark, name), "table")
    df.write.option("compression", "zstd").partitionBy(*(partition_by or [])).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
