"""Global order numbers without a single-task window.

``row_number()`` over a window with no partition sorts every row in one task. Here the rows are
range-partitioned and sorted by Spark (balanced by sampling, so a hot value cannot overload one
task), the sorted table is checkpointed so its partitions are fixed, and each row's number is its
partition's starting offset plus its index inside the partition. Only one count per partition
travels to the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, functions as F, types as T

from fleetpulse.storage import reliable_checkpoint


def _sorted_indexed(df: DataFrame, order: list[str | Column]) -> DataFrame:
    ordered = reliable_checkpoint(df.orderBy(*order))
    return ordered.select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mid"))


def with_order_id(df: DataFrame, order: list[str | Column], alias: str) -> DataFrame:
    """Add ``alias``: a unique bigint that increases exactly with ``order`` (not dense)."""
    return _sorted_indexed(df, order).withColumnRenamed("_mid", alias).drop("_pid")


def with_global_rank(df: DataFrame, order: list[str | Column], alias: str) -> DataFrame:
    """Add ``alias``: the 1-based position of each row when all rows are sorted by ``order``
    (a permutation of 1..count when ``order`` is unique)."""
    indexed = _sorted_indexed(df, order)
    counts = sorted((r["_pid"], r["count"]) for r in indexed.groupBy("_pid").count().collect())
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = indexed.sparkSession.createDataFrame(
        [(pid, start) for (pid, _), start in zip(counts, starts)],
        T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_start", T.LongType())]))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (indexed.join(F.broadcast(offsets), "_pid")
            .withColumn(alias, F.col("_start") + local_index + 1)
            .drop("_pid", "_mid", "_start"))
