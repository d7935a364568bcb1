"""A group of tables that outlives its runs, each run adding to all of them at once or not at all.

A run writes its rows under a name of its own (``<table>/run=<name>``), where no reader looks yet. One small row in the
``commits`` table then makes all of them visible together. So a run that stops halfway leaves no trace in the tables,
and a repeated run finds its own commit under the same ``load`` and has nothing to do. Runs follow each other; two at
the same time would both start from the same state.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

COMMITS = "run string, load string, number long, written_at timestamp"


class Run:
    """One run in progress: ``write`` its tables, then ``commit`` once."""

    def __init__(self, tables: "RunTables", load: str, number: int):
        self.tables, self.load, self.number, self.name = tables, load, number, uuid.uuid4().hex
        #: The write time that all rows of the run carry.
        self.written_at = F.timestamp_micros(F.lit(time.time_ns() // 1000))

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the run's part of ``table``. Returns it as stored, for what else the run makes of these rows."""
        path = f"{self.tables.path}/{table}/run={self.name}"
        rows.write.option("compression", "zstd").parquet(path)
        return self.tables.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        row = self.tables.spark.range(1).select(
            F.lit(self.name).alias("run"), F.lit(self.load).alias("load"), F.lit(self.number).cast("long").alias("number"),
            self.written_at.alias("written_at"))
        row.coalesce(1).write.mode("append").parquet(f"{self.tables.path}/commits")


class RunTables:
    """The tables under ``path``; a new folder starts without runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(f"{path}/commits")

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")

    def start(self, load: str) -> Run | None:
        """A new run for ``load``, or None if an earlier run has committed it."""
        last, done = self.commits().agg(F.max("number"), F.max(F.col("load") == load)).first()
        return None if done else Run(self, load, 0 if last is None else last + 1)

    def read(self, table: str, schema: str) -> DataFrame:
        """All committed rows of ``table``, each with its run's ``load``, ``number`` and ``written_at``."""
        runs = self.commits()
        if runs.isEmpty():
            return self.spark.createDataFrame([], f"{schema}, load string, number long, written_at timestamp")
        rows = self.spark.read.schema(f"{schema}, run string").parquet(f"{self.path}/{table}")
        # One row for each run. The join also keeps uncommitted folders from being read.
        return rows.join(F.broadcast(runs), "run").drop("run")

    def read_last(self, table: str, schema: str) -> DataFrame:
        """The last committed run's rows of ``table``: the current version of a table that each run writes anew."""
        last = self.commits().orderBy(F.desc("number")).select("run").first()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}/run={last['run']}")
