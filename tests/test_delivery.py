"""The speed job in the order of delivery: any cut into micro-batches, stops and replays give the same table."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window, functions as F

from fleetpulse.plans.oracles import SPEED_IN_DELIVERY_ORDER_WITHOUT_IDS
from fleetpulse.plans.speed_table import OUTPUT, read_speed_table
from fleetpulse.sinks.runs import Run, RunTables
from fleetpulse.sources.messages import RECORD_ID, read_message_files
from fleetpulse.sources.tables import read_table, table_path
from fleetpulse.streaming.delivery import PARTITIONS, delivered_records, load_delivered, release_waiting, start_speed_in_delivery_order
from tests.compare import assert_same_rows, from_arrow


def expected(folder: str):
    duck = duckdb.connect()
    duck.execute("SET TimeZone = 'UTC'")
    duck.execute(f"CREATE VIEW messages AS SELECT * FROM read_parquet('{table_path(folder, 'messages')}')")
    return from_arrow(duck.sql(SPEED_IN_DELIVERY_ORDER_WITHOUT_IDS).to_arrow_table())


def result(tables: RunTables):
    rows = read_speed_table(tables).select(*OUTPUT, F.col("at").alias("delivered_ts"))
    assert rows.select("Uuid").distinct().count() == rows.count()
    return from_arrow(rows.drop("Uuid", "Time").toArrow())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_uneven_partitions_and_replays(spark, data_dir, scratch, folder):
    """Partitions progress at different speeds, and each batch repeats the end of the one before."""
    base = os.path.join(data_dir, folder)
    messages = read_table(spark, base, "messages")
    share = F.percent_rank().over(Window.partitionBy("topic", "partition").orderBy("offset"))
    placed = messages.withColumn("share", share + F.col("partition") / 10).persist()
    tables = RunTables(spark, f"{scratch}/tables")
    for i, (start, end) in enumerate(((0, 0.3), (0.2, 0.7), (0.6, 2))):
        batch = placed.where(F.col("share").between(start, end))
        for _ in range(2):
            load_delivered(tables, batch.drop("share"), str(i), messages.select("topic", "partition").distinct())
    release_waiting(tables)
    assert_same_rows(result(tables), expected(base), RECORD_ID)


def test_a_stream_stopped_within_a_micro_batch(spark, sf0001, scratch, monkeypatch):
    # Offsets of the partitions differ so much that some deliver their first record only at the end.
    landing, out, checkpoint = (f"{scratch}/{name}" for name in ("landing", "out", "checkpoint"))
    messages = read_table(spark, sf0001, "messages").persist()
    partitions = messages.select("topic", "partition").distinct()
    cuts = messages.select(F.percentile_approx("offset", [0.3, 0.6])).first()[0]
    for low, high in zip([-1, *cuts], [*cuts, 2 ** 62]):
        part = messages.where((F.col("offset") > low) & (F.col("offset") <= high))
        part.coalesce(1).write.mode("append").parquet(landing)

    def drain():
        stream = read_message_files(spark, landing, max_files_per_trigger=1)
        start_speed_in_delivery_order(stream, partitions, out, checkpoint, {"availableNow": True}).awaitTermination()

    commit = Run.commit
    for fail_first in (True, False):  # once before a micro-batch is committed, once after
        def stop(run):
            if run.number == 1:
                if not fail_first:
                    commit(run)
                raise RuntimeError("the job was stopped")
            commit(run)

        with monkeypatch.context() as patch:
            patch.setattr(Run, "commit", stop)
            with pytest.raises(StreamingQueryException):
                drain()
    drain()
    tables = RunTables(spark, out)
    release_waiting(tables)
    assert_same_rows(result(tables), expected(sf0001), RECORD_ID)


def test_delivered_records_are_shuffled_once(spark):
    """Made-up records, each landed twice, of which the third arrives before the second."""
    rows = [("t", 0, offset, dt.datetime(2026, 3, 2, 5, 0, second)) for offset, second in ((1, 1), (2, 5), (3, 3), (4, 9)) for _ in range(2)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, arrival_ts timestamp")
    delivered = delivered_records(records, spark.createDataFrame([("t", 0, 1, dt.datetime(2026, 3, 2, 5, 0, 1))], PARTITIONS))
    assert delivered.select("offset", F.second("at")).orderBy("offset").collect() == [(2, 5), (3, 5), (4, 9)]
    plan = delivered._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
