"""Output tables written so that a rerun or a replayed batch leaves them unchanged.

File tables are written per batch into ``batch=<id>`` folders: writing a batch again replaces
exactly its own rows, also when it has none any more. Row ids are derived from the
rows, so a replay writes the same ids. Cassandra inserts are upserts on the primary key, which
makes the derived ``Uuid`` idempotent there too. Kafka appends are at-least-once; consumers
deduplicate by (topic, partition, offset) as :func:`fleetpulse.sources.messages.distinct_records`
does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

BATCH_COLUMN = "batch"


def write_batch(df: DataFrame, path: str, batch_id: str | int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing that batch if it was
    written before and leaving every other batch untouched."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All batches of a table written by :func:`write_batch`, without the batch column."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).drop(BATCH_COLUMN)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` (a cleaned table or a state table)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (for example one folder per topic)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def write_cassandra(df: DataFrame, keyspace: str, table: str, options: dict[str, str] | None = None) -> None:
    """Upsert rows into a Cassandra table (needs the Spark Cassandra connector on the classpath)."""
    writer = (df.write.format("org.apache.spark.sql.cassandra").mode("append")
              .option("keyspace", keyspace).option("table", table))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_kafka(df: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Publish ``topic``, ``key``, ``value`` rows to Kafka (needs the Kafka connector)."""
    writer = (df.select("topic", "key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
