"""Kafka source and sink (needs the spark-sql-kafka connector on the classpath).

Only values are used: keys and headers are neither read nor written, matching a
keyless JSON topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_kafka(
    spark: SparkSession, servers: str, topic: str, group: str | None = None, start: str = "latest"
) -> DataFrame:
    """Subscribe to ``topic``; offsets are tracked in the query checkpoint, so the
    consumer group never commits (auto-commit off)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load().selectExpr("topic", "partition AS partition_id", "offset AS record_offset", "timestamp AS record_time", "key", "value")


def write_kafka(messages: DataFrame, servers: str, topic: str, compression: str = "gzip") -> None:
    """Write a ``value`` column to ``topic``, compressed."""
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.compression.type", compression)
        .save()
    )
