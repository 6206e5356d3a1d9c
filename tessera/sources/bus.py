"""Message-bus records: one row per delivered record (topic, partition_id,
record_offset, record_time, key, value).

The same reader serves batch jobs and Structured Streaming jobs. Offsets of a stream
live in its checkpoint, so a restarted query resumes where it stopped. A dump stored
as one Parquet file is streamed through its folder with a file-name filter, because
the file source lists folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUS_SCHEMA = (
    "topic string, partition_id int, record_offset bigint, record_time timestamp, key binary, value binary"
)


def bus_batch(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    df = spark.read.schema(BUS_SCHEMA).parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def bus_stream(spark: SparkSession, path: str, topic: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records stored at ``path`` (a folder of Parquet files or one file)."""
    reader = spark.readStream.schema(BUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def utf8_text(col: str = "value") -> F.Column:
    """The payload as text, or null when its bytes are not valid UTF-8."""
    return F.try_validate_utf8(F.col(col).cast("string"))


def lossy_text(col: str = "value") -> F.Column:
    """The payload as text with invalid UTF-8 sequences replaced, for error tables."""
    return F.make_valid_utf8(F.col(col).cast("string"))
