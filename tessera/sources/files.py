"""Folders of media files as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_file_folder(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of every file at any depth below ``root``, with paths relative to it."""
    base = root.rstrip("/").split("://")[-1]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.substr("path", F.instr("path", base) + len(base) + 1).alias("path"), "content")
