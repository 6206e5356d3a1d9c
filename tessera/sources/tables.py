"""Batch readers: Parquet tables in a folder, text lines, CSV and JSON lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, glob: str, skip_header: bool = False) -> DataFrame:
    """One row per line of every file matched by ``glob``: (file_name, line).

    With ``skip_header`` the first line of every file is dropped (the CSV reader's
    header handling, applied per file, with a separator that never occurs).
    """
    if skip_header:
        df = (
            spark.read.option("header", True)
            .option("sep", "\u0001")
            .option("quote", "")
            .option("escape", "")
            .schema("line string")
            .csv(glob)
        )
    else:
        df = spark.read.text(glob).withColumnRenamed("value", "line")
    return df.select(F.col("_metadata.file_path").alias("file_name"), "line")


def load_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True, misfits: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of CSV files, columns taken by position.

    Quoted fields may hold commas, doubled quotes and line breaks; text keeps its outer
    spaces; empty fields are null. A line with a value that doesn't fit its type is
    rejected whole, with its text in ``line``. Once the typed rows were written,
    ``misfits`` tells how many ``lines`` were rejected.
    """
    options = {"header": header, "escape": '"', "multiLine": True, "lineSep": "\n", "columnNameOfCorruptRecord": "line"}
    rows = spark.read.options(**options).schema(StructType([*schema.fields, StructField("line", StringType())])).csv(path)
    seen = rows.observe(misfits, F.count("line").alias("lines")) if misfits is not None else rows
    return seen.where("line IS NULL").drop("line"), rows.where("line IS NOT NULL")


def load_jsonl(spark: SparkSession, glob: str, schema: str | StructType | None = None) -> DataFrame:
    """Newline-delimited JSON; the schema is inferred when not given, unknown fields ignored."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(glob)
